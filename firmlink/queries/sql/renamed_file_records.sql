-- The records of each file, with a vendor's header names put right where the usual name is missing.
SELECT * REPLACE (IF(row_num > 0, cells, [
    CASE WHEN cell = 'ZIP' AND 'zip' NOT IN cells THEN 'zip' WHEN cell = 'url' AND 'website' NOT IN cells THEN 'website'
        ELSE cell END
    FOR cell IN cells
]) AS cells)
FROM ${file_records}

WITH corrected_folder AS MATERIALIZED (
    FROM corrected_files UNION ALL FROM incoming_files ANTI JOIN corrected_files USING (file_name)
), landed AS MATERIALIZED ${rebuild_landing}, in_files AS MATERIALIZED (
    WITH incoming_files AS (FROM corrected_folder)
    FROM ${rebuild_landing}
), changed AS (
    SELECT DISTINCT source_file, row_num
    FROM ((FROM landed EXCEPT FROM in_files) UNION (FROM in_files EXCEPT FROM landed))
), added AS (
    SELECT * EXCLUDE (row_num) FROM in_files EXCEPT ALL SELECT * EXCLUDE (row_num) FROM landed
), removed AS (
    SELECT * EXCLUDE (row_num) FROM landed EXCEPT ALL SELECT * EXCLUDE (row_num) FROM in_files
), kinds AS (
    SELECT source_file, 'landed' AS kind FROM landed
    UNION ALL SELECT source_file, 'file' FROM in_files
    UNION ALL SELECT source_file, 'changed' FROM changed
    UNION ALL SELECT source_file, 'added' FROM added
    UNION ALL SELECT source_file, 'removed' FROM removed
), counted AS (
    SELECT
        source_file,
        count(*) FILTER (kind = 'landed') AS landed_records,
        count(*) FILTER (kind = 'file') AS file_records,
        count(*) FILTER (kind = 'changed') AS changed_records,
        count(*) FILTER (kind = 'added') AS added_records,
        count(*) FILTER (kind = 'removed') AS removed_records
    FROM load_ledger LEFT JOIN kinds USING (source_file)
    GROUP BY source_file
)
SELECT
    source_file,
    CASE
        WHEN source_file || '.csv' NOT IN (SELECT file_name FROM corrected_folder) THEN 'missing'
        WHEN changed_records = 0 THEN 'unchanged'
        WHEN added_records = 0 AND removed_records = 0 THEN 'reordered'
        ELSE 'changed'
    END AS finding,
    * EXCLUDE (source_file)
FROM counted

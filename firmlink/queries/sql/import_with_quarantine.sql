-- A nameless record matches nothing, so setting it aside only frees its id.
SELECT
    record_key, IF(name_match = '', 'quarantined', status) AS status, matched_id,
    IF(name_match = '', NULL, company_id - count(*) FILTER (name_match = '') OVER (ORDER BY source_file, row_num)) AS company_id
FROM ${judged_records}

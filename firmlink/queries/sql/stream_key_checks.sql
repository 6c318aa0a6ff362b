SELECT
    source_file, count(*) AS records, count(*) FILTER (blank_name) AS blank_names,
    count(*) FILTER (no_street_number) AS no_street_numbers, count(*) FILTER (no_blocking_key) AS no_blocking_keys,
    blank_names = 0 AS passed
FROM ${stage_incoming} LEFT JOIN ${unmatchable_records} USING (record_key)
GROUP BY source_file

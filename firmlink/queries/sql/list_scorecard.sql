SELECT
    source_file, count(*) AS records, count(company_id) AS new_records,
    count(*) FILTER (matched_side = 'crm') AS duplicate_of_crm,
    count(*) FILTER (matched_side = 'cross_file') AS duplicate_cross_file,
    count(*) FILTER (matched_side = 'within_file') AS duplicate_within_file,
    new_records / records AS new_share
FROM ${judged_records}
GROUP BY source_file

-- Every staged record with its verdict, and its company id if it is new.
SELECT
    row_id AS record_key, staged.*, best.* EXCLUDE (record_key),
    coalesce('duplicate_' || replace(matched_side, 'crm', 'of_crm'), 'new') AS status,
    IF(
        matched_side IS NULL,
        (SELECT coalesce(max(company_id), 0) FROM crm_company)
            + count(*) FILTER (matched_side IS NULL) OVER (ORDER BY source_file, row_num),
        NULL
    ) AS company_id
FROM ${staged_rows} AS staged
LEFT JOIN ${best_match} AS best ON best.record_key = row_id
WHERE source_file IS NOT NULL

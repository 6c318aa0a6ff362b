WITH longest AS (
    SELECT source_file FROM purchased_company GROUP BY source_file ORDER BY count(*) DESC, source_file LIMIT 1
), other_lists AS MATERIALIZED (
    FROM purchased_company ANTI JOIN longest USING (source_file)
), later AS (
    WITH purchased_company AS (FROM other_lists)
    FROM ${judged_records}
)
SELECT
    record_key, earlier.status AS old_status, coalesce(later.status, 'withdrawn') AS status, later.matched_id,
    earlier.company_id AS old_company_id, later.company_id
FROM ${judged_records} AS earlier LEFT JOIN later USING (record_key)

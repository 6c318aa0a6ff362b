WITH plain AS (
    WITH company_name_aliases AS (SELECT '' AS alias, '' AS canonical_name WHERE false)
    SELECT record_key, status AS plain_status, matched_id AS plain_matched_id FROM ${judged_records}
)
SELECT record_key, company_name, status, matched_id, plain_status, plain_matched_id
FROM ${judged_records} JOIN plain USING (record_key)
WHERE status <> plain_status OR matched_id <> plain_matched_id

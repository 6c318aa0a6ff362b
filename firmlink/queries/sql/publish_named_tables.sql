WITH pairs AS (SELECT record_key, count(*) AS pairs FROM ${duplicate_report} GROUP BY ALL)
SELECT
    source, count(*) AS naive_rows, count(*) AS verdicts, coalesce(sum(pairs), 0)::BIGINT AS duplicate_pairs,
    count(pairs) AS duplicate_records, count(company_id) AS inserted, count(company_id) AS companies
FROM ${judged_records} LEFT JOIN pairs USING (record_key)
GROUP BY ALL
UNION ALL
SELECT 'crm_company', count(*), 0, 0, 0, 0, count(*) FROM crm_company HAVING count(*) > 0

WITH RECURSIVE judged AS MATERIALIZED ${judged_records}, walked (start, reached, hops) AS (
    SELECT record_key, record_key, 0 FROM judged
    UNION ALL
    SELECT start, matched_id, hops + 1 FROM walked JOIN judged ON record_key = reached WHERE matched_id IS NOT NULL
)
SELECT start AS record_key, reached AS survivor_id, coalesce(company_id, try_cast(reached AS BIGINT)) AS company_id, hops
FROM walked LEFT JOIN judged ON judged.record_key = reached
WHERE matched_id IS NULL

WITH learned AS (
    FROM ${threshold_sweep} ORDER BY f1 DESC, tier1_name DESC, tier1_address DESC, tier2_name DESC LIMIT 1
), best AS (
    SELECT DISTINCT ON (record_key) record_key, matched_side, matched_id
    FROM ${compared_pairs}
    JOIN learned ON same_place AND name_sim >= tier1_name / 100 AND addr_sim >= tier1_address / 100
        OR same_contact AND name_sim >= tier2_name / 100
    ORDER BY record_key, matched_side, round(name_sim, 9) DESC, matched_id
)
SELECT
    record_key, coalesce('duplicate_' || replace(best.matched_side, 'crm', 'of_crm'), 'new') AS status,
    best.matched_id, judged.status AS default_status
FROM ${judged_records} AS judged LEFT JOIN best USING (record_key)

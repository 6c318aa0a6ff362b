WITH ranked AS (
    SELECT record_key, list({id: t.row_num, score: name_sim} ORDER BY round(name_sim, 9) DESC, matched_id) AS matches
    FROM ${compared_pairs}
    WHERE tier IS NOT NULL AND matched_side = 'crm'
    GROUP BY ALL
)
SELECT
    record_key, len(matches) AS master_matches, matches[1].id AS best_company_id, matches[1].score AS best_name_sim,
    matches[2].id AS next_company_id, matches[2].score AS next_name_sim
FROM ranked
WHERE len(matches) > 1

SELECT DISTINCT ON (record_key) record_key, matched_side, matched_id, t.company_name AS matched_name, name_sim
FROM ${compared_pairs}
WHERE tier IS NOT NULL
ORDER BY record_key, matched_side, round(name_sim, 9) DESC, matched_id

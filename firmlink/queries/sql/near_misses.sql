SELECT DISTINCT ON (record_key)
    record_key, matched_side, matched_id, name_sim, addr_sim, IF(name_sim >= 0.85, 'address', 'name') AS shortfall
FROM ${compared_pairs} ANTI JOIN ${best_match} USING (record_key)
WHERE street_match AND name_sim >= 0.75
ORDER BY record_key, round(name_sim, 9) DESC, round(addr_sim, 9) DESC, matched_id

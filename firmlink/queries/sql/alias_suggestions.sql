SELECT
    r.name_match AS suggested_alias, t.name_match AS suggested_name,
    count(DISTINCT matched_id) AS companies, count(DISTINCT record_key) AS records
FROM ${compared_pairs}
WHERE matched_side = 'crm' AND same_contact AND name_sim < 0.80 AND '' NOT IN (r.name_match, t.name_match)
GROUP BY ALL

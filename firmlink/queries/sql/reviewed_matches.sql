-- Each record's best match once the stewards' labels have overruled the rule.
WITH decided AS MATERIALIZED ${labelled_pairs}, names AS MATERIALIZED ${staged_rows}, pairs AS (
    SELECT record_key, matched_side, matched_id, name_sim, false AS confirmed
    FROM ${compared_pairs} ANTI JOIN decided USING (record_key, matched_id)
    WHERE tier IS NOT NULL
    UNION ALL
    SELECT record_key, 'crm', matched_id, jaro_winkler_similarity(r.name_match, t.name_match), true
    FROM decided JOIN names AS r ON r.row_id = record_key JOIN names AS t ON t.row_id = matched_id
    WHERE is_same
)
SELECT DISTINCT ON (record_key) * FROM pairs
ORDER BY record_key, confirmed DESC, matched_side, round(name_sim, 9) DESC, matched_id

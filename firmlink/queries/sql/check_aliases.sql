WITH aliases AS MATERIALIZED ${alias_keys}
SELECT
    aliases.*,
    CASE
        WHEN targets > 1 THEN 'conflict'
        WHEN targets = 0 THEN 'blank_target'
        WHEN chosen_name IN (SELECT alias_norm FROM aliases WHERE chosen_name <> alias_norm) THEN 'chained'
        WHEN spellings > 1 THEN 'collision'
        ELSE 'ok'
    END AS finding,
    coalesce(hits, 0) AS rows_hit
FROM aliases
LEFT JOIN (SELECT name_norm, count(*) AS hits FROM ${staged_rows} GROUP BY ALL) ON name_norm = alias_norm

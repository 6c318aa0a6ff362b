-- The alias table by normalized alias.
WITH names AS ${name_keys}
SELECT
    written.name_norm AS alias_norm,
    count(*) AS spellings,
    count(DISTINCT nullif(meant.name_norm, '')) AS targets,
    min(nullif(meant.name_norm, '')) AS chosen_name
FROM company_name_aliases
JOIN names AS written ON written.name = alias
JOIN names AS meant ON meant.name IS NOT DISTINCT FROM canonical_name
GROUP BY 1

SELECT
    row_number() OVER (ORDER BY name_match, source_file IS NOT NULL, source, row_num) AS sort_position,
    row_id, company_name, source, name_match AS cluster_key, count(*) OVER (PARTITION BY name_match) > 1 AS in_cluster
FROM ${staged_rows}

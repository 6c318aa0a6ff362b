SELECT
    name_match AS cluster_key, count(*) AS naive_rows, count(*) - count(source_file) AS master_rows,
    count(source_file) - count(matched_id) AS imported_rows, count(matched_id) AS avoided_rows,
    count(DISTINCT source_file) AS lists
FROM ${staged_rows} LEFT JOIN ${best_match} ON record_key = row_id
GROUP BY 1
HAVING avoided_rows > 0

WITH clusters AS MATERIALIZED ${duplicate_clusters}, companies AS (
    SELECT
        cluster_id, cluster_size, count(*) - count(source_file) AS master_rows,
        count(source_file) - count(matched_id) AS new_records, count(DISTINCT name_match) AS distinct_names
    FROM clusters JOIN ${staged_rows} USING (row_id) LEFT JOIN ${best_match} ON record_key = row_id
    GROUP BY ALL
), cohesion AS (
    SELECT cluster_id, count(*) AS duplicate_pairs, min(name_sim) AS weakest_name_sim
    FROM clusters JOIN ${compared_pairs} ON record_key = row_id
    WHERE tier IS NOT NULL
    GROUP BY ALL
)
SELECT * FROM companies JOIN cohesion USING (cluster_id) WHERE master_rows + new_records >= 2

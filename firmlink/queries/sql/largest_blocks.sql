WITH blocks AS (
    SELECT
        pass_name, block_key, count(DISTINCT matched_id) FILTER (matched_side = 'crm') AS master_rows,
        count(DISTINCT record_key) + (master_rows = 0)::INT AS records, count(*) AS pairs
    FROM ${pairs_by_pass}
    GROUP BY pass_name, block_key
)
SELECT pass_name, (row_number() OVER (PARTITION BY pass_name ORDER BY pairs DESC, block_key))::INT AS block_rank, * EXCLUDE (pass_name)
FROM blocks
QUALIFY block_rank <= 20

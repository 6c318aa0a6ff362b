-- The state after each delivery, counted afresh from the pairs whose two sides are loaded by then.
WITH runs AS MATERIALIZED (
    SELECT source_file, row_number() OVER (ORDER BY arrived_at, source_file) AS run_seq FROM list_deliveries
), pairs AS MATERIALIZED (
    SELECT record_key, own.run_seq AS own_run, IF(matched_side = 'crm', 0, other.run_seq) AS other_run
    FROM ${compared_pairs}
    JOIN runs AS own ON own.source_file = r.source_file
    LEFT JOIN runs AS other ON other.source_file = t.source_file
    WHERE tier IS NOT NULL
), loaded AS MATERIALIZED (
    SELECT run_seq AS own_run FROM purchased_company JOIN runs USING (source_file)
), counted AS (
    SELECT
        run_seq, source_file,
        (SELECT count(*) FROM loaded WHERE own_run <= run_seq) AS records_processed,
        (SELECT count(DISTINCT record_key) FROM pairs WHERE own_run <= run_seq AND other_run <= run_seq) AS duplicates_blocked,
        (SELECT count(*) FROM loaded WHERE own_run = run_seq)
            - (SELECT count(DISTINCT record_key) FROM pairs WHERE own_run = run_seq AND other_run <= run_seq) AS added
    FROM (FROM runs UNION ALL SELECT NULL, 0)
)
SELECT *, (SELECT count(*) FROM crm_company) + max(records_processed - duplicates_blocked) OVER (ORDER BY run_seq) AS companies_total
FROM counted

WITH steps AS (
    SELECT *, row_number() OVER history AS step, row_count - lag(row_count) OVER history AS change
    FROM (SELECT DISTINCT * FROM build_audit)
    WINDOW history AS (PARTITION BY model_name ORDER BY loaded_at, invocation_id, row_count)
)
SELECT
    model_name, count(*) AS loads, last(loaded_at ORDER BY step) AS last_loaded_at,
    last(row_count ORDER BY step) AS last_row_count, last(change ORDER BY step) AS last_change,
    count(*) FILTER (change < 0) AS shrinks
FROM steps
GROUP BY ALL

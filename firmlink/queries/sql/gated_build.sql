WITH first_attempt AS MATERIALIZED (
    SELECT
        1 AS attempt,
        (SELECT count(*) FROM ${check_match_keys}) AS blank_names,
        (SELECT bool_and(passed) FROM ${check_suite}) AS published,
        companies_total
    FROM ${import_summary}
)
SELECT * REPLACE (IF(published, companies_total, 0) AS companies_total) FROM first_attempt
UNION ALL
SELECT 2, 0, passed, IF(passed, companies_total, (SELECT IF(published, companies_total, 0) FROM first_attempt))
FROM ${named_inputs_summary}

SELECT
    * EXCLUDE (added),
    companies_total - lag(companies_total) OVER (ORDER BY run_seq) AS companies_added,
    duplicates_blocked - lag(duplicates_blocked) OVER (ORDER BY run_seq) AS duplicates_added
FROM ${delivery_runs}
QUALIFY run_seq > 0

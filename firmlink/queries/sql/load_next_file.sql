WITH earlier AS (
    WITH purchased_company AS MATERIALIZED ${rebuild_landing}
    SELECT * FROM ${import_company_lists}
), later AS MATERIALIZED (
    WITH purchased_company AS MATERIALIZED (FROM ${rebuild_landing} UNION ALL FROM ${preview_next_file})
    SELECT * FROM ${import_company_lists}
)
SELECT * FROM later
UNION ALL
SELECT * FROM earlier ANTI JOIN later USING (company_id)

WITH changed_master AS MATERIALIZED (
    SELECT * EXCLUDE (outcome) FROM ${upsert_companies}
), later AS MATERIALIZED (
    WITH crm_company AS (FROM changed_master)
    SELECT * FROM ${import_company_lists}
)
SELECT *, false AS is_stale FROM later
UNION ALL
SELECT *, true FROM ${import_company_lists} ANTI JOIN later USING (company_id)

-- The headline numbers and failed checks of a build without the rows whose name is blank.
WITH named AS MATERIALIZED (
    SELECT * FROM ${staged_rows} WHERE name_match <> ''
), named_master AS MATERIALIZED (
    SELECT * FROM crm_company WHERE company_id IN (SELECT row_num FROM named WHERE source_file IS NULL)
), named_records AS MATERIALIZED (
    SELECT * FROM purchased_company SEMI JOIN named USING (source_file, row_num)
)
SELECT * FROM (
    WITH crm_company AS (FROM named_master), purchased_company AS (FROM named_records)
    SELECT companies_total, (SELECT bool_and(passed) FROM ${check_suite}) AS passed FROM ${import_summary}
)

SELECT IF(source_file IS NULL, 'crm_company', 'purchased_company') AS table_name, 'company_name' AS column_name, row_id
FROM ${both_sides}
WHERE company_name IS NULL
UNION ALL SELECT 'crm_company', 'company_id', NULL FROM crm_company WHERE company_id IS NULL
UNION ALL SELECT 'crm_updates', 'company_id', change_id::VARCHAR FROM crm_updates WHERE company_id IS NULL
UNION ALL SELECT 'crm_updates', 'company_name', change_id::VARCHAR FROM crm_updates WHERE company_name IS NULL

SELECT *, count(*) AS occurrences
FROM (
    SELECT 'crm_company' AS table_name, 'company_id' AS column_name, company_id::VARCHAR AS key_value FROM crm_company
    UNION ALL SELECT 'company_name_aliases', 'alias', alias FROM company_name_aliases
    UNION ALL SELECT 'crm_updates', 'change_id', change_id::VARCHAR FROM crm_updates
    UNION ALL SELECT 'crm_updates', 'company_id', company_id::VARCHAR FROM crm_updates
)
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING occurrences > 1

SELECT DISTINCT ON (company_id) *
FROM (FROM crm_company UNION ALL BY NAME FROM crm_updates)
WHERE company_id IS NOT NULL
ORDER BY company_id, updated_at DESC NULLS LAST, change_id DESC

SELECT company_id, nullif(COLUMNS(* EXCLUDE (company_id)), '') FROM crm_company

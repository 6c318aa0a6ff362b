SELECT crm_company.*, name_norm, address_norm, city_norm, state_norm, zip5, phone10, web_domain, name_match, street_num
FROM crm_company JOIN ${staged_rows} ON source_file IS NULL AND row_num = company_id

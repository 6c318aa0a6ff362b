SELECT row_id AS offender, company_name FROM ${staged_rows} WHERE name_match = ''

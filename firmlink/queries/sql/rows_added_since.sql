SELECT * FROM ${import_company_lists} WHERE source = (SELECT max(source_file) || '.csv' FROM purchased_company)

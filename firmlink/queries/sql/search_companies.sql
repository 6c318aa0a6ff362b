SELECT search_no, company_id, company_name, address, city, website, source
FROM ${import_company_lists}
JOIN (VALUES (1, 'willow'), (2, 'llc 1'), (3, '')) AS searches (search_no, sought)
    ON contains(lower(concat_ws(' ', company_name, address, city, website)), sought)

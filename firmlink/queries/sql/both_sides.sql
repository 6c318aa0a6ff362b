-- Master rows and list records in one shape. A master row has no source_file and its id as row_num.
SELECT
    company_id::VARCHAR AS row_id, NULL::VARCHAR AS source_file, company_id AS row_num, 'crm_company' AS source,
    company_name, address AS address_1, NULL::VARCHAR AS address_2, NULL::VARCHAR AS address_3,
    city, state, zip, website, phone_number AS primary_phone_number, primary_contact
FROM crm_company
UNION ALL BY NAME
SELECT printf('%s-%03d', source_file, row_num) AS row_id, source_file || '.csv' AS source, *
FROM purchased_company

SELECT
    company_id, company_name,
    trim(concat_ws(' ', nullif(address_1, ''), nullif(address_2, ''), nullif(address_3, ''))) AS address,
    city, state, zip, primary_phone_number AS phone_number, website, primary_contact,
    source_file, record_key AS source_record_key
FROM ${judged_records}
WHERE status = 'new'

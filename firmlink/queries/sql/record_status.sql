SELECT
    record_key, source_file, company_name, address_1, address_2, address_3, city, state, zip, website,
    primary_phone_number, phone10, status, matched_id, matched_name
FROM ${judged_records}

WITH earlier AS MATERIALIZED ${import_csv_folder}, later AS (
    WITH purchased_company AS MATERIALIZED ${ingest_list_files file_records=renamed_file_records}
    SELECT record_key, zip, website, name_match, address_norm, status, matched_id, company_id
    FROM ${judged_records legal_forms=wider_legal_forms abbreviations=wider_abbreviations}
)
SELECT later.*, earlier.status AS old_status FROM later JOIN earlier USING (record_key)

WITH accounts AS MATERIALIZED (
    SELECT * FROM ${upsert_companies} WHERE outcome = 'inserted'
), best AS (
    WITH purchased_company AS (
        SELECT
            'accounts' AS source_file, company_id AS row_num, company_name, address AS address_1,
            city, state, zip, website, phone_number AS primary_phone_number
        FROM accounts
    )
    SELECT * FROM ${best_match} WHERE matched_side = 'crm'
)
SELECT
    company_id, company_name, IF(matched_id IS NULL, 'new', 'duplicate_of_crm') AS status,
    matched_id::BIGINT AS matched_company_id, name_sim
FROM accounts LEFT JOIN best ON record_key = printf('accounts-%03d', company_id)

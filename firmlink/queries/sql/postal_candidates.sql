-- Each staged row with the directory's entries that lie in its zip or city and hold its house number.
WITH entry_keys AS (
    WITH crm_company AS (
        SELECT range_id AS company_id, '' AS company_name, street AS address, city, state, zip,
            '' AS phone_number, '' AS website, '' AS primary_contact
        FROM postal_directory
    )
    FROM ${staged_rows} WHERE source_file IS NULL
)
SELECT
    own.row_id, regexp_extract(own.address_norm, ' (.*)', 1) AS written, range_id, entry.address_norm AS street,
    entry.zip5, entry.city_norm, entry.state_norm
FROM ${staged_rows} AS own, entry_keys AS entry JOIN postal_directory ON range_id = entry.row_num
WHERE (own.zip5 = entry.zip5 OR own.city_norm = entry.city_norm AND own.state_norm = entry.state_norm)
    AND try_cast(own.street_num AS BIGINT) BETWEEN first_number AND last_number
    AND entry.address_norm <> ''

SELECT
    company_name, address_1 AS address, city, state, zip, primary_phone_number AS phone_number, source,
    name_match AS cluster_key, count(*) OVER (PARTITION BY name_match) > 1 AS in_cluster
FROM ${staged_rows}

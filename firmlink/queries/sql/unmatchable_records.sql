SELECT
    record_key, name_match = '' AS blank_name, street_num IS NULL AS no_street_number,
    coalesce(zip5, phone10, web_domain, city_norm || state_norm) IS NULL AS no_blocking_key,
    IF('' IN (name_match, address_norm), 1, count(*) OVER (PARTITION BY name_match, address_norm, zip5)) AS copies
FROM ${stage_incoming}
QUALIFY blank_name OR no_street_number OR no_blocking_key

WITH per_value AS (
    SELECT source, key_name, nullif(value, '') AS filled, count(*) AS holders
    FROM ${staged_rows} UNPIVOT INCLUDE NULLS (
        value FOR key_name IN (name_match, address_norm, street_num, city_norm, state_norm, zip5, phone10, web_domain)
    )
    GROUP BY ALL
)
SELECT
    source, key_name, sum(holders)::BIGINT AS total_rows, sum(IF(filled IS NULL, 0, holders))::BIGINT AS filled_rows,
    count(filled) AS distinct_values, max(IF(filled IS NULL, 0, holders)) AS top_value_rows
FROM per_value
GROUP BY ALL

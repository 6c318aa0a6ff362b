-- Master rows and list records with their match keys.
SELECT
    sides.*,
    name_norm,
    trim(list_reduce(
        short_forms,
        lambda line, entry: replace(line, ' ' || split_part(entry, ':', 1) || ' ', ' ' || split_part(entry, ':', 2) || ' '),
        regexp_replace(lower(concat_ws(' ', '', address_1, address_2, address_3, '')), '[^a-z0-9]+', ' ', 'g')
    )) AS address_norm,
    nullif(trim(lower(city)), '') AS city_norm,
    nullif(trim(upper(state)), '') AS state_norm,
    nullif(regexp_replace(zip, '\D', '', 'g')[:5], '') AS zip5,
    nullif(regexp_replace(primary_phone_number, '\D', '', 'g')[-10:], '') AS phone10,
    nullif(regexp_extract(trim(lower(website)), '^(https?://)?(www\.)?([^/?#]*)', 3), '') AS web_domain,
    coalesce(chosen_name, name_norm) AS name_match,
    nullif(regexp_extract(address_norm, '^\d*'), '') AS street_num
FROM ${both_sides} AS sides
CROSS JOIN ${abbreviations} AS postal(short_forms)
JOIN ${name_keys} ON name IS NOT DISTINCT FROM company_name
LEFT JOIN ${alias_keys} ON alias_norm = name_norm

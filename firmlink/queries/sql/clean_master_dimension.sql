SELECT * REPLACE (
    coalesce(trim(regexp_replace(company_name, '  +', ' ', 'g')), '') AS company_name,
    coalesce(trim(regexp_replace(address, '  +', ' ', 'g')), '') AS address,
    trim(city) AS city, trim(upper(state)) AS state, trim(zip) AS zip
)
FROM crm_company

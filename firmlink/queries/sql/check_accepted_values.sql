SELECT model_name AS bad_value, count(*) AS occurrences
FROM build_audit
WHERE model_name NOT IN ('dim_company', 'dim_company_duplicates', 'dim_record_status', 'dim_purchased_company', 'dm_naive_import')
GROUP BY ALL

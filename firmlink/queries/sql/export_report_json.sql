WITH exported AS (
    SELECT 'dim_company' AS table_name, [UNPACK(COLUMNS(*)::VARCHAR)] AS cells FROM ${import_company_lists}
    UNION ALL SELECT 'dim_record_status', [UNPACK(COLUMNS(*)::VARCHAR)] FROM ${record_status}
    UNION ALL SELECT 'dim_company_duplicates', [UNPACK(COLUMNS(*)::VARCHAR)] FROM ${duplicate_report}
    UNION ALL SELECT 'dm_naive_import', [UNPACK(COLUMNS(*)::VARCHAR)] FROM ${naive_import}
    UNION ALL SELECT unnest(['dim_company', 'dim_record_status', 'dim_company_duplicates', 'dm_naive_import']), NULL
)
SELECT table_name, count(cells) AS row_count, coalesce(sum(len(cells) - list_count(cells)), 0)::BIGINT AS null_fields
FROM exported
GROUP BY ALL

SELECT
    inserts.* REPLACE (
        (SELECT coalesce(max(company_id), 0) FROM crm_company) + row_number() OVER (ORDER BY inserts.company_id) AS company_id
    ),
    cluster_size
FROM ${insert_set} AS inserts JOIN ${duplicate_clusters} ON row_id = source_record_key AND row_id = cluster_id

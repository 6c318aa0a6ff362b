WITH master_as_list AS MATERIALIZED (
    SELECT 'master' AS source_file, * EXCLUDE (row_id, source_file, source) FROM ${both_sides} WHERE source = 'crm_company'
)
SELECT * FROM (
    WITH purchased_company AS (FROM master_as_list)
    SELECT r.row_num AS company_id, t.row_num AS matched_company_id, name_sim, addr_sim, tier
    FROM ${compared_pairs}
    WHERE tier IS NOT NULL AND matched_side = 'within_file'
)

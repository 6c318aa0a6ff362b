-- The pairs with a decided review whose rows exist. Scores are null for a pair that is no candidate.
WITH labels AS (
    SELECT
        printf('%s-%03d', source_file, row_num) AS record_key, company_id::VARCHAR AS matched_id,
        last(is_same ORDER BY reviewed_at, review_id) AS is_same
    FROM pair_reviews SEMI JOIN purchased_company USING (source_file, row_num) SEMI JOIN crm_company USING (company_id)
    WHERE pair_reviews.is_same IS NOT NULL
    GROUP BY 1, 2
)
SELECT labels.*, name_sim, addr_sim, same_place, same_contact, tier
FROM labels LEFT JOIN ${compared_pairs} USING (record_key, matched_id)

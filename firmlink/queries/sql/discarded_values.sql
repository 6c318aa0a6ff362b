WITH offers AS (
    SELECT t.row_num AS company_id, unnest([
        {key_name: 'zip5', held: t.zip5, offered: r.zip5},
        {key_name: 'phone10', held: t.phone10, offered: r.phone10},
        {key_name: 'web_domain', held: t.web_domain, offered: r.web_domain}
    ], recursive := true)
    FROM ${compared_pairs} SEMI JOIN ${best_match} USING (record_key, matched_id)
    WHERE matched_side = 'crm'
), votes AS (
    SELECT company_id, key_name, offered, count(*) AS votes FROM offers WHERE held IS NULL AND offered IS NOT NULL GROUP BY ALL
)
SELECT
    company_id, key_name, first(offered ORDER BY votes DESC, offered) AS offered_value,
    max(votes) AS supporting_records, count(*) AS distinct_values
FROM votes
GROUP BY ALL

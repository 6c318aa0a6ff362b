-- Every candidate pair once for each blocking pass that finds it.
SELECT * FROM (
    SELECT record_key, matched_side, matched_id, passes, tier, unnest([
        {pass_name: 'zip', found: zip_match, block_key: r.zip5},
        {pass_name: 'city', found: city_match, block_key: r.city_norm || '|' || r.state_norm},
        {pass_name: 'phone', found: phone_match, block_key: r.phone10},
        {pass_name: 'domain', found: domain_match, block_key: r.web_domain}
    ], recursive := true)
    FROM ${compared_pairs}
)
WHERE found

SELECT
    record_key, name_match, record.street_num, count(*) AS master_locations,
    count(*) FILTER (record.city_norm = master.city_norm AND record.state_norm = master.state_norm) AS same_city_locations,
    min(master.company_id) AS first_company_id
FROM ${judged_records} AS record JOIN ${stage_master} AS master USING (name_match)
WHERE status = 'new' AND record.street_num IS NOT NULL AND name_match <> ''
GROUP BY ALL

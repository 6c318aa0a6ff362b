-- Every candidate pair, with both staged rows as the structs r (record) and t (target).
WITH staged AS MATERIALIZED ${staged_rows}, blocks AS (
    SELECT row_id, unnest(['z' || zip5, 'c' || hex(city_norm) || ' ' || state_norm, 'p' || phone10, 'd' || web_domain]) AS block
    FROM staged
), met AS (
    SELECT one.row_id AS record_key, other.row_id AS matched_id, count(*) AS passes
    FROM blocks AS one JOIN blocks AS other USING (block)
    GROUP BY ALL
)
SELECT
    met.*, r, t,
    IF(t.source_file IS NULL, 'crm', IF(t.source_file < r.source_file, 'cross_file', 'within_file')) AS matched_side,
    jaro_winkler_similarity(r.name_match, t.name_match) AS name_sim,
    jaro_winkler_similarity(r.address_norm, t.address_norm) AS addr_sim,
    r.zip5 = t.zip5 AS zip_match,
    r.city_norm = t.city_norm AND r.state_norm = t.state_norm AS city_match,
    IF(r.street_num IS NULL, false, r.street_num = t.street_num) AS street_match,
    r.phone10 = t.phone10 AS phone_match,
    r.web_domain = t.web_domain AS domain_match,
    (street_match AND (zip_match OR city_match)) IS TRUE AS same_place,
    (street_match AND (phone_match OR domain_match)) IS TRUE AS same_contact,
    IF(same_place AND name_sim >= 0.85 AND addr_sim >= 0.70, 1, IF(same_contact AND name_sim >= 0.80, 2, NULL)) AS tier
FROM met
JOIN staged AS r ON r.row_id = record_key
JOIN staged AS t ON t.row_id = matched_id
WHERE r.source_file IS NOT NULL AND (t.source_file IS NULL OR (t.source_file, t.row_num) < (r.source_file, r.row_num))

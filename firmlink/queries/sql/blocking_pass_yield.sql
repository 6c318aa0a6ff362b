SELECT
    pass_name, count(passes) AS candidates, count(*) FILTER (passes = 1) AS sole_candidates,
    count(tier) AS duplicates, count(tier) FILTER (passes = 1) AS sole_duplicates
FROM (SELECT unnest(['zip', 'city', 'phone', 'domain']) AS pass_name) LEFT JOIN ${pairs_by_pass} USING (pass_name)
GROUP BY ALL

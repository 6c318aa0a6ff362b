WITH overlap AS (
    SELECT r.source_file, t.source AS matched_source, count(*) AS duplicate_pairs, count(DISTINCT record_key) AS records
    FROM ${compared_pairs}
    WHERE tier IS NOT NULL
    GROUP BY ALL
)
SELECT overlap.*, records / list_size AS overlap_share
FROM overlap JOIN (SELECT source_file, count(*) AS list_size FROM purchased_company GROUP BY ALL) USING (source_file)

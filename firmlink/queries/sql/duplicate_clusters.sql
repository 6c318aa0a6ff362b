WITH RECURSIVE members AS MATERIALIZED ${both_sides}, links AS MATERIALIZED (
    SELECT unnest([record_key, matched_id]) AS one, unnest([matched_id, record_key]) AS other FROM ${duplicate_report}
), reachable (start, row_id) AS (
    SELECT row_id, row_id FROM members
    UNION
    SELECT start, other FROM reachable JOIN links ON one = row_id
)
SELECT start AS row_id, first(members.row_id ORDER BY source_file NULLS FIRST, row_num) AS cluster_id, count(*) AS cluster_size
FROM reachable JOIN members USING (row_id)
GROUP BY start

WITH settings AS (
    SELECT *, unnest([70, 75, 80, 85, 90, 95]) AS tier2_name
    FROM (SELECT *, unnest([60, 70, 80, 90]) AS tier1_address FROM (SELECT unnest([75, 80, 85, 90, 95]) AS tier1_name))
), trials AS (
    SELECT settings.*, is_same, (
        same_place AND name_sim >= tier1_name / 100 AND addr_sim >= tier1_address / 100
        OR same_contact AND name_sim >= tier2_name / 100
    ) IS TRUE AS predicted
    FROM settings LEFT JOIN ${labelled_pairs} ON true
)
SELECT
    tier1_name, tier1_address, tier2_name,
    count(*) FILTER (predicted AND is_same) AS true_positives,
    count(*) FILTER (predicted AND NOT is_same) AS false_positives,
    count(*) FILTER (NOT predicted AND is_same) AS false_negatives,
    2 * true_positives / greatest(2 * true_positives + false_positives + false_negatives, 1) AS f1
FROM trials
GROUP BY 1, 2, 3

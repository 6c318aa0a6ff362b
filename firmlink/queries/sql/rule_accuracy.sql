SELECT
    count(tier) FILTER (is_same) AS true_positives,
    count(tier) FILTER (NOT is_same) AS false_positives,
    count(*) FILTER (is_same AND tier IS NULL) AS false_negatives,
    count(*) FILTER (NOT is_same AND tier IS NULL) AS true_negatives,
    count(*) FILTER (is_same AND name_sim IS NULL) AS missed_by_blocking,
    true_positives / nullif(true_positives + false_positives, 0) AS match_precision,
    true_positives / nullif(true_positives + false_negatives, 0) AS match_recall
FROM ${labelled_pairs}

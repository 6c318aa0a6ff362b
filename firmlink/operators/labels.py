"""Evaluate the match rule against data stewards' labels and tune its thresholds."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlink.functions.display import record_key
from firmlink.operators.blocking import agree_on
from firmlink.operators.pairs import classify_pairs
from firmlink.operators.ranking import first_per_group
from firmlink.operators.skew import lookup_join
from firmlink.operators.staging import IS_MASTER, IS_RECORD
from firmlink.rules import DEFAULT_RULE, Key, MatchRule, Thresholds
from firmlink.scratch import materialize, measure

PAIR_KEY = ("record_key", "company_id")

# Threshold values for the grid search, in percent.
THRESHOLD_GRID = {
    "tier1_name": (75, 80, 85, 90, 95),
    "tier1_address": (60, 70, 80, 90),
    "tier2_name": (70, 75, 80, 85, 90, 95),
}

F1_SQL = "nvl(try_divide(2 * true_positives, 2 * true_positives + false_positives + false_negatives), 0)"


def get_latest_labels(reviews: DataFrame) -> DataFrame:
    """Return the latest non-null `is_same` label for each reviewed pair."""
    decided = with_record_key(reviews).filter("is_same IS NOT NULL")
    return first_per_group(
        decided, PAIR_KEY, [F.desc("reviewed_at"), F.desc("review_id")]
    ).select(*PAIR_KEY, "is_same")


def with_record_key(reviews: DataFrame) -> DataFrame:
    """Add the `record_key` of each review's record."""
    return reviews.withColumn(
        "record_key", record_key(F.col("source_file"), F.col("row_num"))
    )


def classify_pairs_by_id(
    pair_ids: DataFrame,
    rows: DataFrame,
    rule: MatchRule = DEFAULT_RULE,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Classify pairs given by `record_key` and `company_id`, and flag those that blocking finds as `is_candidate`.

    Both rows are looked up by id, so no other pairs are compared. Pairs with a missing row are dropped.
    The `record` and `target` structs hold the `columns` of the two rows, by default those that the rule compares.
    """
    pair_ids = materialize(
        pair_ids.withColumn("master_id", F.col("company_id").cast("string"))
    )
    row_ids = pair_ids.selectExpr(
        "explode(array(record_key, master_id)) AS row_id"
    ).distinct()
    keys = F.struct(*columns or rule.compared_columns).alias("keys")
    pair_rows = measure(
        lookup_join(rows, row_ids, ["row_id"], "left_semi").select(
            "row_id", "source_file", keys
        )
    )
    records = pair_rows.narrowed(IS_RECORD, "row_id AS record_key", "keys AS record")
    targets = pair_rows.narrowed(IS_MASTER, "row_id AS master_id", "keys AS target")
    pairs = lookup_join(
        lookup_join(pair_ids, records, ["record_key"], "inner", PAIR_KEY),
        targets,
        ["master_id"],
        "inner",
        PAIR_KEY,
    )
    return (
        classify_pairs(pairs, rule)
        .withColumn("is_candidate", F.expr(shares_any_key_sql(rule.blocking_keys)))
        .drop("master_id")
    )


def shares_any_key_sql(keys: Sequence[Key]) -> str:
    """Return a SQL predicate that tests whether a pair agrees on at least one key. It is never null."""
    return f"({' OR '.join(map(agree_on, keys))}) IS TRUE"


def evaluate_rule(labelled_pairs: DataFrame) -> DataFrame:
    """Return one row with the rule's confusion matrix, precision and recall on classified, labelled pairs."""
    return labelled_pairs.withColumn(
        "predicted", F.expr("tier IS NOT NULL")
    ).selectExpr(
        "count_if(predicted AND is_same) AS true_positives",
        "count_if(predicted AND NOT is_same) AS false_positives",
        "count_if(NOT predicted AND is_same) AS false_negatives",
        "count_if(NOT predicted AND NOT is_same) AS true_negatives",
        "count_if(NOT is_candidate AND is_same) AS missed_by_blocking",
        "try_divide(count_if(predicted AND is_same), count_if(predicted)) AS match_precision",
        "try_divide(count_if(predicted AND is_same), count_if(is_same)) AS match_recall",
    )


def sweep_thresholds(labelled_pairs: DataFrame) -> DataFrame:
    """Return the confusion counts and `f1` of the standard rule for every combination in `THRESHOLD_GRID`.

    Pairs are first bucketed and counted by the highest value of each threshold that they meet, so the grid is
    applied to a few hundred rows at most.
    """

    def max_threshold_met_sql(
        threshold_name: str, score_column: str, keys: Sequence[Key]
    ) -> str:
        cases = " ".join(
            f"WHEN {score_column} >= {value} / 100 THEN {value}"
            for value in sorted(THRESHOLD_GRID[threshold_name])[::-1]
        )
        return f"CASE WHEN NOT {shares_any_key_sql(keys)} THEN -1 {cases} ELSE -1 END AS reached_{threshold_name}"

    location_keys, contact_keys = (tier.full_keys for tier in DEFAULT_RULE.tiers)
    bucketed = labelled_pairs.selectExpr(
        "is_same",
        max_threshold_met_sql("tier1_name", "name_sim", location_keys),
        max_threshold_met_sql("tier1_address", "addr_sim", location_keys),
        max_threshold_met_sql("tier2_name", "name_sim", contact_keys),
    )
    # A zero-count bucket keeps every combination in the result even if there are no labels.
    empty_bucket = labelled_pairs.sparkSession.sql("SELECT false, -1, -1, -1, 0L")
    bucket_counts = bucketed.groupBy(*bucketed.columns).count().union(empty_bucket)

    grid_sql = ", ".join(
        f"struct{combination}" for combination in product(*THRESHOLD_GRID.values())
    )
    predicted = """reached_tier1_name >= tier1_name AND reached_tier1_address >= tier1_address
                   OR reached_tier2_name >= tier2_name"""
    trials = bucket_counts.selectExpr(
        "*", f"inline(array({grid_sql})) AS ({', '.join(THRESHOLD_GRID)})"
    )
    by_combination = trials.withColumn("predicted", F.expr(predicted)).groupBy(
        *THRESHOLD_GRID
    )
    return by_combination.agg(
        F.expr("sum(IF(predicted AND is_same, count, 0)) AS true_positives"),
        F.expr("sum(IF(predicted AND NOT is_same, count, 0)) AS false_positives"),
        F.expr("sum(IF(NOT predicted AND is_same, count, 0)) AS false_negatives"),
    ).withColumn("f1", F.expr(F1_SQL))


def select_best_thresholds(sweep_results: DataFrame) -> DataFrame:
    """Return the sweep row with the highest F1 score, breaking ties in favour of the strictest thresholds."""
    return sweep_results.orderBy(*map(F.desc, ("f1", *THRESHOLD_GRID))).limit(1)


def as_thresholds(thresholds_df: DataFrame) -> Thresholds:
    """Convert a single row of percentages to `Thresholds` for `standard_rule`."""
    percents = thresholds_df.select(*THRESHOLD_GRID).first().asDict()
    return Thresholds(**{name: percent / 100 for name, percent in percents.items()})

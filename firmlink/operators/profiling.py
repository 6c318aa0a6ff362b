"""Profile match keys and blocking passes: completeness, frequent values and comparison cost."""

from collections.abc import Iterable, Sequence
from dataclasses import replace
from functools import reduce
from itertools import chain

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmlink.functions.display import source_label
from firmlink.functions.normalize import blank_to_null
from firmlink.operators.blocking import agree_on, is_filled
from firmlink.operators.copies import (
    duplicates_outside_crowds,
    group_copies,
    link_variants_of,
    pair_groups,
)
from firmlink.operators.counting import Counting, key_sets
from firmlink.operators.pairs import MATCHED_SIDE, with_scores
from firmlink.operators.ranking import top_per_group
from firmlink.operators.skew import Spread
from firmlink.operators.staging import IS_MASTER, IS_RECORD
from firmlink.rules import BLOCKING_KEYS, DEFAULT_RULE, PASSES, SAME_STREET_KEYS
from firmlink.scratch import materialize, create_small_df

PROFILED_KEYS = (
    "name_match",
    "address_norm",
    "street_num",
    "city_norm",
    "state_norm",
    "zip5",
    "phone10",
    "web_domain",
)
COUNTED_KEYS = {
    "distinct_names": "name_match",
    "distinct_phones": "phone10",
    "distinct_domains": "web_domain",
}
HOT_KEYS = ("name_match", "zip5", "phone10", "web_domain")
PERCENTILE_LEVELS = (5, 10, 25, 50, 75)

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_HLL_BITS = 14

_SCORE_BINS = 1000
_ALL_PASSES_MASK = (1 << len(PASSES)) - 1
_BLOCK_PAIR_COUNT_SQL = "records * master_rows + records * (records - 1) DIV 2"


def key_coverage(rows: DataFrame, keys: Sequence[str] = PROFILED_KEYS) -> DataFrame:
    """Count total rows, non-blank rows, distinct values and rows with the most frequent value, per source and key."""
    values = _with_source(rows).unpivot("source", list(keys), "key_name", "value")
    value_counts = values.groupBy(
        "source", "key_name", blank_to_null(F.col("value")).alias("value")
    ).count()
    return value_counts.groupBy("source", "key_name").agg(
        F.expr("sum(count) AS total_rows"),
        F.expr("sum(nvl2(value, count, 0)) AS filled_rows"),
        F.expr("count(value) AS distinct_values"),
        F.expr("max(nvl2(value, count, 0)) AS top_value_rows"),
    )


def estimate_distinct_keys(rows: DataFrame) -> DataFrame:
    """Estimate distinct names, phones and domains per source and for 'all'. Only sketches are shuffled."""
    sketches = (
        F.hll_sketch_agg(blank_to_null(F.col(key)), _HLL_BITS).alias(key)
        for key in COUNTED_KEYS.values()
    )
    per_source = (
        _with_source(rows)
        .groupBy("source")
        .agg(F.count("*").alias("total_rows"), *sketches)
    )
    estimates = (
        F.hll_sketch_estimate(F.hll_union_agg(key)).alias(name)
        for name, key in COUNTED_KEYS.items()
    )
    with_all = per_source.withColumn("source", F.expr("explode(array(source, 'all'))"))
    zero_total = create_small_df(
        rows.sparkSession, [("all", 0)], "source string, total_rows bigint"
    )
    with_all = with_all.unionByName(zero_total, allowMissingColumns=True)
    return with_all.groupBy("source").agg(
        F.sum("total_rows").alias("total_rows"), *estimates
    )


def estimate_frequent_keys(
    rows: DataFrame, inverse_support: int = 1000, keys: Sequence[str] = HOT_KEYS
) -> DataFrame:
    """Find the values that occur in at least 1 / `inverse_support` of a key's non-blank rows.

    Only sketches are shuffled. A frequent-items sketch never underestimates, and with ten counters per possible
    result it overestimates by less than a third of the threshold.
    """
    summaries = (
        f"""named_struct('key_name', '{key}', 'filled', count(nullif({key}, '')),
                         'top', approx_top_k(nullif({key}, ''), {2 * inverse_support}, {10 * inverse_support}))"""
        for key in keys
    )
    per_key = rows.selectExpr(f"array({', '.join(summaries)}) AS summaries").selectExpr(
        "inline(summaries)"
    )
    values = per_key.selectExpr(
        "key_name", "filled", "inline(top) AS (key_value, estimated_rows)"
    )
    return values.filter(
        f"key_value IS NOT NULL AND estimated_rows * {inverse_support} >= filled"
    ).drop("filled")


def find_largest_blocks(rows: DataFrame, limit: int = 20) -> DataFrame:
    """Return the blocks with the most candidate pairs in each blocking pass, without generating the pairs."""
    blocks_sql = ", ".join(
        f"'{name}', array({', '.join(key)})" for name, key in PASSES.items()
    )
    entries = rows.selectExpr(
        "source_file", f"stack({len(PASSES)}, {blocks_sql}) AS (pass_name, parts)"
    )
    block_sizes = (
        entries.filter("array_contains(parts, '') IS FALSE")
        .groupBy("pass_name", "parts")
        .agg(
            F.expr(f"count_if({IS_MASTER}) AS master_rows"),
            F.expr(f"count_if({IS_RECORD}) AS records"),
        )
        .selectExpr(
            "*",
            "array_join(parts, '|') AS block_key",
            f"{_BLOCK_PAIR_COUNT_SQL} AS pairs",
        )
    )
    ranked = top_per_group(
        block_sizes.filter("pairs > 0"),
        ["pass_name"],
        [F.desc("pairs"), "block_key"],
        limit,
        "block_rank",
    )
    return ranked.select(
        "pass_name", "block_rank", "block_key", "master_rows", "records", "pairs"
    )


def compute_pass_yield(rows: DataFrame) -> DataFrame:
    """Count the candidates and duplicates that each blocking pass finds, in total and exclusively.

    Candidate pairs are never generated. Block sizes give the number of pairs that agree on every pass in a set, and
    inclusion-exclusion over all sets gives the pairs unique to one pass. `passes` encodes each set as a bit mask.
    """
    groups = group_copies(rows)
    zero_counts = create_small_df(
        rows.sparkSession,
        [(_ALL_PASSES_MASK, 0, 0)],
        "passes int, candidates bigint, duplicates bigint",
    )
    candidates = (
        _count_candidates_per_block(groups, first_pass)
        for first_pass in range(len(PASSES))
    )
    counts = reduce(
        DataFrame.unionByName,
        [*candidates, _count_duplicates_per_pass_set(groups), zero_counts],
    )
    per_set = counts.groupBy("passes").agg(
        *(F.sum(name).alias(name) for name in ("candidates", "duplicates"))
    )

    with_pass_name = per_set.select(
        "*", F.posexplode(F.lit(list(PASSES))).alias("bit", "pass_name")
    )
    per_pass = with_pass_name.filter("getbit(passes, bit) = 1").groupBy("pass_name")
    return per_pass.agg(
        F.expr("sum(IF(bit_count(passes) = 1, candidates, 0)) AS candidates"),
        F.expr(
            "sum(IF(bit_count(passes) % 2 = 1, candidates, -candidates)) AS sole_candidates"
        ),
        F.expr("sum(duplicates) AS duplicates"),
        F.expr("sum(IF(bit_count(passes) = 1, duplicates, 0)) AS sole_duplicates"),
    )


def score_quantiles(
    rows: DataFrame, levels: Sequence[int] = PERCENTILE_LEVELS
) -> DataFrame:
    """Compute name and address score percentiles per matched side, over candidates with the same street number.

    Exact duplicates are represented as weights, which Spark's quantile sketch does not support. Instead, a fixed-size
    histogram locates the bin that contains each percentile, and only that bin's distinct scores are ranked.
    """
    pairs = with_scores(
        pair_groups(group_copies(rows, per_list=True), SAME_STREET_KEYS)
    )
    group_columns = ["matched_side", "score_name"]
    scores = pairs.selectExpr(
        f"{MATCHED_SIDE} AS matched_side", "pairs", "name_sim", "addr_sim"
    ).unpivot(
        ["matched_side", "pairs"], ["name_sim", "addr_sim"], "score_name", "score"
    )
    weights = materialize(
        scores.groupBy(*group_columns, "score").agg(F.sum("pairs").alias("weight"))
    )
    weights = weights.withColumn("range", F.expr(f"floor(score * {_SCORE_BINS})"))

    group_window = Window.partitionBy(*group_columns)
    histogram = (
        weights.groupBy(*group_columns, "range")
        .agg(F.sum("weight").alias("in_range"))
        .withColumns(
            {
                "pairs": F.sum("in_range").over(group_window),
                "below": F.sum("in_range").over(group_window.orderBy("range"))
                - F.col("in_range"),
            }
        )
    )
    percentile_bins = (
        histogram.withColumn("percent_level", F.explode(F.lit(list(levels))))
        .withColumn("place", F.expr("ceil(pairs / 100 * percent_level) - below"))
        .filter("place BETWEEN 1 AND in_range")
    )
    cumulative_weight = F.sum("weight").over(
        Window.partitionBy(*group_columns, "percent_level").orderBy("score")
    )
    # Safe to broadcast: `percentile_bins` has one row per side, score name and level.
    ranked = weights.join(
        F.broadcast(percentile_bins), [*group_columns, "range"]
    ).withColumn("so_far", cumulative_weight)
    return (
        ranked.filter("so_far >= place")
        .groupBy(*group_columns, "percent_level", "pairs")
        .agg(F.min("score").alias("score"))
    )


def _count_candidates_per_block(groups: DataFrame, first_pass: int) -> DataFrame:
    """For each set of `passes` starting at `first_pass`, count the pairs per block of rows that agree on all of them.

    These blocks are nested within those of the first pass, so rows are repartitioned once by its key and counted
    within each partition. Rows with a hot key are pre-aggregated in place, so only their counts are shuffled.
    """
    key, *later_keys = BLOCKING_KEYS[first_pass:]
    rows = groups.filter(is_filled(key)).selectExpr(
        *key, *chain(*later_keys), f"{IS_MASTER} AS is_master", "copies"
    )
    filled_mask_sql = (
        f"shiftleft({_bit_mask_sql(map(is_filled, (key, *later_keys)))}, {first_pass})"
    )
    pass_sets = F.expr(
        f"explode(sequence({1 << first_pass}, {_ALL_PASSES_MASK}, {2 << first_pass}))"
    )
    block_columns = [
        F.expr(f"IF(getbit(passes, {bit}) = 1, {column}, NULL)")
        for bit, later_key in enumerate(later_keys, start=first_pass + 1)
        for column in later_key
    ]

    def count_block_sizes(df: DataFrame) -> DataFrame:
        per_block = (
            df.withColumn("passes", pass_sets)
            .filter(f"passes & {filled_mask_sql} = passes")
            .groupBy(*key, "passes", *block_columns)
        )
        return per_block.agg(
            F.expr("sum(IF(is_master, copies, 0)) AS master_rows"),
            F.expr("sum(IF(is_master, 0, copies)) AS records"),
        )

    splits = [rows]
    if later_keys:
        key_distribution = Spread.of(rows, key)
        splits = [
            rows.filter(key_distribution.is_common),
            rows.filter(f"NOT ({key_distribution.is_common})").repartition(
                key_distribution.tasks, *key
            ),
        ]
    block_sizes = reduce(DataFrame.union, map(count_block_sizes, splits))
    return block_sizes.selectExpr(
        "passes", f"{_BLOCK_PAIR_COUNT_SQL} AS candidates", "0L AS duplicates"
    )


def _count_duplicates_per_pass_set(groups: DataFrame) -> DataFrame:
    """Return signed counts that sum to the number of duplicate pairs agreeing on exactly each set of `passes`."""
    pairs, skewed_groups = duplicates_outside_crowds(groups)
    agreement_mask_sql = _bit_mask_sql(map(agree_on, BLOCKING_KEYS))
    unskewed_counts = pairs.selectExpr(
        f"{agreement_mask_sql} AS passes", "0L AS candidates", "pairs AS duplicates"
    )
    return (
        unskewed_counts
        if skewed_groups is None
        else unskewed_counts.union(_count_duplicates_by_variant(skewed_groups))
    )


def _count_duplicates_by_variant(groups: DataFrame) -> DataFrame:
    """Like `_count_duplicates_per_pass_set`, but for groups with too many pairs to enumerate.

    Pairs that match without an address are counted once for every set of passes they agree on, and inclusion-exclusion
    applies each count to its subsets with alternating signs. The other pairs are generated, so their exact set of
    agreeing passes is computed directly.
    """
    counting = Counting.of(DEFAULT_RULE)
    contact_keys = counting.by_name.full_keys
    contact_key_sets = tuple(
        key_set
        for key_set in key_sets(SAME_STREET_KEYS)
        if set(key_set) & set(contact_keys)
    )
    contact_mask = sum(1 << SAME_STREET_KEYS.index(key) for key in contact_keys)
    links = link_variants_of(groups, replace(counting, key_sets=contact_key_sets))
    per_set = links.groupBy(
        F.expr(f"{_bit_mask_sql(map(agree_on, BLOCKING_KEYS))} AS agreed"),
        F.expr(f"record.pass_no < {len(contact_key_sets)} AS at_least"),
    ).agg(F.expr("sum(abs(pairs)) AS pairs"))
    subsets = per_set.withColumn(
        "passes", F.expr(f"explode(sequence(1, {_ALL_PASSES_MASK}))")
    ).filter(
        f"passes = agreed OR at_least AND passes & agreed = passes AND passes & {contact_mask} > 0"
    )
    signed_count_sql = "IF(bit_count(agreed ^ passes) % 2 = 0, pairs, -pairs)"
    return subsets.selectExpr(
        "passes", "0L AS candidates", f"{signed_count_sql} AS duplicates"
    )


def _with_source(rows: DataFrame) -> DataFrame:
    return rows.withColumn("source", source_label(F.col("source_file")))


def _bit_mask_sql(conditions: Iterable[str]) -> str:
    return " + ".join(
        f"IF({condition}, {1 << bit}, 0)" for bit, condition in enumerate(conditions)
    )

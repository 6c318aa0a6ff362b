"""Tests that work stays linear and evenly distributed when a hot key or duplicate group skews the data."""

import random

import pytest
from pyspark.sql import functions as F

from firmlink import settings
from firmlink.operators.best_match import (
    find_best_matches,
    select_best_match,
    classify_records,
)
from firmlink.operators.clusters import find_spanning_links
from firmlink.operators.contenders import MatchPreference, find_top_candidate_pairs
from firmlink.operators.pairs import (
    classify_pairs,
    describe_pairs,
    duplicate_pairs,
    generate_pairs,
)
from firmlink.operators.ranking import with_position
from firmlink.operators.skew import lookup_join, with_group_size, with_duplicate_flag
from firmlink.operators.staging import IS_RECORD
from firmlink.queries.common import staged_rows
from firmlink.rules import BLOCKING_KEYS, DEFAULT_RULE, Thresholds, standard_rule
from firmlink.scratch import create_small_df
from tests.helpers import (
    get_physical_plan,
    make_record,
    collect_sorted_rows,
    create_session,
    stage_inputs,
)

NUM_ROWS = 6000


@pytest.fixture(scope="module")
def copies(spark):
    return stage_inputs(
        spark,
        records=[
            make_record(f"list{row_num % 3}", row_num, "Willow Works")
            for row_num in range(1, NUM_ROWS + 1)
        ],
    )


@pytest.fixture(scope="module")
def branches(spark):
    """Stage distinct records that share a name, website and street number."""
    records = [
        make_record(
            "list",
            row_num,
            "Willow Works",
            f"9 Road {row_num}",
            str(row_num),
            **contact,
        )
        for row_num in range(1, NUM_ROWS + 1)
        for contact in [
            {"website": "willow.example", "primary_phone_number": str(row_num)}
        ]
    ]
    return stage_inputs(spark, records=records)


@pytest.mark.parametrize("group", ["copies", "branches"])
def test_matching_and_clustering_pair_counts_stay_linear(request, group):
    staged_df = request.getfixturevalue(group)
    pairs_df = find_top_candidate_pairs(
        staged_df.filter(IS_RECORD),
        staged_df,
        DEFAULT_RULE,
        MatchPreference(scores=("name_sim",)),
    )
    pair_count, matched_count = pairs_df.selectExpr(
        "count(*)", "count(DISTINCT record.row_id)"
    ).first()
    assert matched_count == NUM_ROWS - 1
    assert pair_count < 2 * NUM_ROWS
    assert find_spanning_links(staged_df).count() < 2 * NUM_ROWS


def test_generate_pairs_splits_large_block_into_balanced_tiles(copies):
    block_df = copies.filter("row_num <= 2000")
    tile_counts_df = (
        generate_pairs(block_df, block_df, BLOCKING_KEYS).groupBy("record.tile").count()
    )
    total_pairs, max_tile_pairs = tile_counts_df.agg(
        F.sum("count"), F.max("count")
    ).first()
    assert total_pairs == 2000 * 1999 // 2
    assert max_tile_pairs < total_pairs / 20


def test_optimized_matching_equals_exhaustive_when_neither_tier_is_more_lenient(
    crowded_spark, awkward_dir
):
    staged_df = staged_rows(crowded_spark, awkward_dir)
    rule = standard_rule(Thresholds(0.75, 0.6, 0.95))
    expected_df = select_best_match(
        describe_pairs(duplicate_pairs(staged_df.filter(IS_RECORD), staged_df, rule))
    )
    assert collect_sorted_rows(
        find_best_matches(staged_df.filter(IS_RECORD), staged_df, rule)
    ) == collect_sorted_rows(expected_df)


def test_name_prefilter_has_no_false_negatives(crowded_spark):
    rng = random.Random(1)
    names = {
        "".join(rng.choices("aeeez 1", k=rng.randrange(1, 14))) for _ in range(300)
    }
    staged_df = stage_inputs(
        crowded_spark,
        records=[
            make_record("a", row_num, name)
            for row_num, name in enumerate(sorted(names), 1)
        ],
    )
    rule = standard_rule(Thresholds(tier1_name=0.8))
    expected_df = classify_pairs(
        generate_pairs(staged_df, staged_df, rule.search_keys), rule
    ).filter("tier IS NOT NULL")
    assert (
        duplicate_pairs(staged_df, staged_df, rule).count()
        == expected_df.count()
        > 1000
    )


def test_matching_uses_only_equi_joins_and_partitioned_windows(copies):
    plan = get_physical_plan(classify_records(copies))
    assert not any(
        node in plan
        for node in ("Cartesian", "NestedLoop", "SinglePartition", "BatchEvalPython")
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_uses_salting_above_broadcast_threshold(spark, how):
    session = create_session(spark, {settings.BROADCAST_BYTES: 50})
    df = session.range(300).selectExpr(
        "id AS row_id", "IF(id < 100, 'hot', nullif(string(id % 7), '0')) AS key"
    )
    lookup_df = create_small_df(
        session,
        [("hot", 1), ("hot", 2), ("3", 3), ("unused", 4), (None, 5)],
        "key string, value int",
    )
    joined_df = lookup_join(df, lookup_df, ["key"], how)
    assert "salt" in get_physical_plan(
        joined_df
    ) and "Broadcast" not in get_physical_plan(joined_df)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        df.join(lookup_df, "key", how)
    )


def test_group_sizes(spark):
    df = spark.range(900).selectExpr(
        "id AS row_id", "IF(id < 300, 'hot', string(id DIV 2)) AS key"
    )
    assert collect_sorted_rows(
        with_group_size(df, "key", "size").groupBy("size").count()
    ) == [(2, 600), (300, 300)]


def test_duplicate_flag_distributes_hot_key_without_sort_merge_join(spark):
    session = create_session(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    key_expr = "CASE WHEN id < 10000 THEN 'hot' WHEN id < 20000 THEN string(id DIV 2) ELSE string(id) END AS key"
    flagged_df = with_duplicate_flag(
        session.range(30_000).selectExpr("id AS row_id", key_expr), "key", "repeats"
    )
    checked_df = flagged_df.selectExpr(
        "repeats = (row_id < 20000) AS is_right", "spark_partition_id() AS task"
    )
    partition_counts = checked_df.groupBy("is_right", "task").count().collect()
    assert all(
        is_correct and count < 30_000 / 6 for is_correct, _, count in partition_counts
    )
    assert "SortMergeJoin" not in get_physical_plan(flagged_df)


def test_positions_have_no_gaps_across_partitions(spark):
    session = create_session(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    numbered_df = with_position(
        session.range(5000).repartition(5), [F.desc("id")], "position", after=2**40
    )
    assert numbered_df.rdd.getNumPartitions() > 1
    assert (
        numbered_df.filter(F.col("position") == 2**40 + 5000 - F.col("id")).count()
        == 5000
    )

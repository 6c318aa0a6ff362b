"""Tests for sorting and row numbering with range partitions derived from bucket counts."""

import pytest
from pyspark.sql import functions as F

from firmlink.operators import record_order
from firmlink.operators.deliverables import compute_balanced_ranges
from firmlink.operators.pairs import (
    find_skewed_blocks_for_keys,
    describe_pairs,
    duplicate_pairs,
)
from firmlink.operators.record_order import RecordRanges, number_in_record_order
from firmlink.plans.build import run_build
from firmlink.rules import DEFAULT_RULE
from firmlink.sources.tables import read_inputs
from tests.helpers import get_physical_plan, make_record, stage_inputs
from tests.work import recorded

NUM_ROWS = 60_000


@pytest.fixture
def records(spark):
    """Records skewed so one source file holds a third. Two other file names sort differently in UTF-8 and UTF-16."""
    name_expr = "CASE id % 6 WHEN 0 THEN '￿' WHEN 1 THEN '\U0001f600' WHEN 2 THEN 'hot' WHEN 3 THEN 'hot' END"
    return spark.range(NUM_ROWS).selectExpr(
        f"nvl({name_expr}, string(id % 9000)) AS source_file", "3 * id + 1 AS row_num"
    )


def count_rows_per_partition(df):
    return [count for _, count in df.groupBy(F.spark_partition_id()).count().collect()]


@pytest.mark.parametrize(
    "least_buckets", [100_000, 1], ids=["all buckets", "sampled buckets"]
)
def test_rows_are_numbered_in_order_with_one_balanced_shuffle(
    records, monkeypatch, least_buckets
):
    monkeypatch.setattr(record_order, "_LEAST_BUCKETS", least_buckets)
    ranges = RecordRanges.of(records)
    assert (ranges.rows_before is None) == (least_buckets == 1)
    assert (
        len(sizes := count_rows_per_partition(ranges.deal(records))) == 8
        and max(sizes) < 1.3 * NUM_ROWS / 8
    )

    numbered_df = number_in_record_order(records, "number", after=2**40)
    assert (
        get_physical_plan(numbered_df).count("Exchange")
        == get_physical_plan(numbered_df).count("Sort ")
        == 1
    )
    rows = numbered_df.collect()
    assert [row.number for row in rows] == list(range(2**40 + 1, 2**40 + NUM_ROWS + 1))
    assert rows == sorted(rows, key=lambda row: (row.source_file.encode(), row.row_num))


def test_precomputed_ranges_balance_pairs_of_adjacent_duplicates(spark):
    unique_records = [
        make_record("a", row_num, f"Firm {row_num}", f"{row_num} Oak Rd")
        for row_num in range(1, 8000)
    ]
    df = stage_inputs(
        spark,
        records=unique_records
        + [
            make_record("b", row_num, "Willow Works", zip="2")
            for row_num in range(1, 1000)
        ],
    )
    ranges = compute_balanced_ranges(
        df,
        DEFAULT_RULE.search_keys,
        find_skewed_blocks_for_keys(df, df, DEFAULT_RULE.search_keys),
    )
    sizes = count_rows_per_partition(
        ranges.deal(describe_pairs(duplicate_pairs(df, df)))
    )
    assert sum(sizes) == 999 * 998 // 2 and max(sizes) < sum(sizes) / 3


def test_build_scores_once_and_writes_each_row_once(
    spark, larger_sample_dir, warehouse, tmp_path
):
    with recorded(spark, tmp_path) as metrics:
        run_build(warehouse, read_inputs(spark, larger_sample_dir))
    assert sum("score_batch" in plan for plan in metrics.plans) == 1
    assert metrics.rows_written == sum(
        warehouse.describe(table).size for table in warehouse.tables()
    )
    assert not any("rangepartitioning" in plan for plan in metrics.plans)

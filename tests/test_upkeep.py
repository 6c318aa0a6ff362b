"""Tests that compaction limits a table's folder count and cleanup deletes only the current run's superseded folders."""

import pyarrow.parquet as pq

from firmlink.plans import catalog, upkeep
from firmlink.scratch import create_small_df
from firmlink.sources.warehouse import Warehouse
from tests.helpers import company, collect_sorted_rows


def test_compaction_merges_small_writes_without_rewriting_large_base(spark, warehouse):
    warehouse.replace("numbers", spark.range(10_000).selectExpr("id", "0L AS load"))
    (base_folder,), expected = warehouse.folders("numbers"), dict.fromkeys(
        range(10_000), 0
    )
    for load_id in range(1, 13):
        with warehouse.update() as update:
            df = create_small_df(spark, [(load_id % 5, load_id)], "id long, load long")
            update.overwrite(
                "numbers", df, f"id = {load_id % 5} OR id = {100 + load_id}"
            )
        upkeep.compact(warehouse, most_folders=3)
        expected[load_id % 5] = load_id
        del expected[100 + load_id]
        assert (
            warehouse.folders("numbers")[0] == base_folder
            and len(warehouse.folders("numbers")) <= 3
        )
    assert collect_sorted_rows(warehouse.read("numbers")) == sorted(
        expected.items(), key=repr
    )
    assert warehouse.describe("numbers").size == len(expected)


def test_unused_folders_from_other_runs_are_listed_but_not_deleted(spark, warehouse):
    warehouse.replace("numbers", spark.range(1))
    first_folders = warehouse.folders("numbers")
    later_run = Warehouse(spark, warehouse.root)
    later_run.replace("numbers", spark.range(2))
    second_folders = later_run.folders("numbers")
    later_run.replace("numbers", spark.range(3))
    assert (upkeep.reclaim(later_run), later_run.unused_folders()) == (
        second_folders,
        first_folders,
    )

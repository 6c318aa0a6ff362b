"""Tests for atomic table replace, append and upsert operations."""

import pyarrow.parquet as pq
import pytest

from firmlink.plans import upkeep
from firmlink.scratch import create_small_df
from firmlink.sources.warehouse import MissingTable, Warehouse
from tests.helpers import collect_sorted_rows

SCHEMA = "id bigint, name string"


@pytest.fixture
def table(spark):
    return lambda *rows: create_small_df(spark, rows, SCHEMA)


def test_reading_missing_table_raises_unless_schema_is_given(warehouse):
    with pytest.raises(MissingTable):
        warehouse.read("names")
    assert warehouse.read("names", SCHEMA).isEmpty()


def test_root_path_can_contain_glob_characters(spark, tmp_path, table):
    assert collect_sorted_rows(
        Warehouse(spark, str(tmp_path / "[x]*")).replace("names", table((1, "a")))
    ) == [(1, "a")]


def test_replace_with_empty_table_drops_appended_rows_and_preserves_columns(
    spark, warehouse, table
):
    for row in [(1, "a"), (2, "b")]:
        with warehouse.update() as update:
            update.append("names", table(row))
    snapshot_df = warehouse.read("names")
    warehouse.replace("names", table())
    reopened_df = Warehouse(spark, warehouse.root).read("names")
    assert (reopened_df.columns, reopened_df.count()) == (["id", "name"], 0)
    assert collect_sorted_rows(snapshot_df) == [(1, "a"), (2, "b")]


def test_failed_update_commits_no_tables(warehouse, table):
    warehouse.replace("names", table((1, "kept")))
    with pytest.raises(ConnectionError), warehouse.update("doomed") as update:
        update.replace("names", table((1, "lost")))
        update.append("others", table((2, "lost")))
        raise ConnectionError
    assert collect_sorted_rows(warehouse.read("names")) == [(1, "kept")]
    assert not warehouse.has("others") and not warehouse.was_applied("doomed")


def test_upsert_replaces_matched_rows_and_inserts_new_rows_without_deleting(
    warehouse, table
):
    warehouse.replace("names", table((1, "a"), (2, "b")))
    with warehouse.update() as update:
        update.upsert("names", table((3, "c")), "id")
    assert collect_sorted_rows(warehouse.read("names")) == [
        (1, "a"),
        (2, "b"),
        (3, "c"),
    ]
    with warehouse.update() as update:
        update.upsert("names", table((2, None), (4, "d")), "id")
    assert collect_sorted_rows(warehouse.read("names")) == [
        (1, "a"),
        (2, None),
        (3, "c"),
        (4, "d"),
    ]


def test_upsert_writes_only_incoming_rows_until_compaction(spark, warehouse, table):
    warehouse.replace("names", spark.range(100_000).selectExpr("id", "'old' AS name"))
    for name in ("first", "second"):
        with warehouse.update() as update:
            update.upsert("names", table((7, name)), "id")
        assert len(pq.read_table(warehouse.folders("names")[-1])) == 1
    with warehouse.update() as update:
        update.append("names", table((-1, "appended")))
    for _ in ("as upserted", "as compacted"):
        names_df = Warehouse(spark, warehouse.root).read("names")
        assert collect_sorted_rows(names_df.groupBy("name").count()) == [
            ("appended", 1),
            ("old", 99_999),
            ("second", 1),
        ]
        upkeep.compact(warehouse, most_folders=1)
    assert len(warehouse.folders("names")) == 1


def test_overwrite_replaces_only_existing_rows_matching_predicate(
    spark, warehouse, table
):
    warehouse.replace("names", table((1, "a"), (2, "b"), (None, "c")))
    with warehouse.update() as update:
        update.overwrite("names", table((1, "d"), (1, "e")), "id < 2")
        assert (
            collect_sorted_rows(update.change("names").removed),
            update.size("names"),
        ) == ([(1, "a")], 4)
    with warehouse.update() as update:
        update.append("names", table((0, "f")))
    with warehouse.update() as update:
        update.delete("names", "name = 'e'")
    assert collect_sorted_rows(
        Warehouse(spark, warehouse.root).read("names"), "name"
    ) == [("b",), ("c",), ("d",), ("f",)]


def test_reopened_warehouse_finds_latest_commit(spark, warehouse):
    for batch in range(21):
        with warehouse.update(f"job-{batch}"):
            pass
        reopened = Warehouse(spark, warehouse.root)
        assert reopened.was_applied(f"job-{batch}") and not reopened.was_applied(
            f"job-{batch + 1}"
        )


def test_compaction_preserves_rows_and_leaves_old_folders_unreferenced(
    warehouse, table
):
    for row_id in range(3):
        with warehouse.update() as update:
            update.append("names", table((row_id, "a")))
    appended_folders = warehouse.folders("names")
    assert warehouse.unused_folders() == []
    upkeep.compact(warehouse, most_folders=2)
    assert warehouse.unused_folders() == sorted(appended_folders)
    assert warehouse.read("names").count() == 3

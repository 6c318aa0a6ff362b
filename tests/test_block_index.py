"""Test that block index lookups return the same rows as a full scan."""

import pytest

from firmlink import settings
from firmlink.operators import block_index
from firmlink.operators.blocking import filter_by_shared_block
from firmlink.plans import catalog, upkeep
from firmlink.queries.common import read_staged_keys
from firmlink.rules import BLOCKING_KEYS
from firmlink.sources.warehouse import Warehouse
from tests.helpers import collect_sorted_rows, create_session
from tests.work import recorded


@pytest.fixture(scope="module")
def indexed(spark, sample_dir, tmp_path_factory):
    """Return staged rows and their index, built by three writes with different bucket counts and then compacted."""
    session = create_session(spark, {settings.BUCKET_ENTRIES: 300})
    staged_df = read_staged_keys(session, sample_dir)
    warehouse = Warehouse(session, str(tmp_path_factory.mktemp("index")))
    for batch_number, condition in enumerate(("> 1", "= 1", "= 0")):
        batch_df = staged_df.filter(f"row_num % 20 {condition}")
        entries_df = block_index.build_index_entries(
            batch_df, BLOCKING_KEYS, batch_df.count()
        )
        with warehouse.update() as update:
            if batch_number:
                update.append(catalog.BLOCK_INDEX, entries_df)
            else:
                update.replace(
                    catalog.BLOCK_INDEX, entries_df, catalog.layout(catalog.BLOCK_INDEX)
                )
    upkeep.compact(warehouse, most_folders=2)
    assert len(warehouse.folders(catalog.BLOCK_INDEX)) == 2
    return staged_df, warehouse.read(catalog.BLOCK_INDEX)


@pytest.mark.parametrize(
    "sought", ["false", "row_num = 3", "row_num % 3 = 0"], ids=["none", "few", "many"]
)
def test_index_lookup_matches_full_scan(indexed, sought):
    staged_df, index_df = indexed
    matched_df = block_index.lookup_rows_by_block(
        index_df, staged_df.filter(sought), BLOCKING_KEYS
    )
    assert collect_sorted_rows(matched_df) == collect_sorted_rows(
        filter_by_shared_block(staged_df, staged_df.filter(sought), BLOCKING_KEYS)
    )


def test_lookup_falls_back_to_join_above_block_limit(indexed, monkeypatch):
    monkeypatch.setattr(block_index, "_MOST_BLOCKS_NAMED", 20)
    staged_df, index_df = indexed
    lookup_df = staged_df.filter("row_num % 3 = 0")
    matched_df = block_index.lookup_rows_by_block(index_df, lookup_df, BLOCKING_KEYS)
    assert collect_sorted_rows(matched_df) == collect_sorted_rows(
        filter_by_shared_block(staged_df, lookup_df, BLOCKING_KEYS)
    )


def test_large_lookup_reads_about_one_page_per_block(spark, warehouse, tmp_path):
    blocking_keys = [("phone10",)]
    row_count = 1_000_000
    lookup_count = 1250
    staged_df = spark.range(row_count).selectExpr(
        "id AS row_id", "string(id DIV 2) AS phone10"
    )
    with warehouse.update() as update:
        entries_df = block_index.build_index_entries(
            staged_df, blocking_keys, row_count
        )
        index_df = update.replace(
            catalog.BLOCK_INDEX, entries_df, catalog.layout(catalog.BLOCK_INDEX)
        )
    lookup_df = spark.range(lookup_count).selectExpr("string(id) AS phone10")
    with recorded(spark, tmp_path) as metrics:
        matched_rows = block_index.lookup_rows_by_block(
            index_df, lookup_df, blocking_keys
        ).collect()
    assert sorted(row.row_id for row in matched_rows) == list(range(2 * lookup_count))
    assert metrics.rows_read < 130 * lookup_count
    assert block_index.is_index_cheaper_than_scan(
        spark, row_count, lookup_count, blocking_keys
    )
    assert not block_index.is_index_cheaper_than_scan(
        spark, row_count, 8 * lookup_count, blocking_keys
    )

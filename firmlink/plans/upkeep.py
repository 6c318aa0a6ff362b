"""Warehouse maintenance: compaction, purging superseded rows and reclaiming storage."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlink.functions.display import source_label
from firmlink.operators.block_index import assign_buckets
from firmlink.plans import catalog
from firmlink.plans.published import refresh_published_views
from firmlink.plans.runs import side_jobs
from firmlink.sources.files import escape_glob
from firmlink.sources.warehouse import Part, Warehouse

MAX_FOLDERS = 12

_SIZE_RATIO = 2
_MAX_CONDITIONS_LENGTH = 1 << 16


def compact(warehouse: Warehouse, most_folders: int = MAX_FOLDERS) -> None:
    """Compact the newest folders of every table with more than `most_folders`. Loads and streams do this automatically.

    Compaction is size-tiered: an older folder is included only if it is not much larger than the newer ones combined.
    This limits write amplification, so a small load does not trigger a rewrite of a large table.
    """
    fragmented = {
        table: parts
        for table, parts in _parts_by_table(warehouse).items()
        if len(parts) > most_folders
    }
    _compact_tables(
        warehouse,
        {
            table: _count_folders_to_keep(parts, most_folders)
            for table, parts in fragmented.items()
        },
    )


def purge_superseded_rows(warehouse: Warehouse) -> None:
    """Rewrite every table whose files still contain rows superseded by an overwrite or an upsert."""
    tables_to_purge = (
        table
        for table, parts in _parts_by_table(warehouse).items()
        if any(part.replaces or part.key for part in parts)
    )
    _compact_tables(warehouse, dict.fromkeys(tables_to_purge, 0))
    if warehouse.has(catalog.STAGED_ROWS):
        refresh_published_views(warehouse)


def reclaim(warehouse: Warehouse) -> list[str]:
    """Purge superseded rows, then delete and return the superseded folders written by this `Warehouse` instance.

    Table contents do not change, and an interruption at any point leaves every table readable. DataFrames over earlier
    versions become unreadable. Folders written by another process are never deleted; `unused_folders` lists those.
    """
    purge_superseded_rows(warehouse)
    return warehouse.remove_superseded()


def storage_report(warehouse: Warehouse) -> DataFrame:
    """Count the visible rows (`row_count`) and physically stored rows (`stored_rows`) per published table and source."""
    tagged_dfs = []
    for table in catalog.PUBLISHED_TABLES:
        visible_df = warehouse.read(table)
        folder = escape_glob(f"{warehouse.root}/{table}")
        stored_df = warehouse.spark.read.schema(visible_df.schema).parquet(
            folder, recursiveFileLookup=True
        )
        source = (
            F.col("source")
            if table == catalog.DIMENSION
            else source_label(F.col("source_file"))
        )
        tagged_dfs += [
            df.select(F.lit(table), source, F.lit(df is visible_df))
            for df in (visible_df, stored_df)
        ]
    per_source = (
        reduce(DataFrame.union, tagged_dfs)
        .toDF("table_name", "source", "is_seen")
        .groupBy("table_name", "source")
    )
    return per_source.agg(
        F.expr("count_if(is_seen) AS row_count"),
        F.expr("count_if(NOT is_seen) AS stored_rows"),
    )


def _parts_by_table(warehouse: Warehouse) -> dict[str, list[Part]]:
    return {table: warehouse.describe(table).parts for table in warehouse.tables()}


def _count_folders_to_keep(parts: Sequence[Part], most_folders: int) -> int:
    """Return how many of a table's oldest folders compaction can skip."""
    keep_count = most_folders - 1
    while keep_count and parts[keep_count - 1].rows <= _SIZE_RATIO * sum(
        part.rows for part in parts[keep_count:]
    ):
        keep_count -= 1
    have_same_key = len({part.key for part in parts[keep_count:]}) == 1
    return (
        keep_count
        if have_same_key
        and sum(len(part.replaces or "") for part in parts) <= _MAX_CONDITIONS_LENGTH
        else 0
    )


def _compact_tables(warehouse: Warehouse, keep_counts: Mapping[str, int]) -> None:
    if not keep_counts:
        return
    with warehouse.update("compact") as update, side_jobs(warehouse.spark) as submit:
        for table, keep_count in keep_counts.items():
            row_count = sum(
                part.rows for part in warehouse.describe(table).parts[keep_count:]
            )
            submit(
                update.fold,
                table,
                keep_count,
                partial(_apply_bucketing, table, row_count),
            )


def _apply_bucketing(table: str, count: int, rows: DataFrame) -> DataFrame:
    return assign_buckets(rows, count) if table == catalog.BLOCK_INDEX else rows

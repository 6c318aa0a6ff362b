"""A blocking index over staged rows, so that a load reads only the stored rows that are match candidates.

The index has one entry per row and populated blocking key, with all columns needed for pairing. It is partitioned by a
prefix of the block hash and sorted by that hash within partitions. Lookups use partition pruning and, for up to several
thousand blocks, the Parquet page index to skip unrelated pages. Lookup cost is then independent of the index size.
"""

from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from firmlink import settings
from firmlink.functions.literals import in_list_sql, pushdown_in_list_sql
from firmlink.operators import parcels
from firmlink.operators.blocking import build_block_entries
from firmlink.operators.skew import lookup_join
from firmlink.rules import Key
from firmlink.scratch import measure

_ENTRIES_PER_PAGE = 128
WRITER_OPTIONS = {
    "partitionBy": "bucket",
    "parquet.page.row.count.limit": str(_ENTRIES_PER_PAGE),
}
# Pages are only filtered by block, so min/max statistics on other columns would waste space.
WRITER_OPTIONS |= {
    "parquet.column.statistics.enabled": "false",
    "parquet.column.statistics.enabled#block": "true",
}

_MAX_BUCKET_BITS = 16
_BUCKETS_PER_TASK = 8
_HASH_PREFIX = f"shiftrightunsigned(block, {64 - _MAX_BUCKET_BITS})"
_BLOCKS_PER_SCAN = 500
_MOST_BLOCKS_NAMED = 32 * _BLOCKS_PER_SCAN


def build_index_entries(
    rows: DataFrame, keys: Sequence[Key], row_count: int
) -> DataFrame:
    """Build the index entries for about `row_count` staged rows, ready to be written with `WRITER_OPTIONS`."""
    return assign_buckets(
        build_block_entries(rows, keys).drop("pass_no"), row_count * len(keys)
    )


def assign_buckets(entries: DataFrame, count: int) -> DataFrame:
    """Hash-partition entries into a power-of-two number of buckets, sized for about `count` entries.

    The `bucket` id is the number of buckets plus the hash prefix, so writes of any size can share one table. A bucket
    with a hot block is written by multiple tasks.
    """
    dropped_bits = _MAX_BUCKET_BITS - _bucket_bits(count, entries.sparkSession)
    bucketed = entries.withColumn(
        "bucket",
        F.expr(
            f"int(shiftright({1 << _MAX_BUCKET_BITS} + {_HASH_PREFIX}, {dropped_bits}))"
        ),
    )
    bucket_group = F.expr(f"bucket DIV {_BUCKETS_PER_TASK}")
    return parcels.rebalance(bucketed, bucket_group).sortWithinPartitions(
        "bucket", "block"
    )


def lookup_rows_by_block(
    index: DataFrame, rows: DataFrame, keys: Sequence[Key]
) -> DataFrame:
    """Return the distinct indexed rows that share a block with any of `rows`."""
    blocks = build_block_entries(rows, keys).select("block").distinct()
    collected_blocks = (
        blocks.selectExpr(f"{_HASH_PREFIX} AS prefix", "block")
        .limit(_MOST_BLOCKS_NAMED + 1)
        .collect()
    )
    if len(collected_blocks) <= _MOST_BLOCKS_NAMED:
        # Batch adjacent hashes together, so that each scan has a short filter and reads its own range of buckets.
        scans = (
            index.filter(_block_filter_sql(batch))
            for batch in batched(sorted(collected_blocks), _BLOCKS_PER_SCAN)
        )
        entries = reduce(DataFrame.union, scans, index.limit(0))
    else:
        measured_blocks = measure(blocks)
        prefixes = (
            measured_blocks.frame.selectExpr(f"{_HASH_PREFIX} AS prefix")
            .distinct()
            .collect()
        )
        entries = lookup_join(
            index.filter(_bucket_filter_sql(prefixes)),
            measured_blocks,
            ["block"],
            "left_semi",
        )
    return entries.drop("block", "bucket").distinct()


def is_index_cheaper_than_scan(
    spark: SparkSession, entries: int, rows: int, keys: Sequence[Key]
) -> bool:
    """Return whether looking up `rows` rows in an index of `entries` entries reads less data than a full table scan.

    Each block costs one page if it is listed in a pushed-down filter, and one bucket otherwise. The index stores each
    row once per key, so a lookup must read less than `1 / len(keys)` of the pages or buckets to be cheaper.
    """
    num_blocks = rows * len(keys)
    num_buckets = 1 << _bucket_bits(entries, spark)
    num_read_units = (
        max(entries // _ENTRIES_PER_PAGE, num_buckets)
        if num_blocks <= _MOST_BLOCKS_NAMED
        else num_buckets
    )
    return num_blocks <= _BLOCKS_PER_SCAN or num_blocks * len(keys) < num_read_units


def _bucket_bits(entries: int, spark: SparkSession) -> int:
    return min(
        (entries // settings.bucket_entries(spark)).bit_length(), _MAX_BUCKET_BITS
    )


def _block_filter_sql(blocks: Sequence[Row]) -> str:
    return f"{_bucket_filter_sql(blocks)} AND {pushdown_in_list_sql('block', [row.block for row in blocks])}"


def _bucket_filter_sql(blocks: Iterable[Row]) -> str:
    buckets = {
        (1 << _MAX_BUCKET_BITS | block.prefix) >> dropped_bits
        for block in blocks
        for dropped_bits in range(_MAX_BUCKET_BITS + 1)
    }
    return in_list_sql("bucket", buckets)

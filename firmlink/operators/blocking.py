"""Blocking: pair rows that share a key, using a single equi-join for any number of keys.

Each row is exploded into one *entry* per fully populated key. Entries are joined on a hash of the key (`block`).
The join condition also compares the key columns, so hash collisions affect performance but not results.
The two sides of the join are aliased `record` and `target`, as in `target.zip5`.
"""

import sys
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlink import settings
from firmlink.operators import parcels
from firmlink.operators.skew import Spread, fits_broadcast, lookup_join, shared_columns
from firmlink.rules import Key
from firmlink.scratch import Measured, measure

# Keeps the probability of missing a block four times the size limit below one in a trillion.
_SAMPLES_PER_STRIPE = 16

# Pickle by value: `_filter_partition_by_shared_key` runs on executors that may not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def is_filled(key: Key) -> str:
    """Return a SQL predicate that is true if every key column is non-empty. It never evaluates to null."""
    return "(" + " AND ".join(f"{column} <> ''" for column in key) + ") IS TRUE"


def agree_on(key: Key) -> str:
    """Return a SQL predicate that is true if a pair is equal on every key column. Null inputs can make it null."""
    return (
        "(" + " AND ".join(f"record.{column} = target.{column}" for column in key) + ")"
    )


def block_hashes_sql(keys: Sequence[Key]) -> str:
    """Return SQL for an array of a row's block hash per key, with null for keys that are not fully populated."""
    blocks = (
        f"IF({is_filled(key)}, xxhash64({pass_no}, {', '.join(key)}), NULL)"
        for pass_no, key in enumerate(keys)
    )
    return f"array({', '.join(blocks)})"


def build_block_entries(df: DataFrame, keys: Sequence[Key]) -> DataFrame:
    """Return one entry per row and populated key, with the key's index as `pass_no` and its hash as `block`."""
    entries = df.selectExpr(
        "*", f"posexplode({block_hashes_sql(keys)}) AS (pass_no, block)"
    )
    return entries.filter("block IS NOT NULL")


def first_shared_key_sql(
    keys: Sequence[Key],
    covers: Callable[[int, int], bool] = lambda earlier, later: True,
) -> str:
    """Return a SQL predicate that is true if two entries match on their key and on no earlier key that covers it.

    This emits each pair once, however many keys it shares, and avoids a shuffle to deduplicate.
    """
    cases = []
    for pass_no, key in enumerate(keys):
        mismatches = [
            f"{agree_on(keys[earlier])} IS NOT TRUE"
            for earlier in range(pass_no)
            if covers(earlier, pass_no)
        ]
        cases.append(
            f"WHEN {pass_no} THEN {' AND '.join([agree_on(key), *mismatches])}"
        )
    # Compare `pass_no` by subtraction so the hash remains the only join key, which Spark sorts fastest.
    return f"record.pass_no - target.pass_no = 0 AND CASE record.pass_no {' '.join(cases)} END"


def find_skewed_blocks(records: DataFrame, targets: DataFrame) -> Measured:
    """Return the blocks that exceed the block limit, with the number of stripes to split each side into.

    Sizes are estimated from a sample. They only affect where a pair is compared, never whether it is compared.
    """
    limit = settings.block_limit(records.sparkSession)
    samples_per_stripe = min(limit, _SAMPLES_PER_STRIPE)
    combined = records.selectExpr("block", "true AS is_record").union(
        targets.selectExpr("block", "false")
    )
    sample_by_block = combined.sample(samples_per_stripe / limit, seed=0).groupBy(
        "block"
    )
    stripe_counts = sample_by_block.agg(
        F.expr(
            f"greatest(ceil(count_if(is_record) / {samples_per_stripe}), 1) AS record_stripes"
        ),
        F.expr(
            f"greatest(ceil(count_if(NOT is_record) / {samples_per_stripe}), 1) AS target_stripes"
        ),
    )
    return measure(stripe_counts.filter("record_stripes > 1 OR target_stripes > 1"))


def join_small_blocks(
    records: DataFrame, targets: DataFrame, condition: str
) -> DataFrame:
    """Join entries whose blocks are known not to be skewed."""
    return _sort_merge_join("block", records, targets, condition)


def join_blocks(
    records: DataFrame,
    targets: DataFrame,
    condition: str,
    prefilter: str = "true",
    skewed_blocks: Measured | None = None,
) -> DataFrame:
    """Join entries in blocks of any size, detecting `skewed_blocks` first unless the caller provides them.

    Each skewed block is split into a grid of tiles (Okcan and Riedewald 2011). Every pair falls into exactly
    one tile, and no tile is much larger than the block limit allows, so no task has to process a hot key.
    `prefilter` is a predicate that only reduces downstream work; it is applied only if there are skewed blocks.
    """
    skewed_blocks = skewed_blocks or find_skewed_blocks(records, targets)
    if not skewed_blocks.rows:
        return join_small_blocks(records, targets, condition)
    records = _repartition_by_tile(
        _replicate_to_tiles(records, skewed_blocks, "record", "target")
    )
    targets = _repartition_by_tile(
        _replicate_to_tiles(targets, skewed_blocks, "target", "record")
    )
    return _sort_merge_join("tile", records, targets, f"{prefilter} AND {condition}")


def sort_entries_by_tile(
    records: DataFrame, targets: DataFrame, skewed_blocks: Measured | None = None
) -> DataFrame:
    """Return the entries `join_blocks` would join, flagged with `is_record` and partitioned and sorted by `tile`."""
    skewed_blocks = skewed_blocks or find_skewed_blocks(records, targets)
    records = records.withColumn("is_record", F.lit(True))
    targets = targets.withColumn("is_record", F.lit(False))
    if not skewed_blocks.rows:
        entries = records.unionByName(targets).withColumnRenamed("block", "tile")
        return entries.repartition("tile").sortWithinPartitions("tile")
    records = _replicate_to_tiles(records, skewed_blocks, "record", "target")
    targets = _replicate_to_tiles(targets, skewed_blocks, "target", "record")
    return _repartition_by_tile(
        records.unionByName(targets).drop("block")
    ).sortWithinPartitions("tile")


def filter_by_shared_block(
    df: DataFrame, other_df: DataFrame, keys: Sequence[Key]
) -> DataFrame:
    """Return the rows of `df` that share a block with any row of `other_df`.

    If the blocks of `other_df` can be broadcast, `df` is scanned but not shuffled. Otherwise both are shuffled
    once on the columns common to all keys, with `other_df` pruned to its key columns.
    """
    if fits_broadcast(other_blocks := _distinct_blocks(other_df, keys)):
        return _filter_by_blocks(df, other_blocks, keys)
    other_keys = other_df.select(
        *dict.fromkeys(chain(*keys)), F.lit(True).alias("is_other")
    )
    combined = df.withColumn("is_other", F.lit(False)).unionByName(
        other_keys, allowMissingColumns=True
    )
    combined = combined.filter(" OR ".join(map(is_filled, keys)))
    partition_columns = shared_columns(keys)
    spread = Spread.of(combined, partition_columns)
    routed = combined.filter(f"NOT {spread.is_common}").selectExpr(
        "*",
        *(f"{is_filled(key)} AS in_pass_{pass_no}" for pass_no, key in enumerate(keys)),
        f"int(pmod(xxhash64({', '.join(partition_columns)}), {spread.tasks})) AS {parcels.TASK_COLUMN}",
    )
    receiver = parcels.whole_partition_receiver(
        partial(_filter_partition_by_shared_key, keys, df.columns)
    )
    hot_blocks = _distinct_blocks(other_df.filter(spread.is_common), keys)
    matched = parcels.exchange(routed, spread.tasks, receiver, df.schema)
    return (
        matched.union(_filter_by_blocks(df.filter(spread.is_common), hot_blocks, keys))
        if hot_blocks.rows
        else matched
    )


def _distinct_blocks(df: DataFrame, keys: Sequence[Key]) -> Measured:
    return measure(build_block_entries(df, keys).select("block").distinct())


def _filter_partition_by_shared_key(
    keys: Sequence[Key], columns: list[str], both: pa.Table
) -> Iterator[pa.Table]:
    is_other = both["is_other"].to_numpy()
    shares_key = np.zeros(len(both), bool)
    for pass_no, key in enumerate(keys):
        blocks = parcels.compute_group_ids(both, key)
        in_pass = both[f"in_pass_{pass_no}"].to_numpy()
        shares_key |= in_pass & np.isin(blocks, blocks[in_pass & is_other])
    yield both.filter(shares_key & ~is_other).group_by(
        columns, use_threads=False
    ).aggregate([]).select(columns)


def _filter_by_blocks(
    df: DataFrame, blocks: Measured, keys: Sequence[Key]
) -> DataFrame:
    """Return the rows in `blocks`. If those can't be broadcast, shuffle row ids per key and full rows only once."""
    entries = build_block_entries(df, keys)
    if fits_broadcast(blocks):
        return (
            lookup_join(entries, blocks, ["block"], "left_semi")
            .select(*df.columns)
            .distinct()
        )
    row_ids = (
        lookup_join(entries.select("block", "row_id"), blocks, ["block"], "left_semi")
        .select("row_id")
        .distinct()
    )
    return (
        lookup_join(df, row_ids, ["row_id"], "left_semi").select(*df.columns).distinct()
    )


def _sort_merge_join(
    join_key: str, records: DataFrame, targets: DataFrame, condition: str
) -> DataFrame:
    # The hint stops Spark from broadcasting entries based on the size estimate of the rows before the explode.
    join_condition = F.expr(f"record.{join_key} = target.{join_key} AND {condition}")
    return records.alias("record").join(
        targets.alias("target").hint("merge"), join_condition
    )


def _replicate_to_tiles(
    entries: DataFrame, skewed_blocks: Measured, side: str, other_side: str
) -> DataFrame:
    """Assign each entry to one stripe of its own side and replicate it across all stripes of the other side."""
    with_stripe_counts = lookup_join(entries, skewed_blocks, ["block"]).fillna(
        1, ["record_stripes", "target_stripes"]
    )
    striped = with_stripe_counts.selectExpr(
        "*",
        f"pmod(hash(row_id), {side}_stripes) AS {side}_stripe",
        f"explode(sequence(0, {other_side}_stripes - 1)) AS {other_side}_stripe",
    )
    tiles = striped.withColumn(
        "tile", F.expr("block ^ (record_stripe * target_stripes + target_stripe)")
    )
    return tiles.select(*entries.columns, "tile")


def _repartition_by_tile(tiles: DataFrame) -> DataFrame:
    # Set the partition count explicitly: tiles are small but compute-heavy, so Spark must not coalesce them.
    return tiles.repartition(settings.shuffle_partitions(tiles.sparkSession), "tile")

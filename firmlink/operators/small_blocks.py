"""Generate pairs within small blocks, shuffling each row once regardless of how many keys and sides it has.

When the blocking keys share columns, such as the street number in the default rule, partitioning by those columns
co-locates all of a row's blocks, so rows are expanded into block entries only after the shuffle. Rows with a hot value
in the shared columns are partitioned by block instead, as are all rows if the keys share no columns.
"""

import sys
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlink.operators import parcels
from firmlink.operators.blocking import (
    build_block_entries,
    block_hashes_sql,
    find_skewed_blocks,
    first_shared_key_sql,
    is_filled,
)
from firmlink.operators.skew import Spread, fits_broadcast, lookup_join, shared_columns
from firmlink.operators.staging import IS_RECORD
from firmlink.rules import Key
from firmlink.scratch import Measured, store

SIDE_FLAGS = ("is_record", "is_target")

# Pickle by value: blocks are grouped on executors, which may not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def combine_sides(records: DataFrame, targets: DataFrame) -> DataFrame:
    """Combine both sides with `SIDE_FLAGS` columns. Rows appear once if `records` is `targets` or its record rows."""
    if records is targets:
        return _with_side_flags(targets, "true", "true")
    if records.sameSemantics(targets.filter(IS_RECORD)):
        return _with_side_flags(targets, IS_RECORD, "true")
    records = _with_side_flags(records, "true", "false")
    targets = _with_side_flags(targets, "false", "true")
    return records.unionByName(targets, allowMissingColumns=True)


def pair_small_blocks(
    sides: DataFrame, keys: Sequence[Key], condition: str, skewed_blocks: Measured
) -> DataFrame:
    """Generate the pairs that satisfy `condition` in each block not in `skewed_blocks`, from `combine_sides` output.

    `record` and `target` are structs of `pass_no` and every column of `sides`, so prune unused columns first.
    """
    if skewed_blocks.rows and not fits_broadcast(skewed_blocks):
        entries = lookup_join(
            build_block_entries(sides, keys), skewed_blocks, ["block"], "left_anti"
        )
        blocks = entries.groupBy("block").agg(
            F.collect_list(F.struct("pass_no", *sides.columns)).alias("members")
        )
    else:
        blocks = _group_small_blocks(sides, keys, condition, skewed_blocks)
    records = blocks.selectExpr("members", "explode(members) AS record").filter(
        "record.is_record"
    )
    return records.selectExpr("record", "explode(members) AS target").filter(
        f"target.is_target AND ({condition})"
    )


def pair_unskewed_rows(
    sides: DataFrame, keys: Sequence[Key], condition: str
) -> tuple[DataFrame, DataFrame | None]:
    """Return the distinct pairs with at most one skewed row, and the skewed rows (None if there are none).

    A row is skewed if it belongs to any skewed block. Pairs of two such rows may be too many to enumerate, so the
    caller is responsible for counting them.
    """
    entries = build_block_entries(sides, keys)
    dedup_condition = f"({condition}) AND {first_shared_key_sql(keys)}"
    skewed_blocks = find_skewed_blocks(*map(entries.where, SIDE_FLAGS))
    if not skewed_blocks.rows:
        return pair_small_blocks(sides, keys, dedup_condition, skewed_blocks), None
    skewed_row_ids = (
        lookup_join(entries, skewed_blocks, ["block"], "left_semi")
        .selectExpr("row_id", "true AS in_crowd")
        .distinct()
    )
    flagged = lookup_join(sides, skewed_row_ids, ["row_id"])
    pairs = pair_small_blocks(
        flagged,
        keys,
        f"(record.in_crowd AND target.in_crowd) IS NULL AND {dedup_condition}",
        skewed_blocks,
    )
    return pairs, store(flagged.filter("in_crowd").drop("in_crowd", *SIDE_FLAGS))


def _with_side_flags(rows: DataFrame, *conditions: str) -> DataFrame:
    return rows.withColumns(dict(zip(SIDE_FLAGS, map(F.expr, conditions))))


def _group_small_blocks(
    sides: DataFrame, keys: Sequence[Key], condition: str, skewed_blocks: Measured
) -> DataFrame:
    """Collect the `members` of each block that can produce a pair, excluding the small set of `skewed_blocks`."""
    rows = sides.filter(" OR ".join(map(is_filled, keys)))
    partition_columns = shared_columns(keys)
    key_distribution = Spread.of(rows, partition_columns)
    passes_sql = f"sequence(0, {len(keys) - 1})"
    member_sql = f"struct(pass_no, {', '.join(sides.columns)})"
    self_match_sql = f"exists(array({member_sql}), record -> exists(array(record), target -> {condition}))"
    replicated = rows.selectExpr(
        "*",
        f"(is_record AND is_target AND exists({passes_sql}, pass_no -> {self_match_sql})) IS TRUE AS is_own_pair",
        f"{block_hashes_sql(keys)} AS blocks",
        f"explode(IF({key_distribution.is_common}, {passes_sql}, array(NULL))) AS only_pass",
    )
    partition_hash_sql = (
        f"nvl2(only_pass, blocks[only_pass], xxhash64({', '.join(partition_columns)}))"
    )
    block_exprs = (
        f"IF(nvl(only_pass = {pass_no}, true), blocks[{pass_no}], NULL) AS block_{pass_no}"
        for pass_no in range(len(keys))
    )
    partition_id_sql = f"int(pmod(nvl({partition_hash_sql}, 0), {key_distribution.tasks})) AS {parcels.TASK_COLUMN}"
    routed = replicated.selectExpr(
        *sides.columns, "is_own_pair", *block_exprs, partition_id_sql
    )
    excluded_blocks = (
        skewed_blocks.frame.select("block").toArrow()["block"].to_numpy()
        if skewed_blocks.rows
        else np.empty(0, np.int64)
    )
    receiver = parcels.whole_partition_receiver(
        partial(_collect_block_members, keys, sides.columns)
    )
    schema = (
        sides.withColumn("pass_no", F.lit(0))
        .selectExpr(f"array({member_sql}) AS members")
        .schema
    )
    return parcels.exchange(
        routed,
        key_distribution.tasks,
        receiver,
        schema,
        partial(_drop_excluded_blocks, len(keys), excluded_blocks),
    )


def _drop_excluded_blocks(
    passes: int, left_out: np.ndarray, rows: pa.Table
) -> pa.Table:
    """Keep rows with a block not in `left_out`. Block hashes do not compress, so replace them with a flag per pass."""
    has_block = np.zeros(len(rows), bool)
    for pass_no in range(passes):
        block_hashes = rows[f"block_{pass_no}"]
        in_pass = block_hashes.is_valid().to_numpy() & ~np.isin(
            block_hashes.fill_null(0).to_numpy(), left_out
        )
        rows = rows.drop_columns(f"block_{pass_no}").append_column(
            f"in_pass_{pass_no}", pa.array(in_pass)
        )
        has_block |= in_pass
    return rows.filter(has_block)


def _collect_block_members(
    keys: Sequence[Key], carried: Sequence[str], rows: pa.Table
) -> Iterator[pa.Table]:
    """Yield tables with one row per block. A singleton block is kept only if its row pairs with itself."""
    is_self_pair = rows["is_own_pair"].to_numpy()
    for pass_no, key in enumerate(keys):
        block_ids = parcels.compute_group_ids(rows, key)
        row_indices = np.flatnonzero(rows[f"in_pass_{pass_no}"].to_numpy())
        row_indices = row_indices[np.argsort(block_ids[row_indices], kind="stable")]
        _, block_starts, block_sizes = np.unique(
            block_ids[row_indices], return_index=True, return_counts=True
        )
        keep_mask = (block_sizes > 1) | is_self_pair[row_indices[block_starts]]
        if keep_mask.any():
            members = rows.select(carried).take(
                row_indices[np.repeat(keep_mask, block_sizes)]
            )
            members = members.add_column(
                0, "pass_no", pa.array(np.full(len(members), pass_no, np.int32))
            )
            offsets = pa.array(
                np.append(0, np.cumsum(block_sizes[keep_mask])), pa.int32()
            )
            yield pa.table(
                {
                    "members": pa.ListArray.from_arrays(
                        offsets, members.to_struct_array().combine_chunks()
                    )
                }
            )

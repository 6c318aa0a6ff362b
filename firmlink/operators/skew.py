"""Joins and group sizes that stay balanced when one key holds a large share of all rows."""

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmlink import settings
from firmlink.functions.literals import in_list_sql
from firmlink.operators import parcels
from firmlink.scratch import Measured, measure

_SAMPLING_INTERVAL = 256
_MAX_HOT_KEYS = 4096
_MAX_COMMON_VALUES = 1024
_MAX_ROWS_PER_TASK = 150_000

# `_flag_repeats` runs in tasks, on executors that need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class Spread:
    """How many `tasks` to deal rows to by a key, and SQL for whether a value `is_common`: too much for one task."""

    tasks: int
    is_common: str

    @classmethod
    def of(cls, rows: DataFrame, key: Sequence[str]) -> "Spread":
        """Scan the key once, into a sketch of fixed size. It decides only where a row goes, never a result."""
        # Hashed as text, so that `is_common` also holds in a table that has the key as a wider or narrower number.
        digest = f"xxhash64({', '.join(f'string({column})' for column in key)})"
        commonest = (
            f"approx_top_k({digest}, {_MAX_COMMON_VALUES}, {10 * _MAX_COMMON_VALUES})"
        )
        total, counts = rows.selectExpr("count(*)", commonest).first()
        tasks = settings.compute_num_tasks(rows.sparkSession, total, _MAX_ROWS_PER_TASK)
        common = [value for value, count in counts or () if count * tasks > total]
        return cls(tasks, in_list_sql(digest, common))


def shared_columns(keys: Sequence[Sequence[str]]) -> list[str]:
    """SQL: the columns that every key has, or a constant if there are none."""
    return [column for column in keys[0] if all(column in key for key in keys)] or ["0"]


def fits_broadcast(table: Measured) -> bool:
    """Whether a table is small enough to be sent to every executor."""
    return table.size_bytes <= settings.broadcast_bytes(table.frame.sparkSession)


def lookup_join(
    rows: DataFrame,
    table: DataFrame | Measured,
    keys: Sequence[str],
    how: str = "left",
    spread_by: Sequence[str] = ("row_id",),
) -> DataFrame:
    """Join rows to a table that has one or a few rows per key.

    The table is broadcast if its measured size allows. Otherwise each side is shuffled once: the rows of a common key
    are salted by `spread_by`, which should tell them apart, and only that key's rows of the table go to every salt.
    """
    if not isinstance(table, Measured):
        table = measure(table)
    if fits_broadcast(table):
        return rows.join(F.broadcast(table.frame), list(keys), how)
    if set(spread_by) <= set(keys):
        return rows.join(table.frame.hint("merge"), list(keys), how)
    is_common = Spread.of(rows, keys).is_common
    salted = _with_salt(rows, spread_by).withColumn(
        "salt", F.expr(f"IF({is_common}, salt, 0)")
    )
    salts = F.expr(
        f"explode(sequence(0L, IF({is_common}, {_num_salt_buckets(rows) - 1}L, 0L)))"
    )
    return salted.join(
        table.frame.withColumn("salt", salts).hint("merge"), [*keys, "salt"], how
    ).drop("salt")


def anti_join_by_key(rows: DataFrame, others: DataFrame, key: str) -> DataFrame:
    """An anti join of two stored tables that have most keys in common.

    Only the keys are joined. The rows of those that are left are then fetched from the stretch that they span.
    """
    left = measure(rows.select(key).join(others.select(key), key, "left_anti"))
    if not left.rows:
        return rows.limit(0)
    in_reach = F.col(key).between(*left.frame.agg(F.min(key), F.max(key)).first())
    found = lookup_join(
        rows.filter(in_reach), left, [key], "left_semi", spread_by=[key]
    )
    return rows.filter(F.col(key).isNull()).unionByName(found)


def with_group_size(rows: DataFrame, key: str, name: str) -> DataFrame:
    """Add the number of rows that share each row's `key`, which must not be null. Runs no job itself."""
    salted = _with_salt(rows, ["row_id"])
    per_salt = salted.groupBy(key, "salt").count()
    sizes = per_salt.select(
        key, "salt", F.sum("count").over(Window.partitionBy(key)).alias(name)
    )
    return salted.join(sizes.hint("merge"), [key, "salt"], "left").drop("salt")


def with_duplicate_flag(
    rows: DataFrame, key: str, name: str, row_count: int | None = None
) -> DataFrame:
    """Add whether another row shares each row's `key`, which must not be null. Shuffles the rows once; runs no job.

    A key that a thinned count sees twice is known to repeat. The commonest of those are broadcast, as digests so that
    their size has a bound, and their rows may go to any task. One window counts the rows of all other keys.
    Given a `row_count`, the rows travel in parcels instead, which is cheaper if all their columns will be read.
    """
    digest = F.md5(key).alias("hot_key")
    thinned = (
        rows.filter(f"pmod(xxhash64(row_id), {_SAMPLING_INTERVAL}) = 0")
        .groupBy(digest)
        .count()
        .filter("count > 1")
    )
    hot_keys = (
        thinned.orderBy(F.desc("count"), "hot_key")
        .limit(_MAX_HOT_KEYS)
        .selectExpr("hot_key", "true AS is_hot")
    )
    marked = rows.select("*", digest).join(F.broadcast(hot_keys), "hot_key", "left")
    if row_count is not None:
        tasks = settings.compute_num_tasks(rows.sparkSession, row_count)
        carried = F.expr("is_hot IS TRUE").alias(name)
        task = F.expr(
            f"int(pmod(IF(is_hot, xxhash64(row_id), xxhash64({key})), {tasks})) AS {parcels.TASK_COLUMN}"
        )
        routed = marked.select(*rows.columns, carried, task)
        flag = parcels.whole_partition_receiver(
            partial(_flag_duplicate_keys, key, name)
        )
        return parcels.exchange(
            routed, tasks, flag, routed.drop(parcels.TASK_COLUMN).schema
        )
    namesakes = F.count("*").over(
        Window.partitionBy(key, F.expr("IF(is_hot, hash(row_id), 0)"))
    )
    return marked.select(*rows.columns, F.coalesce("is_hot", namesakes > 1).alias(name))


def _flag_duplicate_keys(key: str, name: str, rows: pa.Table) -> Iterator[pa.Table]:
    groups = parcels.compute_group_ids(rows, [key])
    repeats = rows[name].to_numpy() | (np.bincount(groups)[groups] > 1)
    yield rows.drop_columns(name).append_column(name, pa.array(repeats))


def _num_salt_buckets(rows: DataFrame) -> int:
    return 4 * settings.shuffle_partitions(rows.sparkSession)


def _with_salt(rows: DataFrame, spread_by: Sequence[str]) -> DataFrame:
    return rows.withColumn(
        "salt", F.pmod(F.xxhash64(*spread_by), F.lit(_num_salt_buckets(rows)))
    )

"""Ranking and consecutive row numbering without an unpartitioned window over the whole table."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmlink.scratch import materialize

Columns = Sequence[Column | str]

# monotonically_increasing_id() stores the row index in this many low bits and the partition id above them.
_ROW_BITS = 33


def top_per_group(
    rows: DataFrame,
    group_by: Columns,
    order_by: Columns,
    limit: int,
    rank_column: str = "rank",
) -> DataFrame:
    """Return the top `limit` rows of each group, ranked from 1. Spark applies the group limit before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return rows.withColumn(rank_column, row_number).filter(f"{rank_column} <= {limit}")


def first_per_group(rows: DataFrame, group_by: Columns, order_by: Columns) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(rows, group_by, order_by, 1).drop("rank")


def top_rows(rows: DataFrame, order_by: Columns, limit: int) -> DataFrame:
    """Return the top `limit` rows, with `sort_position` as the first column."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return (
        rows.orderBy(*order_by)
        .limit(limit)
        .select(row_number.alias("sort_position"), "*")
    )


def row_index_in_partition() -> Column:
    """Return the zero-based index of each row within its partition."""
    return F.monotonically_increasing_id() % (1 << _ROW_BITS)


def with_position(
    rows: DataFrame, order_by: Columns, name: str, after: int = 0
) -> DataFrame:
    """Sort all rows and number them consecutively from `after` + 1."""
    return number_rows(sort_rows(rows, order_by), name, after)


def sort_rows(rows: DataFrame, order_by: Columns) -> DataFrame:
    """Sort and materialize. The input is materialized too, since sampling range bounds makes a sort read it twice."""
    return materialize(materialize(rows).orderBy(*order_by))


def number_rows(sorted_rows: DataFrame, name: str, after: int = 0) -> DataFrame:
    """Number the output of `sort_rows`, optionally filtered, consecutively from `after` + 1.

    Each partition numbers its own rows, offset by the total size of the preceding partitions, so only one count per
    partition is collected to the driver.
    """
    partition_sizes = dict(
        sorted_rows.select(F.spark_partition_id().alias("part"))
        .groupBy("part")
        .count()
        .collect()
    )
    offsets = accumulate(
        (
            partition_sizes.get(partition_id, 0)
            for partition_id in range(max(partition_sizes, default=0))
        ),
        initial=after + 1,
    )
    offset_sql = f"array({', '.join(f'{offset}L' for offset in offsets)})[int(shiftright({name}, {_ROW_BITS}))]"
    with_ids = sorted_rows.withColumn(name, F.monotonically_increasing_id())
    return with_ids.withColumn(
        name, F.expr(f"{offset_sql} + {name} % {1 << _ROW_BITS}")
    )

"""Change detection between two versions of a table."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

IS_ADDED, IS_REMOVED = "net > 0", "net < 0"


class TableChange(NamedTuple):
    """The change set of a write: the table `before` it, the rows `added` and `removed`, and the added row count."""

    before: DataFrame
    added: DataFrame
    removed: DataFrame | None
    added_rows: int | None = None


def difference(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the rows whose count changed, compared on the columns of `new_df`, with the count delta as `net`."""
    signed = old_df.selectExpr(*new_df.columns, "-1 AS sign").union(
        new_df.selectExpr("*", "1 AS sign")
    )
    return (
        signed.groupBy(*new_df.columns)
        .agg(F.expr("sum(sign) AS net"))
        .filter("net <> 0")
    )


def row_hash(columns: Sequence[str]) -> Column:
    """Return a 64-bit row hash that, unlike Spark's built-in hash, also depends on which columns are null."""
    return F.expr(
        f"xxhash64({', '.join(f'`{name}`, `{name}` IS NULL' for name in columns)})"
    )


def content_digest(row_hashes: Column) -> Column:
    """Aggregate `row_hash` values into a checksum of all rows that is independent of order and partitioning."""
    return F.concat_ws(":", F.count("*"), F.sum(row_hashes.cast("decimal(28)")))

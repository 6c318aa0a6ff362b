"""A set of source files (lists) of any size, with a compact predicate that lets scans skip other files' rows."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from firmlink import settings
from firmlink.functions.literals import in_list_sql, sql_text
from firmlink.operators.ranking import with_position
from firmlink.operators.skew import lookup_join
from firmlink.scratch import create_small_df, store


@dataclass(frozen=True)
class Lists:
    """A set of `count` source files, backed by a `table` with one row per `source_file`.

    For a small set, `names` holds the file names in byte order and the SQL `condition` matches exactly those files.
    For a large set, the names are not collected to the driver, and `condition` is a range predicate that matches
    every file from the first name to the `last`.
    """

    table: DataFrame
    count: int
    names: Sequence[str] | None
    condition: str
    last: str | None

    def __bool__(self) -> bool:
        return self.count > 0

    @classmethod
    def named(cls, spark: SparkSession, names: Sequence[str]) -> "Lists":
        """Create a set from file names that are already on the driver."""
        names = sorted(names)
        return cls._few(
            create_small_df(spark, [(name,) for name in names], "source_file string"),
            names,
        )

    @classmethod
    def of(cls, table: DataFrame) -> "Lists":
        """Create a set from a snapshot of a table with one row per source file."""
        spark = table.sparkSession
        limit = settings.max_collected_lists(table.sparkSession)
        head = table.orderBy("source_file").take(limit + 1)
        if len(head) <= limit:
            return cls._few(
                create_small_df(spark, head, table.schema),
                [row.source_file for row in head],
            )
        table = store(table)
        count, first, last = table.selectExpr(
            "count(*)", "min(source_file)", "max(source_file)"
        ).first()
        return cls(
            table,
            count,
            None,
            f"source_file >= {sql_text(first)} AND source_file <= {sql_text(last)}",
            last,
        )

    @classmethod
    def _few(cls, table: DataFrame, names: Sequence[str]) -> "Lists":
        return cls(
            table.coalesce(1),
            len(names),
            names,
            in_list_sql("source_file", names),
            max(names, default=None),
        )

    def rows_of(self, df: DataFrame, spread_by: str = "row_num") -> DataFrame:
        """Return the rows whose source file is in the set."""
        return (
            self._join(df, "left_semi", spread_by)
            if self.names is None
            else df.filter(self.condition)
        )

    def rows_between(self, df: DataFrame, spread_by: str = "row_num") -> DataFrame:
        """Return the rows that satisfy `condition` but whose source file is not in the set."""
        return (
            self._join(df, "left_anti", spread_by)
            if self.names is None
            else df.limit(0)
        )

    def rows_outside(self, df: DataFrame, spread_by: str = "row_num") -> DataFrame:
        """Return the rows whose source file is null or not in the set."""
        return df.filter(f"({self.condition}) IS NOT TRUE").union(
            self.rows_between(df, spread_by)
        )

    def numbered(self, column: str, offset: int) -> DataFrame:
        """Return each `source_file` with its position in byte order, starting at `offset + 1`."""
        if self.names is None:
            return with_position(
                self.table.select("source_file"), ["source_file"], column, offset
            )
        positions = [
            (source_file, position)
            for position, source_file in enumerate(self.names, start=offset + 1)
        ]
        return create_small_df(
            self.table.sparkSession, positions, f"source_file string, {column} bigint"
        ).coalesce(1)

    def _join(self, df: DataFrame, how: str, spread_by: str) -> DataFrame:
        joined = lookup_join(
            df.filter(self.condition),
            self.table.select("source_file"),
            ["source_file"],
            how,
            [spread_by],
        )
        return joined.select(*df.columns)

"""File-based tables with atomic multi-table commits.

Spark cannot overwrite plain files while reading them, and an interrupted overwrite loses the table.
Every write therefore goes to a new folder under `<root>/<table>`, which readers ignore until the next versioned
state file in `<root>/_updates` references it. Concurrent writers are not supported.
"""

import json
import string
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from itertools import pairwise, takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from firmlink.operators.changes import TableChange
from firmlink.operators.skew import anti_join_by_key
from firmlink.schemas import PARQUET_OPTIONS
from firmlink.scratch import create_small_df
from firmlink.sources import files


class MissingTable(LookupError):
    """Raised when a table has not been committed yet."""


class Layout(NamedTuple):
    """Storage settings: internal `working_columns` read only by the library's jobs, and Spark `writer` options."""

    working_columns: Sequence[str] = ()
    writer: Mapping[str, str] = {}


class Part(NamedTuple):
    """A table's data folder. It supersedes earlier rows that match the SQL predicate `replaces` or share its `key`."""

    name: str
    rows: int
    replaces: str | None = None
    key: str | None = None


@dataclass(frozen=True)
class Table:
    """Storage metadata for a table. `size` is the row count, or None if unknown after an upsert."""

    schema: dict
    layout: Layout
    parts: list[Part]
    size: int | None

    def layers(self) -> list[list[Part]]:
        """Split the parts into consecutive groups, starting a new group at each part with a `replaces` predicate."""
        start_indices = [
            index for index, part in enumerate(self.parts) if part.replaces or not index
        ]
        return [
            self.parts[start:stop] for start, stop in pairwise([*start_indices, None])
        ]


@dataclass(frozen=True)
class _State:
    """A warehouse snapshot at version `number`: the tables and the small job metadata in `notes`."""

    number: int = 0
    tables: dict[str, Table] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)


class Warehouse:
    """The committed tables under one root folder."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.root = root
        self._format = {"format": file_format, **(options or {})}
        self._last_seen = _State()
        self._written = files.ManagedFolders(spark)

    def has(self, table: str) -> bool:
        """Return whether the table has been committed."""
        return table in self._state().tables

    def tables(self) -> list[str]:
        """Return the sorted names of the committed tables."""
        return sorted(self._state().tables)

    def describe(self, table: str) -> Table:
        """Return the storage metadata of a committed table."""
        if not (metadata := self._state().tables.get(table)):
            raise MissingTable(f"{self.root} has no table {table}")
        return metadata

    def read(self, table: str, empty_schema: str | None = None) -> DataFrame:
        """Read a snapshot of the table without its working columns. Later updates do not affect the result.

        If the table does not exist, return an empty DataFrame with `empty_schema` if given, or raise otherwise.
        """
        if empty_schema and not self.has(table):
            return create_small_df(self.spark, [], empty_schema)
        metadata = self.describe(table)
        return self.read_parts(table, metadata).drop(*metadata.layout.working_columns)

    def note(self, name: str, default=None):
        """Return the value last committed under `name` through `Update.notes`."""
        return self._state().notes.get(name, default)

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Replace one table in its own transaction and return it as stored."""
        with self.update() as update:
            return update.replace(table, df)

    @contextmanager
    def update(
        self, label: str = "update", drop_other_tables: bool = False
    ) -> Iterator["Update"]:
        """Open a transaction that commits all table changes atomically on exit, unless the block raises.

        With `drop_other_tables`, tables that the update does not write are dropped from the new snapshot.
        """
        update = Update(self, self._state())
        yield update
        old_state = self._state()
        tables = (
            update.tables if drop_other_tables else old_state.tables | update.tables
        )
        new_state = _State(
            old_state.number + 1,
            tables,
            old_state.notes | update.notes | {_last_label_key(label): label},
        )
        files.write_file_atomically(
            self.spark,
            self._state_file(new_state.number),
            json.dumps(asdict(new_state)),
        )
        self._last_seen = new_state

    def was_applied(self, label: str) -> bool:
        """Return whether `label` is the last committed among the labels that differ only in their numeric suffix.

        Streaming jobs use this to skip a replayed micro-batch.
        """
        return self.note(_last_label_key(label)) == label

    def folders(self, table: str) -> list[str]:
        """Return the table's active data folders: its last full replacement and all later writes."""
        return [
            f"{self.root}/{table}/{part.name}" for part in self.describe(table).parts
        ]

    def unused_folders(self) -> list[str]:
        """Return folders orphaned by replaced tables and aborted updates. They can be deleted while no job runs."""
        tables = self.tables()
        all_folders = {
            f"{self.root}/{table}/{name}"
            for table in tables
            for name in files.list_names(self.spark, f"{self.root}/{table}")
        }
        return sorted(all_folders.difference(*map(self.folders, tables)))

    def remove_superseded(self) -> list[str]:
        """Delete the unused folders written by this instance. No update may be open and no old snapshot in use."""
        return self._written.remove(
            but={folder for table in self.tables() for folder in self.folders(table)}
        )

    def write_part(
        self, table: str, version: int, df: DataFrame, layout: Layout
    ) -> Part:
        """Write `df` to a new data folder of the table for the given version."""
        folder = self._written.new(f"{self.root}/{table}/{version:010d}")
        observation = Observation()
        observed_df = df.observe(observation, F.expr("count(*) AS rows"))
        observed_df.write.save(
            folder, **PARQUET_OPTIONS, **layout.writer, **self._format
        )
        return Part(folder.rpartition("/")[2], observation.get["rows"])

    def read_parts(self, table: str, metadata: Table) -> DataFrame:
        """Read the parts listed in `metadata`, excluding rows superseded by a later part (merge-on-read)."""

        def scan_parts(parts: Sequence[Part]) -> DataFrame:
            paths = [
                files.escape_glob(f"{self.root}/{table}/{part.name}") for part in parts
            ]
            schema = StructType.fromJson(metadata.schema)
            return self.spark.read.load(
                paths, schema=schema, ignoreInvalidPartitionPaths=True, **self._format
            )

        df = None
        for first_part, *later_parts in metadata.layers():
            appended_parts = list(takewhile(lambda part: not part.key, later_parts))
            layer_df = scan_parts([first_part, *appended_parts])
            df = (
                layer_df
                if df is None
                else df.filter(f"({first_part.replaces}) IS NOT TRUE").unionByName(
                    layer_df
                )
            )
            if remaining_parts := later_parts[len(appended_parts) :]:
                df = _apply_upserts(df, scan_parts(remaining_parts), remaining_parts)
        return df

    def _state(self) -> _State:
        """Return the latest state, using exponential search over versions to avoid listing old state files."""
        state = self._last_seen
        version, step = state.number, 1
        while step:
            if files.exists(self.spark, self._state_file(version + step)):
                version, step = version + step, 2 * step
            else:
                step //= 2
        if version > state.number:
            state_json = json.loads(
                files.read_text(self.spark, self._state_file(version))
            )
            tables = {
                name: Table(
                    meta["schema"],
                    Layout(*meta["layout"]),
                    [Part(*part) for part in meta["parts"]],
                    meta["size"],
                )
                for name, meta in state_json["tables"].items()
            }
            state = self._last_seen = _State(version, tables, state_json["notes"])
        return state

    def _state_file(self, version: int) -> str:
        return f"{self.root}/_updates/{version:010d}.json"


class Update:
    """An open transaction whose writes are not yet visible to readers. Each table can be changed at most once.

    Every write returns its rows as stored. `notes` are committed with the tables and must be small, plain JSON values.
    """

    def __init__(self, warehouse: Warehouse, base_state: _State):
        self.warehouse = warehouse
        self.tables: dict[str, Table] = {}
        self.notes: dict = {}
        self._before = base_state

    def has(self, table: str) -> bool:
        """Return whether the table will exist once this update is committed."""
        return table in self.tables or table in self._before.tables

    def read(self, table: str) -> DataFrame:
        """Read the table with this update's uncommitted changes applied, including its working columns."""
        return self.warehouse.read_parts(table, self._describe(table))

    def size(self, table: str) -> int:
        """Return the row count that the table will have once this update is committed."""
        row_count = self._describe(table).size
        return self.read(table).count() if row_count is None else row_count

    def change(self, table: str) -> TableChange | None:
        """Return this update's change to a pre-existing table, or None if unchanged. Upserts are not supported."""
        if table not in self.tables:
            return None
        *earlier_parts, part = self.tables[table].parts
        before_df = self.warehouse.read_parts(table, self._before.tables[table])
        delete_condition = part.replaces if earlier_parts else "true"
        return TableChange(
            before_df,
            self._written(table),
            before_df.filter(delete_condition) if delete_condition else None,
            part.rows,
        )

    def replace(
        self, table: str, df: DataFrame, layout: Layout = Layout()
    ) -> DataFrame:
        """Replace the entire table with `df`. Later writes reuse `layout`."""
        part = self.warehouse.write_part(table, self._before.number + 1, df, layout)
        return self._set(table, Table(df.schema.jsonValue(), layout, [part], part.rows))

    def append(self, table: str, df: DataFrame) -> DataFrame:
        """Append `df` to the table, creating the table if it does not exist."""
        return self._add(table, df)

    def overwrite(
        self, table: str, df: DataFrame, condition: str, num_replaced: int | None = None
    ) -> DataFrame:
        """Replace the rows that match a SQL condition with `df`, without rewriting existing files.

        The matching rows are counted unless the caller provides `num_replaced`.
        """
        if num_replaced is None:
            num_replaced = (
                self.read(table).filter(condition).count() if self.has(table) else 0
            )
        return self._add(
            table, df, num_replaced, replaces=condition if num_replaced else None
        )

    def delete(self, table: str, condition: str) -> None:
        """Delete the rows that match a SQL condition, if there are any."""
        if (
            self.has(table)
            and not (to_delete_df := self.read(table).filter(condition)).isEmpty()
        ):
            self.overwrite(table, to_delete_df.limit(0), condition)

    def upsert(self, table: str, df: DataFrame, key: str) -> DataFrame:
        """Replace rows with a matching `key` and insert the rest. Deletes nothing and does not read the table."""
        return self._add(table, df, None, key=key)

    def merge(
        self, table: str, df: DataFrame, key: str, layout: Layout = Layout()
    ) -> DataFrame:
        """Upsert by rewriting the whole table (copy-on-write). Use this when `df` replaces most of the rows."""
        if self.has(table):
            df = df.unionByName(anti_join_by_key(self.read(table), df, key))
        return self.replace(table, df, layout)

    def fold(
        self, table: str, num_kept: int, transform_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Compact the parts after the first `num_kept` into one.

        If any part is kept, either all or none of the compacted parts must be upserts.
        """
        metadata = self._describe(table)
        parts_to_compact = metadata.parts[num_kept:]
        compacted_df = transform_fn(
            self.warehouse.read_parts(table, replace(metadata, parts=parts_to_compact))
        )
        part = self.warehouse.write_part(
            table, self._before.number + 1, compacted_df, metadata.layout
        )
        if num_kept:
            conditions = " OR ".join(
                old_part.replaces for old_part in parts_to_compact if old_part.replaces
            )
            part = part._replace(
                replaces=conditions or None, key=parts_to_compact[0].key
            )
        self._set(
            table,
            replace(
                metadata,
                parts=[*metadata.parts[:num_kept], part],
                size=metadata.size if num_kept else part.rows,
            ),
        )

    def _add(
        self,
        table: str,
        df: DataFrame,
        num_replaced: int | None = 0,
        **part_fields: str | None,
    ) -> DataFrame:
        if not self.has(table):
            return self.replace(table, df)
        metadata = self._describe(table)
        part = self.warehouse.write_part(
            table, self._before.number + 1, df, metadata.layout
        )._replace(**part_fields)
        row_count = (
            None
            if None in (metadata.size, num_replaced)
            else metadata.size - num_replaced + part.rows
        )
        return self._set(
            table, replace(metadata, parts=[*metadata.parts, part], size=row_count)
        )

    def _set(self, table: str, metadata: Table) -> DataFrame:
        if self.tables.setdefault(table, metadata) is not metadata:
            raise ValueError(f"This update has already changed {table}.")
        return self._written(table)

    def _written(self, table: str) -> DataFrame:
        return self.warehouse.read_parts(
            table, replace(self.tables[table], parts=self.tables[table].parts[-1:])
        )

    def _describe(self, table: str) -> Table:
        return (
            self.tables.get(table)
            or self._before.tables.get(table)
            or self.warehouse.describe(table)
        )


def _last_label_key(label: str) -> str:
    return f"last {label.rstrip(string.digits)}"


def _apply_upserts(
    base_df: DataFrame, delta_df: DataFrame, parts: Sequence[Part]
) -> DataFrame:
    """Merge `delta_df` into `base_df`, dropping rows superseded by an upsert.

    `delta_df` must be a file scan of `parts`, and the first part must be an upsert.
    """
    key = parts[0].key
    upsert_folders = [part.name for part in parts if part.key]
    if len(parts) == 1:
        return delta_df.unionByName(base_df.join(delta_df, key, "left_anti"))
    delta_df = delta_df.withColumn(
        "_folder", F.expr("split_part(_metadata.file_path, '/', -2)")
    )
    latest_df = (
        delta_df.filter(F.col("_folder").isin(upsert_folders))
        .groupBy(key)
        .agg(F.max("_folder").alias("_latest"))
    )
    current_df = delta_df.join(latest_df, key, "left").filter(
        "(_folder < _latest) IS NOT TRUE"
    )
    return current_df.select(*base_df.columns).unionByName(
        base_df.join(latest_df, key, "left_anti")
    )

"""Shuffle wide rows as compressed Parquet payloads (parcels).

Spark shuffles row by row, with at least 16 bytes per string and a lightweight codec, so shuffling company rows takes
three times the disk space of their source table. This module packs rows for the same partition into one binary value.
"""

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

TASK_COLUMN = "task"

_MAX_BUFFER_BYTES = 48 * 1024 * 1024
_ROWS_PER_BATCH = 4096

# Pickle by value: the functions below run on executors, which may not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def deal(
    df: DataFrame,
    partition_id: Column,
    num_partitions: int,
    sort_columns: Sequence[str] = (),
) -> DataFrame:
    """Repartition like `repartitionById`, with a compressed shuffle.

    All columns are shuffled, so drop unused ones first. Payloads compress better if `sort_columns` puts similar
    rows next to each other.
    """
    if num_partitions == 1:
        return df.repartition(1)
    sort_table = partial(in_order, columns=(TASK_COLUMN, *sort_columns))
    return exchange(
        df.withColumn(TASK_COLUMN, partition_id),
        num_partitions,
        iter,
        df.schema,
        sort_table,
    )


def rebalance(df: DataFrame, group_id: Column) -> DataFrame:
    """Repartition like the `rebalance` hint: each integer `group_id` goes to one partition, or several if it is large."""
    return exchange(df.withColumn(TASK_COLUMN, group_id), None, iter, df.schema)


def exchange(
    df: DataFrame,
    num_partitions: int | None,
    receiver: Callable[[Iterator[pa.Table]], Iterable[pa.Table]],
    schema: StructType,
    preprocess: Callable[[pa.Table], pa.Table] = lambda table: table,
) -> DataFrame:
    """Shuffle rows by `TASK_COLUMN`, then apply `receiver` to each partition's tables to produce rows of `schema`.

    `preprocess` runs map-side on one chunk of rows at a time, to filter or combine them before the shuffle. If
    `num_partitions` is None, Spark coalesces small partitions and splits large ones.
    """

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in map(preprocess, _buffer_batches(batches)):
            partition_ids = table[TASK_COLUMN].to_numpy()
            sort_indices = np.argsort(partition_ids, kind="stable")
            table = table.drop_columns(TASK_COLUMN).take(sort_indices)
            unique_ids, starts, sizes = np.unique(
                partition_ids[sort_indices], return_index=True, return_counts=True
            )
            payloads = [
                _serialize_table(table.slice(start, size))
                for start, size in zip(starts, sizes)
            ]
            yield pa.record_batch(
                {
                    TASK_COLUMN: pa.array(unique_ids, pa.int32()),
                    "parcel": pa.array(payloads, pa.binary()),
                }
            )

    def unpack_and_process(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in receiver(
            _deserialize_table(payload.as_buffer())
            for batch in batches
            for payload in batch["parcel"]
        ):
            yield from table.to_batches(_ROWS_PER_BATCH)

    def process_single_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in receiver(
            preprocess(chunk).drop_columns(TASK_COLUMN)
            for chunk in _buffer_batches(batches)
        ):
            yield from table.to_batches(_ROWS_PER_BATCH)

    if num_partitions == 1:
        return df.repartition(1).mapInArrow(
            process_single_partition, schema.toNullable()
        )
    packed = df.mapInArrow(pack_batches, f"{TASK_COLUMN} int, parcel binary")
    shuffled = (
        packed.repartitionById(num_partitions, TASK_COLUMN)
        if num_partitions
        else packed.hint("rebalance", TASK_COLUMN)
    )
    return shuffled.mapInArrow(unpack_and_process, schema.toNullable())


def whole_partition_receiver(
    process_partition: Callable[[pa.Table], Iterable[pa.Table]],
) -> Callable[[Iterator[pa.Table]], Iterable[pa.Table]]:
    """Return a receiver that passes all rows of a partition to `process_partition` as one table.

    The partition is held in memory, so take the number of partitions from `settings.compute_num_tasks`.
    """

    def receive(tables: Iterator[pa.Table]) -> Iterable[pa.Table]:
        non_empty = list(filter(len, tables))
        return (
            process_partition(pa.concat_tables(non_empty).combine_chunks())
            if non_empty
            else ()
        )

    return receive


def in_order(table: pa.Table, columns: Sequence[str]) -> pa.Table:
    """Stable-sort a table using Spark's ordering: nulls first, and strings in byte order."""
    return table.combine_chunks().sort_by(
        [(column, "ascending") for column in columns], null_placement="at_start"
    )


def flag_group_starts(sorted_table: pa.Table, columns: Sequence[str]) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row in any of `columns`. Nulls compare equal."""
    is_start = np.arange(len(sorted_table)) == 0
    for column in sorted_table.select(columns).columns if len(sorted_table) > 1 else ():
        current, previous = column[1:], column[:-1]
        is_start[1:] |= pc.coalesce(
            pc.not_equal(current, previous),
            pc.xor(current.is_null(), previous.is_null()),
        ).to_numpy()
    return is_start


def compute_group_ids(table: pa.Table, columns: Sequence[str]) -> np.ndarray:
    """Return a group id for each row, shared by rows with equal values in `columns`. Nulls compare equal."""
    group_ids = np.zeros(len(table), np.int64)
    for column in columns:
        codes = (
            table[column]
            .combine_chunks()
            .dictionary_encode(null_encoding="encode")
            .indices.to_numpy()
        )
        group_ids = (
            pa.array(group_ids << 32 | codes)
            .dictionary_encode()
            .indices.to_numpy()
            .astype(np.int64)
        )
    return group_ids


def _buffer_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        if (buffered_bytes := buffered_bytes + batch.nbytes) >= _MAX_BUFFER_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _serialize_table(table: pa.Table) -> bytes:
    """Serialize to Parquet and compress the whole file, so redundant columns (a key and its source field) cost little."""
    encoding_by_type = {
        pa.string(): "DELTA_LENGTH_BYTE_ARRAY",
        pa.int64(): "DELTA_BINARY_PACKED",
    }
    encodings = {
        field.name: encoding_by_type[field.type]
        for field in table.schema
        if field.type in encoding_by_type
    }
    disabled_options = dict.fromkeys(
        ("use_dictionary", "write_statistics", "store_schema"), False
    )
    sink = pa.BufferOutputStream()
    pq.write_table(
        table, sink, compression="none", column_encoding=encodings, **disabled_options
    )
    return pa.Codec("zstd", 3).compress(sink.getvalue(), asbytes=True)


def _deserialize_table(payload: pa.Buffer) -> pa.Table:
    parquet_bytes = pa.input_stream(payload, compression="zstd").read()
    return pq.ParquetFile(pa.BufferReader(parquet_bytes)).read(use_threads=False)

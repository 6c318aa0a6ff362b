"""Sort and number rows in record order (source file, then row number) with one shuffle and no sampling pass.

Spark's global sort evaluates its input twice, first to sample range bounds, so an expensive input must be materialized.
Record order avoids this: the bounds are derived from the record counts per row-number bucket of each source file.
"""

import json
import sys
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlink import settings
from firmlink.operators import parcels
from firmlink.operators.ranking import row_index_in_partition
from firmlink.operators.staging import ROW_ORDER
from firmlink.scratch import estimate_size_bytes

_BUCKET_ROWS = 256
_BUCKETS_PER_RANGE = 64
_LEAST_BUCKETS = 4096
_MIN_BYTES_PER_TASK = 128 * 1024

# Pickle by value: annotations are joined to records on executors, which may not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class RecordRanges:
    """A range partitioning of record order, split at `bounds`, each a (source file, row number) pair.

    `rows_before` holds the number of counted rows that precede each range, or None if the buckets were sampled.
    """

    bounds: Sequence[tuple[str, int]] = ()
    rows_before: Sequence[int] | None = (0,)

    @classmethod
    def of(
        cls, rows: DataFrame, extra_weights: DataFrame | None = None
    ) -> "RecordRanges":
        """Compute balanced ranges for materialized rows from their counts per source file and row-number bucket.

        `extra_weights` adds `weight` to individual records. The cap on collected buckets depends only on the partition
        count; above it, priority sampling is used (Duffield et al. 2007). The choice of ranges never affects results.
        """
        if extra_weights is None and estimate_size_bytes(rows) < _MIN_BYTES_PER_TASK:
            return cls()
        num_partitions = settings.shuffle_partitions(rows.sparkSession)
        max_buckets = max(num_partitions * _BUCKETS_PER_RANGE, _LEAST_BUCKETS)
        weights = rows.selectExpr(
            "source_file",
            f"row_num - row_num % {_BUCKET_ROWS} AS row_num",
            "1L AS weight",
        )
        buckets = (
            (weights if extra_weights is None else weights.unionByName(extra_weights))
            .groupBy(*ROW_ORDER)
            .agg(
                F.expr("sum(weight) AS weight"),
                F.expr(
                    "sum(weight) / ((pmod(xxhash64(source_file, row_num), 1000000000) + 1) / 1e9) AS priority"
                ),
            )
        )
        sample = buckets.orderBy(F.desc("priority")).take(max_buckets + 1)
        threshold = sample.pop().priority if len(sample) > max_buckets else 0
        sample.sort()
        *offsets, total_weight = accumulate(
            (max(bucket.weight, threshold) for bucket in sample), initial=0
        )
        num_ranges = settings.compute_num_tasks(rows.sparkSession, int(total_weight))
        split_indices = sorted(
            {
                bisect_left(offsets, total_weight * range_id / num_ranges)
                for range_id in range(1, num_ranges)
            }
            - {len(sample)}
        )
        return cls(
            [sample[i][:2] for i in split_indices],
            None if threshold else [0, *(offsets[i] for i in split_indices)],
        )

    def number_of_range(self) -> Column:
        """Return the zero-based range id of each row, found by binary search over the bounds."""
        if not self.bounds:
            return F.lit(0)
        bound_dicts = [dict(zip(ROW_ORDER, bound)) for bound in self.bounds]
        bounds = _array_literal(bound_dicts, "struct<source_file string, row_num long>")
        steps = _array_literal(
            [1 << bit for bit in reversed(range(len(bound_dicts).bit_length()))], "int"
        )

        def advance(index: Column, step: Column) -> Column:
            return F.when(
                F.get(bounds, index + step - 1) <= F.struct(*ROW_ORDER), index + step
            ).otherwise(index)

        return F.aggregate(steps, F.lit(0), advance)

    def deal(self, rows: DataFrame) -> DataFrame:
        """Repartition the rows so that each row's partition id equals its range id."""
        return parcels.deal(
            rows, self.number_of_range(), len(self.bounds) + 1, ROW_ORDER
        )

    def sort(self, rows: DataFrame, *then_by: str) -> DataFrame:
        """Sort the rows in record order, breaking ties by `then_by`."""
        return self.deal(rows).sortWithinPartitions(*ROW_ORDER, *then_by)

    def sort_with_least(self, records: DataFrame, annotations: DataFrame) -> DataFrame:
        """Sort the records in record order and add the columns of each one's minimum annotation, or nulls if none.

        Annotations are keyed by source file and row number, and are compared column by column. The sort also
        co-locates each record with its annotations, so no separate join is needed.
        """
        annotation_columns = [
            column for column in annotations.columns if column not in ROW_ORDER
        ]
        sides = (
            rows.withColumn("is_record", F.lit(rows is records))
            for rows in (records, annotations)
        )
        combined = DataFrame.unionByName(*sides, allowMissingColumns=True).withColumn(
            parcels.TASK_COLUMN, self.number_of_range()
        )
        receiver = parcels.whole_partition_receiver(
            partial(_join_min_annotations, records.columns, annotation_columns)
        )
        schema = combined.select(*records.columns, *annotation_columns).schema
        return parcels.exchange(
            combined,
            len(self.bounds) + 1,
            receiver,
            schema,
            partial(_keep_min_annotations, annotation_columns),
        )


def number_in_record_order(records: DataFrame, name: str, after: int) -> DataFrame:
    """Sort materialized records in record order and number them consecutively from `after` + 1."""
    ranges = RecordRanges.of(records)
    rows_before = ranges.rows_before
    if rows_before is None:
        range_sizes = dict(records.groupBy(ranges.number_of_range()).count().collect())
        rows_before = list(
            accumulate(
                (
                    range_sizes.get(range_id, 0)
                    for range_id in range(len(ranges.bounds))
                ),
                initial=0,
            )
        )
    partition_offset = F.get(
        _array_literal([after + 1 + count for count in rows_before], "long"),
        F.spark_partition_id(),
    )
    return ranges.sort(records).withColumn(
        name, partition_offset + row_index_in_partition()
    )


def _keep_min_annotations(noted: Sequence[str], rows: pa.Table) -> pa.Table:
    """Return each record's minimum annotation by the `noted` columns, followed by all the records."""
    is_record = rows["is_record"].to_numpy()
    annotations = parcels.in_order(rows.filter(~is_record), (*ROW_ORDER, *noted))
    return pa.concat_tables(
        [
            annotations.filter(parcels.flag_group_starts(annotations, ROW_ORDER)),
            rows.filter(is_record),
        ]
    )


def _join_min_annotations(
    columns: Sequence[str], noted: Sequence[str], rows: pa.Table
) -> Iterator[pa.Table]:
    rows = parcels.in_order(_keep_min_annotations(noted, rows), ROW_ORDER)
    is_group_start = parcels.flag_group_starts(rows, ROW_ORDER)
    record_indices = np.flatnonzero(rows["is_record"].to_numpy())
    min_annotations = rows.select(noted).take(
        np.flatnonzero(is_group_start)[np.cumsum(is_group_start)[record_indices] - 1]
    )
    yield pa.table(
        [*rows.select(columns).take(record_indices).columns, *min_annotations.columns],
        [*columns, *noted],
    )


def _array_literal(values: Sequence, element_type: str) -> Column:
    """Build an array literal from one JSON string, avoiding a JVM call per element."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")

"""Generate and score each tile's candidate pairs within the task that holds its rows.

A block of 200 records and 50 targets has 250 rows but 10,000 pairs. A join would copy both rows' keys and strings for
every pair, and the scorer would have to deduplicate the strings again. Instead, Spark shuffles and sorts rows by tile,
each row is sent to the scorer once per tile, and a pair is represented by two row indices until it is scored.
"""

import sys
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StructField, StructType

from firmlink.functions.similarity import score_indexed_pairs
from firmlink.operators.blocking import build_block_entries, sort_entries_by_tile
from firmlink.rules import Key
from firmlink.scratch import Measured

_SIDES = ("record", "target")
_ENTRIES_AT_ONCE = 32_768
_PAIRS_AT_ONCE = 262_144
_PAIRS_PER_BATCH = 16_384

# Pickle this module by value because scoring runs on executors that may not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class ComparisonSpec:
    """Comparisons to compute for rows that share one of the blocking `keys`.

    `scores` maps each Jaro-Winkler score to its input string column. `equated` lists the columns to test for equality,
    including the key columns, and `name` is the column to test for an empty string. `shown` lists the record columns
    and the target columns whose values are included in the output.
    """

    keys: Sequence[Key]
    scores: Mapping[str, str]
    equated: Sequence[str]
    name: str
    shown: tuple[Sequence[str], Sequence[str]]

    @property
    def hidden(self) -> list[str]:
        """The `equated` columns that are not in `shown` for either side."""
        return [column for column in self.equated if column not in chain(*self.shown)]

    @property
    def carried(self) -> list[tuple[str, str]]:
        """The (side, column) of each output value. An `equated` column is included for both sides or neither."""
        shared_columns = [
            column for column in self.equated if column not in self.hidden
        ]
        return [
            (side, column)
            for side, side_columns in zip(_SIDES, self.shown)
            for column in dict.fromkeys((*side_columns, *shared_columns))
        ]


def score_tiles(
    records: DataFrame,
    targets: DataFrame,
    spec: ComparisonSpec,
    crowded: Measured | None,
) -> DataFrame:
    """Return one scored row per record and earlier target sharing a key, with `record` and `target` structs.

    Columns in `spec.hidden` hold boolean flags instead of values: null where the value is null, and equal on both sides
    where the values are equal. `is_nameless` is true if either side's name is empty.
    """
    compared_columns = (*spec.scores.values(), *spec.equated, spec.name)
    required_columns = dict.fromkeys(
        ("row_id", "source_file", "row_num", *compared_columns, *chain(*spec.shown))
    )
    entries_by_side = (
        build_block_entries(df.select(*required_columns), spec.keys)
        for df in (records, targets)
    )
    entries = sort_entries_by_tile(*entries_by_side, crowded)
    output_fields = [
        *(
            StructField(f"{side}_{column}", entries.schema[column].dataType)
            for side, column in spec.carried
        ),
        *(
            StructField(f"{side}_{column}", BooleanType())
            for column in spec.hidden
            for side in _SIDES
        ),
        StructField("is_nameless", BooleanType()),
        *(StructField(score, DoubleType()) for score in spec.scores),
    ]

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _rebatch_by_tile(batches):
            for chunk in _portions(table):
                for columns in chunk.compare(spec):
                    yield pa.record_batch(
                        columns, names=[field.name for field in output_fields]
                    )

    pairs_df = entries.mapInArrow(score_partition, StructType(output_fields))
    return pairs_df.select(
        *(_side_struct(spec, side) for side in _SIDES), "is_nameless", *spec.scores
    )


def _side_struct(spec: ComparisonSpec, side: str) -> Column:
    columns = (
        *(column for column_side, column in spec.carried if column_side == side),
        *spec.hidden,
    )
    return F.struct(
        *(F.col(f"{side}_{column}").alias(column) for column in columns)
    ).alias(side)


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches sorted by tile into tables, without splitting a tile across tables."""
    buffer, num_rows = [], 0
    for batch in filter(len, batches):
        tile_ids = batch["tile"].to_numpy()
        num_rows += len(batch)
        if num_rows >= _ENTRIES_AT_ONCE and (
            split_index := np.searchsorted(tile_ids, tile_ids[-1])
        ):
            yield pa.Table.from_batches([*buffer, batch[:split_index]])
            buffer = [batch[split_index:]]
            num_rows = len(batch) - split_index
        else:
            buffer.append(batch)
    if buffer:
        yield pa.Table.from_batches(buffer)


def _portions(entries: pa.Table) -> Iterator["_Portion"]:
    """Yield all pairs of the given complete tiles in bounded chunks, skipping tiles with no records or no targets."""
    entries = entries.combine_chunks()
    tile_ids, is_record = entries["tile"].to_numpy(), entries["is_record"].to_numpy()
    tile_ids = np.cumsum(np.append(False, tile_ids[1:] != tile_ids[:-1]))
    targets_per_tile = np.bincount(tile_ids[~is_record], minlength=tile_ids[-1] + 1)
    targets_per_tile[np.bincount(tile_ids) == targets_per_tile] = 0
    record_indices, target_indices = (
        np.flatnonzero(side_mask & (targets_per_tile[tile_ids] > 0))
        for side_mask in (is_record, ~is_record)
    )
    counts = targets_per_tile[tile_ids[record_indices]]
    end_offsets = np.cumsum(targets_per_tile)[tile_ids[record_indices]]
    chunk_starts = np.flatnonzero(
        np.diff(np.cumsum(counts) // _PAIRS_AT_ONCE, prepend=-1)
    )
    for start, stop in pairwise([*chunk_starts, len(record_indices)]):
        target_start = end_offsets[start] - counts[start]
        side_tables = entries.take(record_indices[start:stop]), entries.take(
            target_indices[target_start : end_offsets[stop - 1]]
        )
        yield _Portion(
            *side_tables, counts[start:stop], end_offsets[start:stop] - target_start
        )


class _Portion:
    """A chunk of pairs in which record `i` is paired with the `counts[i]` targets preceding `end_offsets[i]`."""

    def __init__(
        self,
        records: pa.Table,
        targets: pa.Table,
        counts: np.ndarray,
        end_offsets: np.ndarray,
    ):
        self.records = records
        self.targets = targets
        self.counts = counts
        self.record_at = np.arange(len(records)).repeat(counts)
        self.target_at = np.arange(counts.sum()) + (
            end_offsets - np.cumsum(counts)
        ).repeat(counts)

    def compare(self, spec: ComparisonSpec) -> Iterator[list[pa.Array]]:
        """Yield batches of output columns for pairs with an earlier target, only in the first pass that finds them."""
        is_equal, is_not_null = {}, {}
        for column in spec.equated:
            record_codes, target_codes = self._per_pair(
                self._values(column).dictionary_encode().indices.fill_null(-1)
            )
            is_not_null[column] = record_codes >= 0, target_codes >= 0
            is_equal[column] = (record_codes == target_codes) & is_not_null[column][0]

        record_pass, target_pass = self._per_pair(self._values("pass_no"))
        is_eligible = (record_pass == target_pass) & self._target_is_earlier()
        is_selected = np.zeros(len(record_pass), bool)
        for pass_no, key in enumerate(spec.keys):
            key_matches = np.logical_and.reduce([is_equal[column] for column in key])
            is_selected |= is_eligible & key_matches & (record_pass == pass_no)
            is_eligible &= ~key_matches
        if not is_selected.any():
            return

        selected_by_side = {
            "record": (self.records, self.record_at[is_selected]),
            "target": (self.targets, self.target_at[is_selected]),
        }

        def get_values_and_indices(
            side: str, column: str
        ) -> tuple[pa.Array, np.ndarray]:
            table, indices = selected_by_side[side]
            return table[column].combine_chunks(), indices

        mask, computed_columns = pa.array(is_selected), []
        for column in spec.hidden:
            record_not_null, target_not_null = is_not_null[column]
            computed_columns += [
                _to_boolean_array(record_not_null, record_not_null).filter(mask),
                _to_boolean_array(is_equal[column], target_not_null).filter(mask),
            ]
        record_name_length, target_name_length = self._per_pair(
            pc.binary_length(self._values(spec.name)).fill_null(-1)
        )
        computed_columns.append(
            pa.array(
                ((record_name_length == 0) | (target_name_length == 0))[is_selected]
            )
        )
        for text_column in spec.scores.values():
            computed_columns.append(
                score_indexed_pairs(
                    *get_values_and_indices("record", text_column),
                    *get_values_and_indices("target", text_column),
                )
            )
        passthrough_columns = [
            get_values_and_indices(side, column) for side, column in spec.carried
        ]
        for start in range(0, np.count_nonzero(is_selected), _PAIRS_PER_BATCH):
            batch_slice = slice(start, start + _PAIRS_PER_BATCH)
            yield [
                *(
                    values.take(indices[batch_slice])
                    for values, indices in passthrough_columns
                ),
                *(column[batch_slice] for column in computed_columns),
            ]

    def _values(self, column: str) -> pa.Array:
        """Concatenate a column's record values and target values, in that order."""
        return pa.concat_arrays(
            [*self.records[column].chunks, *self.targets[column].chunks]
        )

    def _per_pair(self, values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Expand a numeric array laid out like `_values` into per-pair record values and target values."""
        record_values, target_values = np.split(values.to_numpy(), [len(self.records)])
        return record_values.repeat(self.counts), target_values.take(self.target_at)

    def _target_is_earlier(self) -> np.ndarray:
        """Return a mask of pairs whose target sorts before the record: master first, then by file and row number."""
        source_files = self._values("source_file").dictionary_encode(
            null_encoding="encode"
        )
        file_ranks = pc.rank(source_files.dictionary, null_placement="at_start").cast(
            pa.int32()
        )
        record_file_rank, target_file_rank = self._per_pair(
            file_ranks.take(source_files.indices)
        )
        is_earlier = target_file_rank < record_file_rank
        same_file_indices = np.flatnonzero(target_file_rank == record_file_rank)
        record_row_num = self.records["row_num"].take(self.record_at[same_file_indices])
        target_row_num = self.targets["row_num"].take(self.target_at[same_file_indices])
        is_earlier[same_file_indices] = (
            pc.less(target_row_num, record_row_num).fill_null(False).to_numpy()
        )
        return is_earlier


def _to_boolean_array(values: np.ndarray, is_not_null: np.ndarray) -> pa.Array:
    bitmaps = [
        pa.py_buffer(np.packbits(bits, bitorder="little"))
        for bits in (is_not_null, values)
    ]
    return pa.Array.from_buffers(pa.bool_(), len(values), bitmaps)

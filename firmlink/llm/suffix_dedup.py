"""Exact substring deduplication: remove long repeated byte strings from a corpus using sparse suffix arrays.

A window is a substring of the minimum length. Its anchor (minimizer) is the position with the smallest hash among its
first `reach` bytes, so equal windows have the same anchor offset and share a core, the substring starting at the anchor.
Only the suffixes at anchors and the reversed prefixes before them are sorted: two windows are equal if both match.
Consecutive windows with the same anchor are merged into a segment, and segments are shuffled by the hash of their core.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlink import settings
from firmlink.llm import count_min
from firmlink.llm.arrays import (
    ODD_MULTIPLIER,
    byte_ngrams,
    coverage_mask,
    hash_spans,
    build_struct_lists,
    sizes_to_offsets,
    pack_binary,
    unpack_binary,
)
from firmlink.llm.blocks import BLOCK_BYTES, DocumentBlock, BlockedCorpus
from firmlink.llm.deep_shallow import build_suffix_array
from firmlink.llm.groups import find_skewed_keys, with_salt
from firmlink.llm.routing import ShardRouter
from firmlink.scratch import new_scratch_path, store, working_copies

# Rows with a non-null `core` are segments pending comparison. Rows with a null `core` are confirmed duplicate spans.
_FINDINGS_SCHEMA = (
    "block long, start long, stop long, anchor long, text binary, core long"
)
_FINDINGS_ARROW_SCHEMA = pa.schema(
    {
        **dict.fromkeys(["block", "start", "stop", "anchor"], pa.int64()),
        "text": pa.binary(),
        "core": pa.int64(),
    }
)
_NARROWING_FACTOR = 16
_FAN_OUT = 256
_WINDOW_BATCH_SIZE = 1 << 16
_POSITION_MASK = np.uint64(0xFFFFFFFF)


@dataclass(frozen=True)
class _Windows:
    """Window configuration: each window is `length` bytes long and is anchored within its first `reach` bytes."""

    length: int
    reach: int

    @property
    def core_bytes(self) -> int:
        return self.length - self.reach + 1

    def narrowed(self) -> "_Windows":
        return replace(self, reach=max(self.reach // _NARROWING_FACTOR, 1))


class _Segment(NamedTuple):
    """The byte range `start` to `stop` of a block, whose windows share one anchor at relative offset `anchor`."""

    block: int
    start: int
    stop: int
    anchor: int
    text: bytes


def remove_repeated_strings(
    documents: DataFrame,
    min_bytes: int = 400,
    report_bytes: int | None = None,
    block_bytes: int = BLOCK_BYTES,
    group_limit: int = 2048,
) -> DataFrame:
    """Remove every substring of at least `min_bytes` that occurs more than once, within or across documents.

    Returns one row per input row: `doc_id`, `n_bytes`, the maximal removed `spans` as half-open byte offsets
    `start` and `stop`, and the remaining bytes as `kept`. `kept` is binary because a span may end inside a character.
    All occurrences are removed, including the first. Bytes are compared, so hash collisions cannot affect the result.

    `n_repeated` counts the bytes in repeated substrings of at least `report_bytes` (default: `min_bytes`). A smaller
    value requires a second search and also reports duplicates that are too short to be removed.

    Segments with a unique core are never shuffled. Groups of more than `group_limit` segments with the same core are
    salted, deduplicated and split into segments with longer cores until no group is skewed. `group_limit` and
    `block_bytes` never change the result. They bound memory per task, except that a longer text is loaded in full.

    Null text is treated as empty, and text shorter than `min_bytes` is kept. Each row is a separate document, so duplicate
    rows match each other and `doc_id` may be null. Other columns are ignored; empty input gives an empty result.
    """
    report_bytes = min_bytes if report_bytes is None else report_bytes
    if min(min_bytes, report_bytes, group_limit) < 2:
        raise ValueError("min_bytes, report_bytes and group_limit must be at least 2.")
    corpus = BlockedCorpus(documents, block_bytes)
    spans = reduce(
        DataFrame.union,
        (_search(corpus, length, group_limit) for length in {min_bytes, report_bytes}),
    )

    def deduplicate_block(block: DocumentBlock, block_spans: pa.Table) -> pa.Table:
        to_remove, to_report = (
            block_spans.filter(pc.equal(block_spans["length"], length))
            for length in (min_bytes, report_bytes)
        )
        return _remove_spans(block, to_remove).append_column(
            "n_repeated", _count_bytes_in_spans(block, to_report)
        )

    output_schema = "doc_id long, n_bytes long, spans array<struct<start: long, stop: long>>, kept binary, n_repeated long"
    return corpus.apply_with(spans, deduplicate_block, output_schema)


def _search(corpus: BlockedCorpus, length: int, group_limit: int) -> DataFrame:
    """Return spans, keyed by `block`, whose union covers exactly the repeated substrings of `length` bytes."""
    windows = _Windows(length, reach=1 << (2 * length // 3).bit_length() - 1)
    spark = corpus.spark
    spans_path = new_scratch_path(spark, "spans")
    with working_copies(spark):
        findings = store(_extract_segments(corpus, windows))
        spans = findings.filter("core IS NULL")
        while segment_count := (
            segments := findings.filter("core IS NOT NULL")
        ).count():
            findings = store(
                _compare_segments(segments, segment_count, windows, group_limit)
            )
            spans, windows = (
                spans.union(findings.filter("core IS NULL")),
                windows.narrowed(),
            )
        spans.select(
            "block", "start", "stop", F.lit(length).alias("length")
        ).write.parquet(spans_path)
    return spark.read.parquet(spans_path)


def _extract_segments(corpus: BlockedCorpus, windows: _Windows) -> DataFrame:
    def hash_cores(block: DocumentBlock) -> np.ndarray:
        return _find_anchored_segments(block, windows)[2]

    def extract_candidates(block: DocumentBlock, estimates: pa.Table) -> pa.Table:
        data, positions, core_hashes = _find_anchored_segments(block, windows)
        segments = (
            _Segment(block.number, start, stop, anchor - start, data[start:stop])
            for start, stop, anchor in map(
                np.ndarray.tolist,
                positions[count_min.may_repeat(core_hashes, estimates)],
            )
        )
        return _build_findings_table(*_deduplicate_segments(segments), windows)

    expected_anchors = 2 * corpus.total_bytes // windows.reach
    router = ShardRouter(expected_anchors // count_min.ITEMS_PER_SHARD + 1, _FAN_OUT)
    return corpus.apply_with(
        count_min.estimate_repeats(corpus, hash_cores, router),
        extract_candidates,
        _FINDINGS_SCHEMA,
    )


def _compare_segments(
    segments: DataFrame, segment_count: int, windows: _Windows, group_limit: int
) -> DataFrame:
    def compare_bucket(rows: pa.Table) -> pa.Table:
        is_skewed = pc.greater(rows["parts"], 1)
        duplicate_spans, distinct_segments = _deduplicate_segments(
            _iter_segments(rows.filter(pc.invert(is_skewed)))
        )
        subsegments = _split_segments(
            _iter_segments(rows.filter(is_skewed)), windows.narrowed()
        )
        duplicate_subspans, pending_subsegments = _deduplicate_segments(subsegments)
        spans = (
            duplicate_spans
            + duplicate_subspans
            + _find_repeated_spans(distinct_segments, windows)
        )
        return _build_findings_table(spans, pending_subsegments, windows.narrowed())

    num_buckets = max(
        segment_count // (2 * group_limit),
        2 * settings.shuffle_partitions(segments.sparkSession),
    )
    salted = with_salt(
        segments,
        find_skewed_keys(segments, ["core"], group_limit),
        spread_by=["block", "start"],
    )
    bucketed = salted.withColumn(
        "bundle", F.pmod(F.xxhash64("core", "part"), F.lit(num_buckets))
    )
    return bucketed.groupBy("bundle").applyInArrow(compare_bucket, _FINDINGS_SCHEMA)


def _find_anchored_segments(
    block: DocumentBlock, windows: _Windows
) -> tuple[bytes, np.ndarray, np.ndarray]:
    """Return the block's bytes, the (start, stop, anchor) positions of its segments, and their core hashes."""
    data, doc_offsets = unpack_binary(block.texts)
    positions = [np.empty((0, 3), np.int64)]
    for batch_start in range(0, len(data) - windows.length + 1, _WINDOW_BATCH_SIZE):
        anchors = batch_start + _compute_anchors(
            data[batch_start : batch_start + _WINDOW_BATCH_SIZE + windows.length - 1],
            windows,
        )
        first_windows = np.flatnonzero(np.diff(anchors, prepend=-1))
        last_windows = np.append(first_windows[1:], len(anchors)) - 1
        doc_indices = np.searchsorted(doc_offsets, anchors[first_windows], "right") - 1
        starts = np.maximum(batch_start + first_windows, doc_offsets[doc_indices])
        stops = np.minimum(
            batch_start + last_windows + windows.length, doc_offsets[doc_indices + 1]
        )
        positions.append(
            np.column_stack([starts, stops, anchors[first_windows]])[
                stops - starts >= windows.length
            ]
        )
    data = data.tobytes()
    positions = np.concatenate(positions)
    core_hashes = hash_spans(
        xxhash.xxh3_64_intdigest,
        data,
        positions[:, 2],
        positions[:, 2] + windows.core_bytes,
    )
    return data, positions, np.array(core_hashes, np.uint64)


def _compute_anchors(data: np.ndarray, windows: _Windows) -> np.ndarray:
    """Compute each window's anchor as a sliding minimum over hashes with their position packed into the low bits."""
    hashes = byte_ngrams(data, min(8, windows.core_bytes)) * ODD_MULTIPLIER
    min_hashes = hashes & ~_POSITION_MASK | np.arange(len(data), dtype=np.uint64)
    for level in range(windows.reach.bit_length() - 1):
        min_hashes = np.minimum(min_hashes[: -(1 << level)], min_hashes[1 << level :])
    return (min_hashes[: len(data) - windows.length + 1] & _POSITION_MASK).astype(
        np.int64
    )


def _deduplicate_segments(
    segments: Iterable[_Segment],
) -> tuple[list[tuple], list[_Segment]]:
    """Return the spans of all segments with an exact duplicate, and the distinct segments for further comparison."""
    first_seen = {}
    first_occurrence_spans = set()
    spans = []
    for segment in segments:
        first = first_seen.setdefault((segment.anchor, segment.text), segment)
        if first is not segment:
            first_occurrence_spans.add(first[:3])
            _add_span(spans, *segment[:3])
    return spans + list(first_occurrence_spans), list(first_seen.values())


def _add_span(spans: list[tuple], block: int, start: int, stop: int) -> None:
    """Append a span, or merge it into the last one if they overlap, so that long periodic text produces few spans."""
    if spans and spans[-1][0] == block and spans[-1][1] <= start < spans[-1][2]:
        spans[-1] = (block, spans[-1][1], max(spans[-1][2], stop))
    else:
        spans.append((block, start, stop))


def _split_segments(
    segments: Iterable[_Segment], narrowed_windows: _Windows
) -> Iterator[_Segment]:
    """Split each segment by reassigning its windows to anchors every `narrowed_windows.reach` bytes back from the old one."""
    for block, start, _, old_anchor, text in segments:
        for anchor in range(old_anchor, -1, -narrowed_windows.reach):
            sub_start = max(anchor - narrowed_windows.reach + 1, 0)
            sub_stop = min(anchor + narrowed_windows.length, len(text))
            if sub_stop - sub_start >= narrowed_windows.length:
                yield _Segment(
                    block,
                    start + sub_start,
                    start + sub_stop,
                    anchor - sub_start,
                    text[sub_start:sub_stop],
                )


def _find_repeated_spans(segments: list[_Segment], windows: _Windows) -> list[tuple]:
    """Return, per segment, the span of its windows that also occur in another segment. They all overlap at the anchor."""
    if len(segments) < 2:
        return []
    forward_index = build_suffix_array(
        [segment.text[segment.anchor :] for segment in segments]
    )
    backward_index = build_suffix_array(
        [segment.text[: segment.anchor][::-1] for segment in segments]
    )
    blocks, starts, stops, max_prefix_len = np.array(
        [segment[:4] for segment in segments]
    ).T
    anchors = starts + max_prefix_len
    min_prefix_len = anchors + windows.length - stops
    span_starts = stops.copy()
    span_stops = starts.copy()
    for prefix_len in range(windows.reach):
        candidates = np.flatnonzero(
            (min_prefix_len <= prefix_len) & (prefix_len <= max_prefix_len)
        )
        window_keys = forward_index.classes(
            windows.length - prefix_len, candidates
        ) << 32 | backward_index.classes(prefix_len, candidates)
        _, key_indices, counts = np.unique(
            window_keys, return_inverse=True, return_counts=True
        )
        repeated = candidates[counts[key_indices] > 1]
        span_starts[repeated] = anchors[repeated] - prefix_len
        span_stops[repeated] = np.maximum(
            span_stops[repeated], span_starts[repeated] + windows.length
        )
    return list(
        map(
            tuple,
            np.column_stack([blocks, span_starts, span_stops])[
                span_starts < span_stops
            ].tolist(),
        )
    )


def _iter_segments(rows: pa.Table) -> Iterator[_Segment]:
    return map(
        _Segment, *(rows[field].to_numpy().tolist() for field in _Segment._fields)
    )


def _build_findings_table(
    spans: list[tuple], segments: list[_Segment], windows: _Windows
) -> pa.Table:
    rows = [(*span, None, None, None) for span in spans]
    for segment in segments:
        core = segment.text[segment.anchor : segment.anchor + windows.core_bytes]
        rows.append((*segment, xxhash.xxh3_64_intdigest(core) >> 1))
    return (
        pa.table(list(zip(*rows)), schema=_FINDINGS_ARROW_SCHEMA)
        if rows
        else _FINDINGS_ARROW_SCHEMA.empty_table()
    )


def _count_bytes_in_spans(block: DocumentBlock, spans: pa.Table) -> pa.Array:
    data, doc_offsets = unpack_binary(block.texts)
    is_covered = coverage_mask(
        spans["start"].to_numpy(), spans["stop"].to_numpy(), len(data)
    )
    return pa.array(np.diff(np.searchsorted(np.flatnonzero(is_covered), doc_offsets)))


def _remove_spans(block: DocumentBlock, spans: pa.Table) -> pa.Table:
    data, doc_offsets = unpack_binary(block.texts)
    is_removed = coverage_mask(
        spans["start"].to_numpy(), spans["stop"].to_numpy(), len(data)
    )
    boundaries = np.union1d(doc_offsets, np.flatnonzero(np.diff(is_removed)) + 1)
    is_span = is_removed[boundaries[:-1]]
    starts = boundaries[:-1][is_span]
    stops = boundaries[1:][is_span]
    span_offsets = np.searchsorted(starts, doc_offsets)
    doc_starts = np.repeat(doc_offsets[:-1], np.diff(span_offsets))
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "n_bytes": np.diff(doc_offsets),
            "spans": build_struct_lists(
                span_offsets, start=starts - doc_starts, stop=stops - doc_starts
            ),
            "kept": pack_binary(
                data[~is_removed],
                doc_offsets - sizes_to_offsets(stops - starts)[span_offsets],
            ),
        }
    )

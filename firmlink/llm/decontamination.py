"""Detect benchmark contamination in documents using SimHash over sliding windows sized to the benchmark items."""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import chain, combinations, compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlink.llm.arrays import sizes_to_offsets, batch_slices, expand_ranges, mix64
from firmlink.llm.texts import (
    Words,
    split_normalized_words,
    valid_utf8_text,
    with_computed_columns,
)
from firmlink.scratch import store

_LEAKS_SCHEMA = (
    "array<struct<item_id: long, first_word: long, n_words: long, similarity: double>>"
)
_ITEM_OVERHEAD_BYTES = 128
_BATCH_BYTES = 4 << 20
_SHINGLE_BATCH_SIZE = 1 << 16
_FILTER_CELLS_PER_SHINGLE = 8
# Scripts that are written without spaces between words.
_UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)


@dataclass(frozen=True)
class MatchConfig:
    """Criteria for matching a document window to a benchmark item with the same word count.

    Their fingerprints must differ in at most `radius` bits, and the Jaccard similarity of their shingles, weighted by
    length and frequency, must be at least `min_similarity`. At a similarity of 0.8, about ten bits differ and rarely
    more than 15. `hamming_blocks` only tunes the index and does not affect the result.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 15
    hamming_blocks: int = 8


def with_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    index_bytes: int = 16 << 20,
) -> DataFrame:
    """Add a `leaks` column listing the `benchmark` items (`item_id`, `text`) found in each `text`, sorted by id.

    Each entry gives the best-matching window as `first_word` (zero-based) and `n_words`, along with its `similarity`.
    Ties go to the earliest window. Words are runs of letters and digits, ignoring case and punctuation; in scripts
    without spaces, each character is a word. An item shorter than a shingle forms a single shingle and must match
    exactly.

    The documents are not shuffled. Every task receives an index over at most `index_bytes` of benchmark text. A larger
    benchmark is sharded and takes one pass per shard, with the same result.

    Null and empty texts have no matches. Items without words never match, and duplicate items are listed once. Rows
    are checked independently and without truncation, regardless of `doc_id`. An existing `leaks` column is overwritten,
    and all other columns are preserved. An empty benchmark gives no leaks, and empty input gives empty output.
    """
    rows = documents.select(
        F.struct("*").alias("document"), F.array().cast(_LEAKS_SCHEMA).alias("leaks")
    )
    for shard_index, items in enumerate(_shard_benchmark(benchmark, index_bytes)):
        rows = (store(rows) if shard_index else rows).withColumn(
            "text", F.col("document.text")
        )
        rows = with_computed_columns(
            rows,
            valid_utf8_text(),
            _BenchmarkShard(items, config).search,
            f"found {_LEAKS_SCHEMA}",
            _BATCH_BYTES,
        )
        rows = rows.select(
            "document", F.sort_array(F.array_union("leaks", "found")).alias("leaks")
        )
    return rows.select(
        F.col("document").withField("leaks", F.col("leaks")).alias("document")
    ).select("document.*")


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows in which `with_leaks` finds a benchmark item, and return the rest unchanged."""
    annotated = with_leaks(
        documents.select(F.struct("*").alias("row"), "text"), benchmark, config
    )
    return annotated.filter(F.size("leaks") == 0).select("row.*")


class HammingIndex:
    """Multi-index hashing (Norouzi et al. 2012) for Hamming radius search among fingerprints of the same size class.

    With the bits split into `num_blocks` blocks, two fingerprints within the radius differ in at most
    `radius // num_blocks` bits in at least one block. Each fingerprint is therefore indexed under every block value
    within that distance of its own.
    """

    def __init__(
        self, fingerprints: np.ndarray, sizes: np.ndarray, radius: int, num_blocks: int
    ):
        self._fingerprints = fingerprints
        self._sizes = sizes
        self._radius = radius
        self._tables = []
        for block in range(num_blocks):
            bits = [1 << bit for bit in range(block, 64, num_blocks)]
            flip_masks = [
                sum(flipped)
                for count in range(radius // num_blocks + 1)
                for flipped in combinations(bits, count)
            ]
            mask = np.uint64(sum(bits))
            keys = self._keys(
                fingerprints[:, None] ^ np.array(flip_masks, np.uint64),
                sizes[:, None],
                mask,
            ).ravel()
            order = np.argsort(keys)
            self._tables.append(
                (mask, keys[order], (order // len(flip_masks)).astype(np.int32))
            )

    def within_radius(
        self, fingerprints: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (query, entry) index pairs that have the same size and are within the radius."""
        pairs = []
        for mask, keys, table_entries in self._tables:
            query_keys = self._keys(fingerprints, sizes, mask)
            starts = np.searchsorted(keys, query_keys)
            queries, positions = expand_ranges(
                starts, np.searchsorted(keys, query_keys, "right") - starts
            )
            entries = table_entries[positions]
            in_radius = (
                np.bitwise_count(fingerprints[queries] ^ self._fingerprints[entries])
                <= self._radius
            )
            pairs.append(
                (queries << 32 | entries)[
                    in_radius & (sizes[queries] == self._sizes[entries])
                ]
            )
        return np.divmod(np.unique(np.concatenate(pairs)), 1 << 32)

    @staticmethod
    def _keys(
        fingerprints: np.ndarray, sizes: np.ndarray, mask: np.uint64
    ) -> np.ndarray:
        return mix64(fingerprints & mask ^ mix64(sizes.astype(np.uint64))).astype(
            np.uint32
        )


class _Shingles:
    """Flattened shingle hashes and weights for a batch of texts. A shingle's weight is its length in bytes."""

    def __init__(self, words: Words, shingle_words: int):
        first_words = words.windows(shingle_words)[1]
        self.hashes = words.window_hashes(shingle_words)
        self.weights = (
            words.starts[first_words + shingle_words]
            - words.starts[first_words]
            - shingle_words
        )
        self.counts = np.maximum(words.counts - shingle_words + 1, 0)
        self.starts = sizes_to_offsets(self.counts)[:-1]

    def fingerprints(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Compute the weighted SimHash of each window using prefix sums over the shingles that the windows cover."""
        covered = np.unique(expand_ranges(starts, sizes)[1])
        bits = np.unpackbits(self.hashes[covered].view(np.uint8)).reshape(-1, 64)
        prefix_sums = np.zeros((len(covered) + 1, 64), np.int64)
        np.cumsum(
            np.where(bits, 1, -1) * self.weights[covered, None],
            axis=0,
            out=prefix_sums[1:],
        )
        offsets = np.searchsorted(covered, starts)
        return np.packbits(prefix_sums[offsets + sizes] > prefix_sums[offsets]).view(
            np.uint64
        )


class _BenchmarkShard:
    """A shard of benchmark items, with one index per required shingle length."""

    def __init__(self, items: list[tuple], config: MatchConfig):
        lengths = np.minimum(
            _words(pa.array([text for _, text in items], pa.string())).counts,
            config.shingle_words,
        )
        self._indexes = [
            _BenchmarkIndex(
                list(compress(items, lengths == length)),
                replace(config, shingle_words=length),
            )
            for length in np.unique(lengths[lengths > 0]).tolist()
        ]

    def search(self, texts: pa.Array) -> dict:
        """Return the best-matching window for every item found in each text."""
        words = _words(texts)
        matches_by_index = [index.search(words) for index in self._indexes]
        return {
            "found": [
                list(chain.from_iterable(matches[row] for matches in matches_by_index))
                for row in range(len(texts))
            ]
        }


class _BenchmarkIndex:
    """Benchmark items with at least one shingle, indexed by size and fingerprint."""

    def __init__(self, items: list[tuple], config: MatchConfig):
        self._likeness = config
        self._ids, texts = zip(*items)
        self._shingles = shingles = _Shingles(
            _words(pa.array(texts, pa.string())), config.shingle_words
        )
        batches = batch_slices(shingles.counts, _SHINGLE_BATCH_SIZE)
        fingerprints = np.concatenate(
            [
                shingles.fingerprints(shingles.starts[batch], shingles.counts[batch])
                for batch in batches
            ]
        )
        self._index = HammingIndex(
            fingerprints, shingles.counts, config.radius, config.hamming_blocks
        )
        self._may_be_known = np.zeros(
            1
            << (
                _FILTER_CELLS_PER_SHINGLE * len(shingles.hashes) + (1 << 20)
            ).bit_length(),
            bool,
        )
        self._may_be_known[self._filter_cells(shingles)] = True
        self._lightest: dict[int, int] = {}
        for size, weight in zip(
            shingles.counts.tolist(),
            _window_sums(
                sizes_to_offsets(shingles.weights), shingles.starts, shingles.counts
            ),
        ):
            self._lightest[size] = min(weight, self._lightest.get(size, weight))

    def search(self, words: Words) -> list[list[tuple]]:
        """Return the best-matching window for every item found in each text."""
        shingles = _Shingles(words, self._likeness.shingle_words)
        best_matches: list[dict] = [{} for _ in shingles.counts]
        for rows, starts, sizes in self._promising_windows(shingles):
            windows, items = self._index.within_radius(
                shingles.fingerprints(starts, sizes), sizes
            )
            for batch in batch_slices(sizes[windows], _SHINGLE_BATCH_SIZE):
                similarities = self._similarities(
                    shingles, starts[windows[batch]], items[batch]
                )
                for window, item, similarity in zip(
                    windows[batch], items[batch], similarities.tolist()
                ):
                    matches = best_matches[rows[window]]
                    if (
                        similarity >= self._likeness.min_similarity
                        and similarity > matches.get(item, (-1,))[-1]
                    ):
                        first_word = starts[window] - shingles.starts[rows[window]]
                        n_words = sizes[window] + self._likeness.shingle_words - 1
                        matches[item] = (
                            self._ids[item],
                            first_word,
                            n_words,
                            similarity,
                        )
        return [list(matches.values()) for matches in best_matches]

    def _promising_windows(
        self, shingles: _Shingles
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of candidate windows for every item size and position, as (row, first shingle, size).

        Windows with too much weight in shingles that no item contains cannot reach the similarity threshold, so they
        are pruned before fingerprinting. Pruning does not affect the result.
        """
        threshold = self._likeness.min_similarity - 1e-9
        is_known = self._may_be_known[self._filter_cells(shingles)]
        total_cumsum = sizes_to_offsets(shingles.weights)
        known_cumsum = sizes_to_offsets(shingles.weights * is_known)
        known_weight_per_text = _window_sums(
            known_cumsum, shingles.starts, shingles.counts
        )
        for size, min_item_weight in self._lightest.items():
            rows = np.flatnonzero(
                (known_weight_per_text >= threshold * min_item_weight)
                & (shingles.counts >= size)
            )
            row_indices, starts = expand_ranges(
                shingles.starts[rows], shingles.counts[rows] - size + 1
            )
            required_weight = threshold * np.maximum(
                _window_sums(total_cumsum, starts, size), min_item_weight
            )
            candidates = np.flatnonzero(
                _window_sums(known_cumsum, starts, size) >= required_weight
            )
            sizes = np.full(len(candidates), size)
            for batch in batch_slices(sizes, _SHINGLE_BATCH_SIZE):
                yield rows[row_indices[candidates[batch]]], starts[
                    candidates[batch]
                ], sizes[batch]

    def _filter_cells(self, shingles: _Shingles) -> np.ndarray:
        return shingles.hashes.view(np.int64) & len(self._may_be_known) - 1

    def _similarities(
        self, shingles: _Shingles, starts: np.ndarray, items: np.ndarray
    ) -> np.ndarray:
        """Compute the exact weighted Jaccard similarity of each (window, item) pair."""
        item_shingles = self._shingles
        pair_ids, window_positions = expand_ranges(starts, item_shingles.counts[items])
        item_positions = expand_ranges(
            item_shingles.starts[items], item_shingles.counts[items]
        )[1]
        pair_ids = np.concatenate([pair_ids, pair_ids])
        _, shingle_ids = np.unique(
            np.concatenate(
                [
                    shingles.hashes[window_positions],
                    item_shingles.hashes[item_positions],
                ]
            ),
            return_inverse=True,
        )
        terms, term_indices = np.unique(
            pair_ids << 32 | shingle_ids, return_inverse=True
        )
        signed_weights = np.concatenate(
            [shingles.weights[window_positions], -item_shingles.weights[item_positions]]
        )
        total_weight = np.bincount(pair_ids, np.abs(signed_weights))
        unmatched_weight = np.bincount(
            terms >> 32, np.abs(np.bincount(term_indices, signed_weights))
        )
        return (total_weight - unmatched_weight) / (total_weight + unmatched_weight)


def _words(texts: pa.Array) -> Words:
    return split_normalized_words(
        pc.replace_substring_regex(texts, _UNSPACED_SCRIPT_PATTERN, r" \0 ")
    )


def _window_sums(
    prefix_sums: np.ndarray, starts: np.ndarray, sizes: np.ndarray | int
) -> np.ndarray:
    return prefix_sums[starts + sizes] - prefix_sums[starts]


def _shard_benchmark(benchmark: DataFrame, max_bytes: int) -> Iterator[list[tuple]]:
    """Yield the benchmark items in shards of at most `max_bytes`. An oversized item gets its own shard."""
    shard, shard_bytes = [], 0
    items = benchmark.filter("text IS NOT NULL").select(
        F.col("item_id").cast("long"), valid_utf8_text()
    )
    for item_id, text in items.toLocalIterator():
        item_bytes = len(text.encode()) + _ITEM_OVERHEAD_BYTES
        if shard and shard_bytes + item_bytes > max_bytes:
            yield shard
            shard, shard_bytes = [], 0
        shard.append((item_id, text))
        shard_bytes += item_bytes
    if shard:
        yield shard

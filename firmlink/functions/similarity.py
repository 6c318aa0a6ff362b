"""Jaro-Winkler similarity (Jaro 1989; Winkler 1990), for which Spark has no built-in function.

Strings are compared as UTF-8 bytes, without truncation. Match keys are ASCII, so each of their bytes is one character.
"""

import sys
from string import ascii_lowercase, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType

# Winkler's prefix bonus: the score above which it applies, its weight and the maximum prefix length.
PREFIX_BONUS_THRESHOLD = 0.7
PREFIX_BONUS_WEIGHT = 0.1
MAX_PREFIX_LENGTH = 4

# Strings of up to this many bytes use the bit-parallel algorithm, with one bit per position.
_WORD_BITS = 64
_LONG_PAIR_BATCH_SIZE = 1024

# A strip pairs one left string with several adjacent right strings, each short enough for a 32-bit mask. The strip
# batch size is chosen so that a batch's bitmasks fit in the CPU cache.
_STRIP_BITS = 32
_STRIP_WIDTH = 8
_STRIP_BATCH_SIZE = 2048
_COPIED_PAIR_BATCH_SIZE = 16_384

# Maximum occurrences of each character that `letter_bitmask` records. The widths sum to 64 bits.
_LETTER_BIT_WIDTHS = dict.fromkeys(ascii_lowercase + " ", 2) | dict.fromkeys(digits, 1)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def jaro_winkler(left: Column, right: Column) -> Column:
    """Compute the similarity in [0, 1]. Returns 0 if either string is empty and null if either is null."""
    # Marked as nondeterministic so that a filter on the score does not make Spark compute it twice.
    return F.arrow_udf(score_batch, DoubleType()).asNondeterministic()(left, right)


def letter_bitmask(text: Column) -> Column:
    """Encode one bit per character occurrence. A bit set in only one of two masks marks an unmatchable character."""
    return F.arrow_udf(_letter_bitmask_batch, LongType())(text)


def score_batch(left: pa.Array, right: pa.Array) -> pa.Array:
    """Score an Arrow batch, computing each distinct pair once because values repeat heavily within a block."""
    left_dict, right_dict = (
        side.dictionary_encode(null_encoding="encode") for side in (left, right)
    )
    pairs = pa.array(
        left_dict.indices.to_numpy().astype(np.int64) << 32
        | right_dict.indices.to_numpy()
    ).dictionary_encode()
    codes = pairs.dictionary.to_numpy()
    sides = _EncodedTexts(left_dict.dictionary, codes >> 32), _EncodedTexts(
        right_dict.dictionary, codes & 0xFFFFFFFF
    )
    return _score_pairs(*sides).take(pairs.indices)


def score_indexed_pairs(
    left_texts: pa.Array,
    left_idx: np.ndarray,
    right_texts: pa.Array,
    right_idx: np.ndarray,
) -> pa.Array:
    """Like `score_batch`, for pairs given as indices into `left_texts` and `right_texts`.

    Fastest when consecutive pairs share a left string and have adjacent right indices, as they do within a block.
    """
    left = _EncodedTexts(left_texts, left_idx)
    right = _EncodedTexts(right_texts, right_idx)
    scores = _apply_prefix_bonus(_jaro_by_strips(left, right), left, right)
    long_pairs = np.flatnonzero(
        (left.lengths > _STRIP_BITS) | (right.lengths > _STRIP_BITS)
    )
    for start in range(0, len(long_pairs), _COPIED_PAIR_BATCH_SIZE):
        batch = long_pairs[start : start + _COPIED_PAIR_BATCH_SIZE]
        scores[batch] = score_batch(left.whole(batch), right.whole(batch)).to_numpy()
    return pa.array(
        scores,
        mask=(
            left.is_null | right.is_null
            if left_texts.null_count or right_texts.null_count
            else None
        ),
    )


class _EncodedTexts:
    """One dictionary-encoded side of a batch of pairs: distinct `texts`, preprocessed once, and per-pair `codes`.

    `data` concatenates the first `_WORD_BITS` bytes of each string; `starts` and `sizes` give their offsets and lengths.
    """

    def __init__(self, texts: pa.Array, codes: np.ndarray):
        self.texts = texts.fill_null("").cast(pa.large_binary())
        self.codes = codes
        self._is_missing = texts.is_null().to_numpy(zero_copy_only=False)
        lengths = pc.binary_length(self.texts).to_numpy()
        self.lengths = lengths.astype(np.int32)[codes]
        self.sizes = np.minimum(lengths, _WORD_BITS)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.data = np.frombuffer(
            pc.binary_slice(self.texts, 0, _WORD_BITS).buffers()[2],
            np.uint8,
            self.sizes.sum(),
        )

    def __len__(self) -> int:
        return len(self.codes)

    @property
    def is_null(self) -> np.ndarray:
        """Null mask with one entry per pair."""
        return self._is_missing[self.codes]

    def whole(self, pairs: np.ndarray) -> pa.Array:
        """Return the untruncated strings for the given pair indices."""
        return self.texts.take(self.codes[pairs])

    def bytes_at(self, pairs: np.ndarray, pos: int, fill_value: int) -> np.ndarray:
        """Return each given pair's byte at `pos` (below `_WORD_BITS`), or `fill_value` if the string is too short."""
        values = np.full(len(self.sizes), fill_value, np.int16)
        in_bounds = self.sizes > pos
        values[in_bounds] = self.data[self.starts[in_bounds] + pos]
        return values[self.codes[pairs]]


def _score_pairs(left: _EncodedTexts, right: _EncodedTexts) -> pa.Array:
    left_len, right_len = left.lengths, right.lengths
    max_len = np.maximum(left_len, right_len)
    reach = np.maximum(max_len // 2 - 1, 0)

    matches = left_len.copy()
    transposed = np.zeros_like(left_len)
    short_pairs = np.flatnonzero(max_len <= _WORD_BITS)
    short_pairs = short_pairs[
        np.argsort(left_len[short_pairs].astype(np.uint8), kind="stable")
    ]
    table, columns = _place_sets(right)
    row_offsets = right.codes[short_pairs] * table.shape[1]
    starts = left.starts[left.codes[short_pairs]]
    counts = _align_short(
        table.ravel(),
        row_offsets,
        columns.take(left.data),
        starts,
        left_len[short_pairs],
        reach[short_pairs],
    )
    matches[short_pairs], transposed[short_pairs] = counts
    long_pairs = np.flatnonzero(max_len > _WORD_BITS)
    for start in range(0, len(long_pairs), _LONG_PAIR_BATCH_SIZE):
        batch = long_pairs[start : start + _LONG_PAIR_BATCH_SIZE]
        if len(
            batch := batch[
                pc.not_equal(left.whole(batch), right.whole(batch)).to_numpy(
                    zero_copy_only=False
                )
            ]
        ):
            matches[batch], transposed[batch] = _align_long(
                left.whole(batch), right.whole(batch), reach[batch]
            )

    scores = _apply_prefix_bonus(
        _jaro_score(matches, transposed, left_len, right_len), left, right
    )
    return pa.array(scores, mask=left.is_null | right.is_null)


def _jaro_by_strips(left: _EncodedTexts, right: _EncodedTexts) -> np.ndarray:
    """Compute Jaro scores with one table lookup per strip. Pairs with a string longer than `_STRIP_BITS` score 0."""
    groups = right.codes // _STRIP_WIDTH
    is_strip_start = np.ones(len(left), bool)
    is_strip_start[1:] = (groups[1:] != groups[:-1]) | (
        left.codes[1:] != left.codes[:-1]
    )
    strip_starts = np.flatnonzero(is_strip_start)
    left_codes = left.codes[strip_starts]
    groups = groups[strip_starts]

    (table, columns), padding = _place_sets(right), (
        0,
        -len(right.sizes) % _STRIP_WIDTH,
    )
    left_columns = columns.take(left.data)
    alphabet_size = table.shape[1]
    table[right.sizes > _STRIP_BITS] = 0
    table = np.pad(table.astype(np.uint32), (padding, (0, 0))).reshape(
        -1, _STRIP_WIDTH, alphabet_size
    )
    cells = np.ascontiguousarray(table.transpose(0, 2, 1)).reshape(-1, _STRIP_WIDTH)
    left_sizes, right_sizes = (
        (side.sizes * (side.sizes <= _STRIP_BITS)).astype(np.int8)
        for side in (left, right)
    )
    left_sizes = left_sizes[left_codes]
    right_sizes = np.pad(right_sizes, padding).reshape(-1, _STRIP_WIDTH)

    jaro = np.empty((len(strip_starts), _STRIP_WIDTH))
    order = np.argsort(left_sizes, kind="stable")
    for start in range(0, len(order), _STRIP_BATCH_SIZE):
        batch = order[start : start + _STRIP_BATCH_SIZE]
        right_len = right_sizes.take(groups[batch], axis=0)
        left_len = left_sizes[batch].repeat(_STRIP_WIDTH).reshape(right_len.shape)
        reach = np.maximum(np.maximum(left_len, right_len) // 2 - 1, 0)
        row_offsets = groups[batch] * alphabet_size
        starts = left.starts[left_codes[batch]]
        jaro[batch] = _jaro_score(
            *_align_short(
                cells, row_offsets, left_columns, starts, left_len[:, 0], reach
            ),
            left_len,
            right_len,
        )
    score_offsets = (np.arange(len(strip_starts)) - groups) * _STRIP_WIDTH
    return jaro.take(
        score_offsets.repeat(np.diff(strip_starts, append=len(left))) + right.codes
    )


def _jaro_score(
    matches: np.ndarray,
    transposed: np.ndarray,
    left_len: np.ndarray,
    right_len: np.ndarray,
) -> np.ndarray:
    with np.errstate(invalid="ignore"):
        jaro = (
            matches / left_len
            + matches / right_len
            + (matches - transposed // 2) / matches
        ) / 3
    jaro[matches == 0] = 0
    return jaro


def _apply_prefix_bonus(
    jaro: np.ndarray, left: _EncodedTexts, right: _EncodedTexts
) -> np.ndarray:
    """Add Winkler's common-prefix bonus, in place, to scores above the threshold."""
    eligible = np.flatnonzero(jaro > PREFIX_BONUS_THRESHOLD)
    prefix_len = np.zeros(len(eligible), np.int8)
    is_prefix_match = np.ones(len(eligible), bool)
    for pos in range(MAX_PREFIX_LENGTH):
        is_prefix_match &= left.bytes_at(eligible, pos, -1) == right.bytes_at(
            eligible, pos, -2
        )
        prefix_len += is_prefix_match
    jaro[eligible] += prefix_len * PREFIX_BONUS_WEIGHT * (1 - jaro[eligible])
    return jaro


def _letter_bitmask_batch(texts: pa.Array) -> pa.Array:
    encoded = texts.fill_null("").cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    row_idx = np.repeat(np.arange(len(encoded)), [len(text) for text in encoded])
    widths = np.array([0, *_LETTER_BIT_WIDTHS.values()])
    byte_to_field = np.zeros(256, np.int64)
    byte_to_field[list(map(ord, _LETTER_BIT_WIDTHS))] = np.arange(1, len(widths))
    flat_idx = (
        row_idx * len(widths)
        + byte_to_field[np.frombuffer(b"".join(encoded), np.uint8)]
    )
    counts = np.bincount(flat_idx, minlength=len(encoded) * len(widths)).reshape(
        -1, len(widths)
    )
    bit_fields = ((1 << np.minimum(counts, widths)) - 1) << (np.cumsum(widths) - widths)
    return pa.array(np.bitwise_or.reduce(bit_fields, axis=1))


def _place_sets(side: _EncodedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return a table of position bitmasks (a row per string, a column per byte value) and the byte-to-column mapping."""
    is_present = np.bincount(side.data, minlength=256) > 0
    columns = np.cumsum(is_present) * is_present
    table = np.zeros((len(side.sizes), columns.max() + 1), np.uint64)
    flat_idx = np.repeat(
        np.arange(len(table)) * table.shape[1], side.sizes
    ) + columns.take(side.data)
    positions = np.arange(len(side.data)) - np.repeat(side.starts, side.sizes)
    np.add.at(table.ravel(), flat_idx, np.uint64(1) << positions.view(np.uint64))
    return table, columns


def _align_short(
    cells: np.ndarray,
    row_offsets: np.ndarray,
    columns: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    reach: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Count matched and transposed bytes per pair or strip, using bitmasks of positions in the right strings.

    `cells` is the flattened `_place_sets` table, with one bitmask or one strip's bitmasks per entry; each right side
    begins at `row_offsets`. Each left string is the slice of `columns` that begins at `starts`. `reach` is the match
    window radius. Left strings must be sorted by `lengths` so that each iteration can skip the exhausted ones.
    """
    first_active = np.searchsorted(
        lengths, np.arange(lengths.max(initial=0)), side="right"
    ).tolist()
    center = cells.itemsize * 4 - 1
    reach = reach.astype(cells.dtype)
    centered_window = ((2 << 2 * reach) - 1) << (center - reach)

    # Greedily match each left byte to the first equal, unmatched right byte within the match window.
    unmatched, steps = ~np.zeros_like(reach), []
    for pos, first in enumerate(first_active):
        window = centered_window[first:]
        available = unmatched[first:]
        cell_idx = columns[pos:].take(starts[first:])
        cell_idx += row_offsets[first:]
        equal_mask = cells.take(cell_idx, axis=0)
        match_mask = (
            window >> (center - pos) if pos < center else window << (pos - center)
        )
        match_mask &= equal_mask
        match_mask &= available
        match_mask &= -match_mask
        available ^= match_mask
        steps.append((first, equal_mask, np.sign(match_mask, out=match_mask)))

    # The nth matched left byte is in order (not transposed) if it equals the nth matched right byte.
    matched = ~unmatched
    in_order = np.zeros_like(unmatched)
    matches = np.bitwise_count(matched)
    for first, equal_mask, is_matched in steps:
        remaining = matched[first:]
        active_in_order = in_order[first:]
        equal_mask &= remaining
        remaining &= np.subtract(remaining, is_matched, out=is_matched)
        equal_mask &= np.invert(remaining, out=is_matched)
        active_in_order |= equal_mask
    return matches, matches - np.bitwise_count(in_order)


def _align_long(
    left: pa.Array, right: pa.Array, reach: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Like `_align_short`, for strings of any length.

    Different byte values never compete for a match, so each (pair, byte value) group runs its own two-pointer merge
    over its positions in the two strings, advancing whichever pointer lags. The merges are vectorized across groups.
    """
    lhs = _BytePositions(left)
    rhs = _BytePositions(right)
    shared_keys = np.flatnonzero((lhs.counts > 0) & (rhs.counts > 0))
    ends = np.stack([np.cumsum(side.counts)[shared_keys] for side in (lhs, rhs)])
    cursors = ends - np.stack([lhs.counts[shared_keys], rhs.counts[shared_keys]])
    max_gap = reach[shared_keys // 256]
    while len(max_gap):
        gap = rhs.places[cursors[1]] - lhs.places[cursors[0]]
        advance = np.stack([gap >= -max_gap, gap <= max_gap])
        is_match = advance[0] & advance[1]
        lhs.is_matched[lhs.order[cursors[0][is_match]]] = rhs.is_matched[
            rhs.order[cursors[1][is_match]]
        ] = True
        cursors += advance
        active = np.flatnonzero((cursors < ends).all(axis=0))
        cursors = cursors.take(active, axis=1)
        ends = ends.take(active, axis=1)
        max_gap = max_gap[active]
    pair_idx = lhs.owners[lhs.is_matched]
    is_transposed = lhs.data[lhs.is_matched] != rhs.data[rhs.is_matched]
    return np.bincount(pair_idx, minlength=len(reach)), np.bincount(
        pair_idx[is_transposed], minlength=len(reach)
    )


class _BytePositions:
    """Concatenated string bytes, with their in-string positions (`places`) in (string, byte value, position) `order`."""

    def __init__(self, texts: pa.Array):
        lengths = pc.binary_length(texts).to_numpy()
        self.data = np.frombuffer(b"".join(texts.to_pylist()), np.uint8)
        self.owners = np.repeat(np.arange(len(texts)), lengths)
        group_keys = self.owners * 256 + self.data
        self.counts = np.bincount(group_keys, minlength=256 * len(texts))
        self.order = np.sort(group_keys << 32 | np.arange(len(group_keys))) & 0xFFFFFFFF
        self.places = self.order - (np.cumsum(lengths) - lengths)[self.owners]
        self.is_matched = np.zeros(len(group_keys), bool)

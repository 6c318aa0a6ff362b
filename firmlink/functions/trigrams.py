"""Trigram Jaccard similarity, and MinHash LSH bands (Broder 1997) for finding similar strings.

Both expect ASCII strings of at least three characters, such as a name key concatenated with an address key.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

_CODE_BITS = 24

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def trigram_similarity(left: Column, right: Column) -> Column:
    """Compute the Jaccard similarity of two strings' trigram sets."""
    return F.arrow_udf(_similarity_batch, "double").asNondeterministic()(left, right)


def minhash_bands(text: Column, num_bands: int, hashes_per_band: int) -> Column:
    """Return one hash per band. Strings with similarity s collide in a band with probability s ** hashes_per_band."""

    def compute_band_keys(texts: pa.Array) -> pa.Array:
        return _band_batch(texts, num_bands, hashes_per_band)

    return F.arrow_udf(compute_band_keys, "array<bigint>").asNondeterministic()(text)


def trigram_parity(text: Column) -> Column:
    """Return the distinct trigram count and a 64-bit bitmap in which each trigram flips one bit (Sandes et al. 2020).

    The Hamming distance between two bitmaps is a lower bound on the number of trigrams in which the strings differ.
    """
    return F.arrow_udf(_parity_batch, "array<bigint>").asNondeterministic()(text)


def _trigram_codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return every trigram encoded as an integer, along with the row index of its string."""
    encoded = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    data = np.frombuffer(b"".join(encoded), np.uint8).astype(np.int64)
    row_idx = np.repeat(np.arange(len(encoded)), [len(text) for text in encoded])
    within_text = row_idx[:-2] == row_idx[2:]
    return (data[:-2] << 16 | data[1:-1] << 8 | data[2:])[within_text], row_idx[2:][
        within_text
    ]


def _similarity_batch(left: pa.Array, right: pa.Array) -> pa.Array:
    def count_distinct(*key_arrays: np.ndarray) -> np.ndarray:
        sorted_keys = np.sort(np.concatenate(key_arrays))
        return np.bincount(
            sorted_keys[np.diff(sorted_keys, prepend=-1) > 0] >> _CODE_BITS,
            minlength=len(left),
        )

    left_keys, right_keys = (
        row_idx << _CODE_BITS | codes
        for codes, row_idx in map(_trigram_codes, (left, right))
    )
    union_size = count_distinct(left_keys, right_keys)
    return pa.array(
        (count_distinct(left_keys) + count_distinct(right_keys) - union_size)
        / union_size
    )


def _parity_batch(texts: pa.Array) -> pa.Array:
    codes, row_idx = _trigram_codes(texts)
    sorted_keys = np.sort(row_idx << _CODE_BITS | codes)
    row_idx, codes = np.divmod(
        sorted_keys[np.diff(sorted_keys, prepend=-1) > 0], 1 << _CODE_BITS
    )
    bit_masks = np.uint64(1) << (_splitmix64(codes.astype(np.uint64)) & 63)
    bitmaps = np.bitwise_xor.reduceat(
        bit_masks, np.searchsorted(row_idx, np.arange(len(texts)))
    )
    signatures = np.column_stack(
        [np.bincount(row_idx, minlength=len(texts)), bitmaps.view(np.int64)]
    )
    return pa.ListArray.from_arrays(np.arange(len(texts) + 1) * 2, signatures.ravel())


def _band_batch(texts: pa.Array, num_bands: int, hashes_per_band: int) -> pa.Array:
    codes, row_idx = _trigram_codes(texts)
    starts = np.searchsorted(row_idx, np.arange(len(texts)))
    hashes = _splitmix64(codes.astype(np.uint64)).astype(np.uint32)

    seeds = _splitmix64(
        np.arange(1, num_bands * hashes_per_band + 1, dtype=np.uint64)
    ).reshape(num_bands, hashes_per_band)
    keys = np.empty((len(texts), num_bands), np.uint64)
    for band, band_seeds in enumerate(seeds):
        key = np.full(len(texts), band_seeds[0])
        for multiplier in band_seeds.astype(np.uint32) | 1:
            key = _splitmix64(key ^ np.minimum.reduceat(hashes * multiplier, starts))
        keys[:, band] = key
    return pa.ListArray.from_arrays(
        np.arange(len(texts) + 1) * num_bands, keys.view(np.int64).ravel()
    )


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer (Steele et al. 2014)."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)

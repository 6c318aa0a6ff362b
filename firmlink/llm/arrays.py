"""NumPy utilities for ragged arrays and 64-bit hashing within a single task."""

from collections.abc import Buffer, Callable, Iterator

import numpy as np
import pyarrow as pa

ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments of the given sizes, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand ranges into two parallel arrays: the range index and the value of each element."""
    range_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        range_indices,
        np.arange(len(range_indices))
        + (starts - sizes_to_offsets(sizes)[:-1])[range_indices],
    )


def batch_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into contiguous batches whose total size, excluding the last row, is at most `limit`."""
    starts = np.flatnonzero(
        np.diff(sizes_to_offsets(sizes)[:-1] // limit, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def coverage_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length `size` marking the positions covered by at least one half-open span."""
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, np.int32(1))
    np.add.at(deltas, stops, np.int32(-1))
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective mixing function to uint64 values, so that each output bit depends on every input bit."""
    values = values ^ values >> np.uint64(32)
    for shift in (29, 32):
        values *= ODD_MULTIPLIER
        values ^= values >> np.uint64(shift)
    return values


def byte_ngrams(data: np.ndarray, size: int = 8) -> np.ndarray:
    """Return the `size`-byte n-gram (at most 8 bytes) at each position as an integer, zero-padding past the end."""
    ngrams = np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=1
    )
    return ngrams if size == 8 else ngrams & np.uint64(256**size - 1)


def hash_spans(
    hash_func: Callable,
    data: Buffer,
    starts: np.ndarray,
    stops: np.ndarray,
    seed: int = 0,
) -> list:
    """Return the seeded hash of each span of `data`."""
    return [
        hash_func(data[start:stop], seed)
        for start, stop in zip(starts.tolist(), stops.tolist())
    ]


def unpack_binary(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of a string or binary array. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_binary(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the items between each pair of consecutive offsets into one binary value."""
    items = np.ascontiguousarray(items)
    item_bytes = items.nbytes // max(len(items), 1)
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * item_bytes),
        pa.py_buffer(items),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def build_struct_lists(
    offsets: np.ndarray, **fields: np.ndarray | pa.Array
) -> pa.Array:
    """Build a list-of-struct array from the field arrays, with one list per pair of consecutive offsets."""
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), pa.record_batch(fields).to_struct_array()
    )

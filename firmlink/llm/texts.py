"""Vectorized tokenization, word n-gram hashing, and helpers for computing Spark columns from batches of text."""

import uuid
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from firmlink.llm.arrays import (
    ODD_MULTIPLIER,
    byte_ngrams,
    hash_spans,
    sizes_to_offsets,
    pack_binary,
    batch_slices,
    expand_ranges,
    mix64,
    unpack_binary,
)

BATCH_BYTES = 1 << 20
_ROW_OVERHEAD_BYTES = 256
_SPACE = ord(" ")
_WHITESPACE_TO_SPACES = bytes.maketrans(b"\t\n\v\f\r", b"     ")
_PUNCTUATION_TO_SPACES = bytes(
    byte if byte > 127 or chr(byte).isalnum() else _SPACE for byte in range(256)
)
_LONG_WORD_BYTES = 32


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, concatenated in `data` with one space after each.

    Word `i` starts at byte `starts[i]`, and text `j` contains the words from `offsets[j]` to `offsets[j + 1]`.
    """

    data: np.ndarray
    starts: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.starts) - 1

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the vocabulary and each word's index into it."""
        encoded = pack_binary(self.data, self.starts).dictionary_encode()
        return (
            pc.binary_slice(encoded.dictionary, 0, -1).view(pa.string()),
            encoded.indices.to_numpy(),
        )

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of every n-gram of `size` words within a single text."""
        return expand_ranges(self.offsets[:-1], np.maximum(self.counts - size + 1, 0))

    def window_hashes(self, size: int) -> np.ndarray:
        """Return a 64-bit hash of each n-gram in `windows(size)`. The hash depends only on the n-gram's words."""
        word_hashes = self._hashes()
        ngram_hashes = np.zeros(max(len(word_hashes) - size + 1, 0), np.uint64)
        for offset in range(size):
            ngram_hashes *= ODD_MULTIPLIER
            ngram_hashes += word_hashes[offset : offset + len(ngram_hashes)]
        return mix64(ngram_hashes[self.windows(size)[1]])

    def _hashes(self) -> np.ndarray:
        """Hash all words in vectorized eight-byte steps. Only the few long words are hashed individually."""
        ngrams = byte_ngrams(self.data)
        sizes = np.diff(self.starts)
        hashes = np.zeros(len(self), np.uint64)
        pending = slice(None)
        for offset in range(0, _LONG_WORD_BYTES, 8):
            excess_bits = (8 * np.maximum(offset + 8 - sizes[pending], 0)).view(
                np.uint64
            )
            hashes[pending] = mix64(
                hashes[pending]
                ^ ngrams[self.starts[:-1][pending] + offset] << excess_bits
            )
            pending = np.flatnonzero(sizes > offset + 8)
        hashes[pending] = hash_spans(
            xxhash.xxh3_64_intdigest,
            self.data,
            self.starts[pending],
            self.starts[pending + 1],
        )
        return hashes


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace, without normalization. A null text has no words."""
    return _tokenize(texts, _WHITESPACE_TO_SPACES)


def split_normalized_words(texts: pa.Array) -> Words:
    """Split texts into lowercase alphanumeric words, so that matching ignores case and punctuation."""
    return _tokenize(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " "),
        _PUNCTUATION_TO_SPACES,
    )


def _tokenize(texts: pa.Array, translation_table: bytes) -> Words:
    data, text_offsets = unpack_binary(
        pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
    )
    data = np.frombuffer(data.tobytes().translate(translation_table), np.uint8)
    spaces = np.flatnonzero(data == _SPACE)
    sizes = np.diff(spaces, prepend=-1)
    is_word_end = sizes > 1
    keep_mask = np.ones(len(data), bool)
    keep_mask[spaces[~is_word_end]] = False
    return Words(
        data[keep_mask],
        sizes_to_offsets(sizes[is_word_end]),
        np.searchsorted(spaces[is_word_end], text_offsets),
    )


def batch_by_bytes(values: pa.Array, batch_bytes: int = BATCH_BYTES) -> Iterator[slice]:
    """Slice a string or binary array into batches of about `batch_bytes`, without splitting any value."""
    return batch_slices(
        pc.binary_length(values).fill_null(0).to_numpy() + _ROW_OVERHEAD_BYTES,
        batch_bytes,
    )


def valid_utf8_text() -> Column:
    """Return the `text` column with invalid UTF-8 sequences replaced by the Unicode replacement character."""
    return F.make_valid_utf8("text")


def with_computed_columns(
    df: DataFrame,
    source: Column,
    compute: Callable[[pa.Array], Mapping[str, object]],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add the columns in `schema` by applying `compute` to batches of a string or binary column.

    Each batch contains about `batch_bytes` of complete values, regardless of the session's Arrow settings. Only `source`
    is sent to the Python workers. Existing columns named in `schema` are replaced, and all others are kept.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    @F.arrow_udf(spark_schema)
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            # Workers are reused, and memory retained by Arrow's pool is unavailable to Python and NumPy.
            pa.default_memory_pool().release_unused()
            for batch_slice in batch_by_bytes(values, batch_bytes):
                yield pa.record_batch(
                    dict(compute(values[batch_slice])), arrow_schema
                ).to_struct_array()

    # Mark the UDF nondeterministic so that the optimizer does not evaluate it again for a filter on its result.
    temp_column = f"computed_{uuid.uuid4().hex}"
    computed_df = df.withColumn(temp_column, compute_udf.asNondeterministic()(source))
    return computed_df.withColumns(
        {name: F.col(temp_column)[name] for name in spark_schema.names}
    ).drop(temp_column)

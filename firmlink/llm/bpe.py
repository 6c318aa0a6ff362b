"""Encode documents as byte-pair encoding (BPE) token ids, and decode them.

`token_ids` is a binary column with four little-endian bytes per id, the layout that training data loaders memory-map.
Rows are processed independently, without truncation or a shuffle, so duplicate rows produce identical output. Output
columns overwrite existing columns of the same name, and all other columns are preserved.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlink.llm.arrays import sizes_to_offsets, pack_binary, unpack_binary
from firmlink.llm.bpe_vocabulary import Vocabulary
from firmlink.llm.texts import split_words, valid_utf8_text, with_computed_columns

ID_BYTES = 4
_MAX_CACHE_BYTES = 24 << 20
_CACHE_ENTRY_OVERHEAD_BYTES = 128


def encode(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize `text` into a `token_ids` column. No special tokens are added, and null text is treated as empty.

    Rows are encoded independently and never truncated. Duplicate rows are retained, and empty input gives empty output.
    An existing `token_ids` column is overwritten, and all other columns are preserved.
    """
    encoder = _Encoder(vocabulary)
    return with_computed_columns(
        documents,
        valid_utf8_text(),
        lambda texts: {"token_ids": encoder.encode(texts)},
        "token_ids binary",
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a `decoded` column with the vocabulary's token strings for `token_ids`, joined by spaces.

    Null `token_ids` decode to an empty string, and out-of-vocabulary ids are skipped.
    """
    id_to_token = pa.array(vocabulary.spellings)
    return with_computed_columns(
        encoded,
        F.col("token_ids"),
        lambda ids: {"decoded": _decode(ids, id_to_token)},
        "decoded string",
    )


def round_trip(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Apply `encode` and then `decode` in a single pass."""
    encoder = _Encoder(vocabulary)
    id_to_token = pa.array(vocabulary.spellings)

    def encode_and_decode(texts: pa.Array) -> dict:
        ids = encoder.encode(texts)
        return {"token_ids": ids, "decoded": _decode(ids, id_to_token)}

    return with_computed_columns(
        documents,
        valid_utf8_text(),
        encode_and_decode,
        "token_ids binary, decoded string",
    )


class _Encoder:
    """Per-task batch encoder with a word cache. Only cache misses are added to a batch's trie."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        special_tokens = vocabulary.special_ids.items()
        self._known = {"\n": b""} | {
            token: token_id.to_bytes(ID_BYTES, "little")
            for token, token_id in special_tokens
        }
        self._remembered_bytes = 0

    def encode(self, texts: pa.Array) -> pa.Array:
        """Split the texts on whitespace, which tokens never span, and encode each distinct chunk once."""
        chunks = split_words(texts)
        distinct_chunks, chunk_indices = chunks.distinct()
        pieces = self._vocabulary.pieces(
            str(
                unpack_binary(pc.binary_join_element_wise(distinct_chunks, "", "\n"))[
                    0
                ],
                "utf-8",
            )
        )
        for word, ids in self._vocabulary.encode_words(
            set(pieces).difference(self._known)
        ):
            self._known[word] = ids
            self._remembered_bytes += _cache_entry_bytes(word, ids)

        data, offsets = unpack_binary(
            pa.array(list(map(self._known.__getitem__, pieces)), pa.binary())
        )
        if self._remembered_bytes > _MAX_CACHE_BYTES:
            self._make_room()
        chunk_ends = offsets[1:][np.diff(offsets) == 0]
        data, offsets = unpack_binary(
            pack_binary(data, np.append(0, chunk_ends)).take(chunk_indices)
        )
        return pack_binary(data, offsets[chunks.offsets])

    def _make_room(self) -> None:
        """Evict the most recently added words. Frequent words tend to appear early, so they stay cached."""
        while self._remembered_bytes > _MAX_CACHE_BYTES * 3 // 4:
            self._remembered_bytes -= _cache_entry_bytes(*self._known.popitem())


def _cache_entry_bytes(word: str, ids: bytes) -> int:
    return _CACHE_ENTRY_OVERHEAD_BYTES + len(word) + len(ids)


def _decode(packed_ids: pa.Array, id_to_token: pa.Array) -> pa.Array:
    data, offsets = unpack_binary(packed_ids)
    ids = data.view("<u4")
    tokens = id_to_token.take(pa.array(ids, mask=ids >= len(id_to_token)))
    valid_offsets = sizes_to_offsets(tokens.is_valid().to_numpy(zero_copy_only=False))[
        offsets // ID_BYTES
    ]
    return pc.binary_join(
        pa.ListArray.from_arrays(valid_offsets.astype(np.int32), tokens.drop_null()),
        " ",
    )

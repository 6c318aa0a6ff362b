"""Find exact duplicate documents by comparing recipes: the ordered ids of their content-defined chunks.

Texts are split with content-defined chunking (Muthitacharoen et al. 2001). The distinct chunks are shuffled once to
verify, byte for byte, that there are no id collisions. Each document is then represented by its recipe, about 1% of
its size, and equal recipes guarantee equal texts.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmlink import settings
from firmlink.llm.arrays import (
    ODD_MULTIPLIER,
    byte_ngrams,
    expand_ranges,
    unpack_binary,
)
from firmlink.llm.texts import with_computed_columns
from firmlink.scratch import store

_WINDOW_BYTES = 8
_DIGEST_BYTES = 32
_BATCH_BYTES = 1 << 16


@dataclass(frozen=True)
class ChunkingConfig:
    """Settings for chunk boundaries and chunk ids. They do not affect which documents are duplicates.

    About one in `spacing` positions is a candidate boundary, based on a hash of the preceding eight bytes. A candidate
    becomes a boundary unless another lies less than `min_bytes` before it, and segments without a boundary are split
    every `max_bytes`. A chunk id is the first `id_bytes` of the chunk's SHA-256.
    """

    spacing: int = 1024
    min_bytes: int = 256
    max_bytes: int = 8192
    id_bytes: int = 12


@dataclass(frozen=True)
class ChunkedCorpus:
    """A corpus represented as distinct `chunks` (`chunk_id`, `chunk`) and `recipes`, with the chunking config used.

    `recipes` is materialized, with one row per document: `row_no`, `doc_id`, `text_sha256` and `recipe`, the
    concatenated chunk ids. `chunks` is evaluated lazily.
    """

    chunks: DataFrame
    recipes: DataFrame
    chunking: ChunkingConfig


def chunk_corpus(
    documents: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> ChunkedCorpus:
    """Split each full `text` into chunks with collision-free ids. Null and empty texts produce no chunks.

    If two distinct chunks share an id, all ids are lengthened until no collisions remain.
    """
    texts = documents.select(
        "doc_id", F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("bytes")
    )
    with_boundaries = with_computed_columns(
        texts,
        F.col("bytes"),
        lambda batch: {"cuts": _find_chunk_boundaries(batch, chunking)},
        "cuts array<int>",
    )
    # Bind the text to a lambda variable because Spark copies a binary column every time it is read.
    slices_sql = "transform(slice(cuts, 2, size(cuts)), (stop, i) -> substring(whole, cuts[i] + 1, stop - cuts[i]))"
    chunks_sql = f"flatten(transform(array(bytes), whole -> {slices_sql}))"
    distinct_chunks = with_boundaries.selectExpr(
        f"explode({chunks_sql}) AS chunk"
    ).distinct()

    id_bytes = chunking.id_bytes
    while (
        not distinct_chunks.groupBy(_chunk_id(F.col("chunk"), id_bytes))
        .count()
        .filter("count > 1")
        .isEmpty()
    ):
        if id_bytes >= _DIGEST_BYTES:
            raise ValueError("Two different chunks have the same SHA-256.")
        id_bytes = min(2 * id_bytes, _DIGEST_BYTES)

    chunk_ids = F.transform(
        F.expr(chunks_sql), lambda chunk: _chunk_id(chunk, id_bytes)
    )
    recipes = with_boundaries.select(
        F.monotonically_increasing_id().alias("row_no"),
        "doc_id",
        F.sha2("bytes", 256).alias("text_sha256"),
        F.unhex(F.array_join(chunk_ids, "")).alias("recipe"),
    )
    chunks = distinct_chunks.select(
        F.unhex(_chunk_id(F.col("chunk"), id_bytes)).alias("chunk_id"), "chunk"
    )
    return ChunkedCorpus(chunks, store(recipes), replace(chunking, id_bytes=id_bytes))


def exact_duplicate_groups(
    documents: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Return `doc_id`, the duplicate group's `keep_id` and `group_size`, `kept` and `text_sha256` for each input row.

    Texts are compared without truncation or normalization, and null is treated as empty. Exactly one row per group is
    kept: the one with the largest id, with nulls lowest and ties broken arbitrarily. Other columns are ignored, and
    empty input gives empty output. Salting spreads the duplicates of a text across tasks to avoid skew.
    """
    num_salts = 4 * settings.shuffle_partitions(documents.sparkSession)
    salted = chunk_corpus(documents, chunking).recipes.withColumn(
        "salt", F.pmod(F.xxhash64("row_no"), F.lit(num_salts))
    )
    max_row = F.max(F.struct("doc_id", "row_no")).alias("last")
    partial_aggs = salted.groupBy("recipe", "salt").agg(
        F.count("*").alias("rows"), max_row
    )
    recipe_window = Window.partitionBy("recipe")
    group_aggs = (
        F.sum("rows").over(recipe_window).alias("group_size"),
        F.max("last").over(recipe_window).alias("keep"),
    )
    return salted.join(
        partial_aggs.select("recipe", "salt", *group_aggs).hint("merge"),
        ["recipe", "salt"],
    ).selectExpr(
        "doc_id",
        "keep.doc_id AS keep_id",
        "group_size",
        "row_no = keep.row_no AS kept",
        "text_sha256",
    )


def drop_exact_duplicates(
    documents: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Deduplicate by text, returning the rows that `exact_duplicate_groups` keeps, unchanged.

    Among rows with the same id and text, an arbitrary one is kept, regardless of their other columns.
    """

    def build_join_key(digest: Column) -> Column:
        return F.concat_ws(" ", digest, F.col("doc_id").cast("string")).alias(
            "identity"
        )

    kept_keys = (
        exact_duplicate_groups(documents, chunking)
        .filter("kept")
        .select(build_join_key(F.col("text_sha256")))
    )
    keyed_rows = documents.select(
        build_join_key(F.sha2(F.coalesce("text", F.lit("")), 256)),
        F.struct("*").alias("row"),
    )
    return (
        keyed_rows.dropDuplicates(["identity"])
        .join(kept_keys.hint("merge"), "identity")
        .select("row.*")
    )


def _chunk_id(chunk: Column, id_bytes: int) -> Column:
    return F.substring(F.sha2(chunk, 256), 1, 2 * id_bytes)


def _find_chunk_boundaries(texts: pa.Array, chunking: ChunkingConfig) -> pa.Array:
    """Return the chunk start offsets of each text, followed by the text's length."""
    data, text_offsets = unpack_binary(texts)
    candidates = _find_candidate_boundaries(data, chunking.spacing)
    text_starts = text_offsets[np.searchsorted(text_offsets, candidates) - 1]
    # Ignore windows that overlap the previous text, or boundaries would depend on neighbouring rows.
    is_within_text = candidates - text_starts >= _WINDOW_BYTES
    candidates = candidates[is_within_text]
    text_starts = text_starts[is_within_text]
    gaps = np.minimum(np.diff(candidates, prepend=0), candidates - text_starts)
    boundaries = np.union1d(text_offsets, candidates[gaps >= chunking.min_bytes])
    segment_indices, split_indices = expand_ranges(
        np.zeros(len(boundaries) - 1, np.int64),
        -(-np.diff(boundaries) // chunking.max_bytes),
    )
    chunk_starts = np.append(
        boundaries[segment_indices] + split_indices * chunking.max_bytes,
        text_offsets[-1],
    )

    first_chunks = np.searchsorted(chunk_starts, text_offsets)
    text_indices, chunk_indices = expand_ranges(
        first_chunks[:-1], np.diff(first_chunks) + 1
    )
    list_offsets = first_chunks + np.arange(len(first_chunks))
    return pa.ListArray.from_arrays(
        list_offsets.astype(np.int32),
        (chunk_starts[chunk_indices] - text_offsets[text_indices]).astype(np.int32),
    )


def _find_candidate_boundaries(data: np.ndarray, spacing: int) -> np.ndarray:
    """Return the end offsets of the windows whose hash falls in the top `1 / spacing` of the hash range."""
    windows = byte_ngrams(data)[: max(len(data) - _WINDOW_BYTES + 1, 0)]
    threshold = np.uint64(2**64 - 2**64 // spacing)
    candidate_batches = [
        np.flatnonzero(
            windows[start : start + _BATCH_BYTES] * ODD_MULTIPLIER >= threshold
        )
        + start
        + _WINDOW_BYTES
        for start in range(0, len(windows) + 1, _BATCH_BYTES)
    ]
    return np.concatenate(candidate_batches)

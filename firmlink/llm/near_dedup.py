"""Group near-duplicate documents using SimHash fingerprints (Charikar 2002) and BK-tree search."""

from collections.abc import Iterator
from itertools import combinations, count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlink.llm.arrays import hash_spans, batch_slices, expand_ranges
from firmlink.llm.bk_tree import TREE_SCHEMA, build_trees, search_trees
from firmlink.llm.groups import find_skewed_keys, with_salt
from firmlink.llm.texts import split_words, with_computed_columns
from firmlink.operators.graph import connected_components
from firmlink.operators.skew import lookup_join
from firmlink.scratch import Measured, measure, store

SHINGLE_SEED = 42
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)
_BUCKET_KEYS = ["mask", "masked"]
_NODE_BATCH_SIZE = 1 << 15


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    max_tree_size: int = 1024,
) -> DataFrame:
    """Return each row's `doc_id`, 64-bit `fingerprint` and `component_id`, the smallest `doc_id` in its group.

    Documents are linked if their fingerprints are within Hamming distance `max_distance`, and groups are the connected
    components. Fingerprints are deduplicated first, so exact duplicates add no search cost. `max_tree_size` bounds the
    number of fingerprints per BK-tree and does not affect the result.

    Null and empty texts have fingerprint zero and are linked like any other. Duplicate rows are preserved. A row with
    a null `doc_id` still links its neighbours but is ignored when choosing the `component_id`. Long texts are not
    truncated. Other columns are ignored, and empty input returns no rows.
    """
    fingerprinted = store(
        with_fingerprints(documents.select("doc_id", "text"), shingle_words).drop(
            "text"
        )
    )
    grouped = _with_group_minimum(fingerprinted, "doc_id", max_distance, max_tree_size)
    return grouped.select(
        "doc_id", "fingerprint", F.col("minimum").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    max_tree_size: int = 1024,
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each group found by `near_duplicate_groups`.

    The row with the smallest `doc_id` is kept, with nulls last. Ties are broken by the hash of the text, and any
    remaining ties arbitrarily.
    """
    doc_id = F.col("doc_id")
    row_key = F.struct(
        doc_id.isNull().alias("no_id"), doc_id, F.xxhash64("text").alias("text_hash")
    ).alias("identity")
    fingerprinted = store(
        with_fingerprints(documents.select(row_key, "text"), shingle_words).drop("text")
    )
    grouped = _with_group_minimum(
        fingerprinted, "identity", max_distance, max_tree_size
    )
    retained_keys = grouped.filter("identity = minimum").select(
        F.col("identity").cast("string").alias("key")
    )
    # Duplicates are dropped map-side and the join reuses that partitioning, so the texts are shuffled only once.
    # This requires a flat join key: a struct would be cast to its stored, nullable type and shuffled again.
    keyed = documents.select(
        row_key.cast("string").alias("key"), F.struct("*").alias("document")
    )
    return (
        keyed.dropDuplicates(["key"])
        .join(retained_keys, "key", "left_semi")
        .select("document.*")
    )


def with_fingerprints(documents: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Add the SimHash `fingerprint`: the bits set in more than half of the XXH64 hashes of the text's word shingles.

    Text is split on ASCII whitespace and only A to Z are lowercased. A text with too few words forms a single shingle.
    """

    def compute_simhash(texts: pa.Array) -> dict:
        words = split_words(texts)
        shingle_counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
        rows, first_words = expand_ranges(words.offsets[:-1], shingle_counts)
        spans = (
            words.starts[first_words],
            words.starts[
                np.minimum(first_words + shingle_words, words.offsets[rows + 1])
            ]
            - 1,
        )
        hashes = np.array(
            hash_spans(
                xxhash.xxh64_intdigest,
                words.data.tobytes().lower(),
                *spans,
                SHINGLE_SEED,
            ),
            "<u8",
        )
        bit_counts = [
            np.bincount(rows * 256 + byte, minlength=256 * len(texts)).reshape(-1, 256)
            @ _BYTE_TO_BITS
            for byte in hashes.view(np.uint8).reshape(-1, 8).T
        ]
        majority_bits = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
        return {
            "fingerprint": np.packbits(majority_bits, bitorder="little").view("<i8")
        }

    return with_computed_columns(
        documents, F.col("text"), compute_simhash, "fingerprint long"
    )


def _with_group_minimum(
    df: DataFrame, column: str, max_distance: int, max_tree_size: int
) -> DataFrame:
    """Add `minimum`, the smallest value of `column` in each row's near-duplicate group. Requires a `fingerprint` column."""
    per_fingerprint = df.groupBy("fingerprint").agg(
        F.min(column).alias("minimum"), F.count("*").alias("copies")
    )
    distinct = measure(per_fingerprint, store)
    components = connected_components(
        _find_edges(distinct, max_distance, max_tree_size)
    ).withColumnRenamed("node", "fingerprint")
    duplicates = distinct.frame.join(components, "fingerprint", "left").filter(
        "copies > 1 OR leader IS NOT NULL"
    )
    duplicates = store(
        duplicates.withColumn("leader", F.coalesce("leader", "fingerprint"))
    )
    per_group = duplicates.groupBy("leader").agg(F.min("minimum").alias("minimum"))
    minima = lookup_join(
        duplicates.select("fingerprint", "leader"),
        per_group,
        ["leader"],
        spread_by=["fingerprint"],
    )
    joined = lookup_join(df, minima.drop("leader"), ["fingerprint"], spread_by=[column])
    return joined.withColumn("minimum", F.coalesce("minimum", column))


def _find_edges(fingerprints: Measured, radius: int, max_tree_size: int) -> DataFrame:
    """Return edges that give the same connected components as all fingerprint pairs within `radius`.

    Each bucket is one shard with one tree, and skewed buckets are salted into several. A shard searches its own tree
    locally. The trees of skewed buckets are broadcast to the bucket's other shards, or shuffled if they are too large.
    """
    masks = F.lit(_bucket_masks(fingerprints.rows, radius, max_tree_size)).cast(
        "array<long>"
    )
    bucketed = fingerprints.frame.select("fingerprint", F.explode(masks).alias("mask"))
    bucketed = bucketed.withColumn("masked", F.expr("fingerprint & mask"))
    salted = with_salt(
        bucketed,
        find_skewed_keys(bucketed, _BUCKET_KEYS, max_tree_size),
        spread_by=["fingerprint"],
    )
    shards = salted.groupBy(*_BUCKET_KEYS, "parts", "part").agg(
        F.sort_array(F.collect_list("fingerprint")).alias("members")
    )
    shards = shards.filter("size(members) > 1 OR parts > 1")
    trees = store(
        shards.withColumn(
            "tree", F.arrow_udf(_build_trees_in_batches, TREE_SCHEMA)("members")
        ).drop("members")
    )

    searches = trees.selectExpr("tree", "tree.fingerprint AS probes")
    skewed = measure(
        trees.filter("parts > 1").select(*_BUCKET_KEYS, "part", "tree"), store
    )
    if skewed.rows:
        probes = skewed.frame.selectExpr(
            *_BUCKET_KEYS, "part AS own_part", "tree.fingerprint AS probes"
        )
        shard_pairs = lookup_join(
            probes.repartition(*_BUCKET_KEYS, "own_part"),
            skewed,
            _BUCKET_KEYS,
            "inner",
            spread_by=["own_part"],
        )
        searches = searches.union(
            shard_pairs.filter("part < own_part").select("tree", "probes")
        )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in batch_slices(
                batch["tree"].value_lengths().to_numpy(), _NODE_BATCH_SIZE
            ):
                yield _find_spanning_edges(
                    batch["tree"][chunk], batch["probes"][chunk], radius
                )

    return searches.mapInArrow(search_partition, "one long, other long")


def _bucket_masks(num_fingerprints: int, radius: int, max_tree_size: int) -> list[int]:
    """Return bit masks such that any two fingerprints within `radius` match under at least one (Manku et al. 2007).

    With the bits split into `radius + key_blocks` blocks, such a pair is identical in at least `key_blocks` of them.
    Larger inputs use more key blocks, and so wider masks, which keeps a typical bucket well below `max_tree_size`.
    """
    key_blocks = next(
        n
        for n in count(1)
        if num_fingerprints >> 64 * n // (radius + n) <= max_tree_size // 4
    )
    blocks = [
        sum(1 << bit for bit in range(start, 64, radius + key_blocks))
        for start in range(radius + key_blocks)
    ]
    return (
        np.array(
            [sum(subset) for subset in combinations(blocks, key_blocks)], np.uint64
        )
        .view(np.int64)
        .tolist()
    )


def _build_trees_in_batches(members: pa.Array) -> pa.Array:
    chunks = batch_slices(members.value_lengths().to_numpy(), _NODE_BATCH_SIZE)
    return pa.concat_arrays([build_trees(members[chunk]) for chunk in chunks])


def _find_spanning_edges(
    trees: pa.ListArray, probes: pa.ListArray, radius: int
) -> pa.RecordBatch:
    """Merge matches incrementally with union-find, and return at most one edge per fingerprint instead of all pairs."""
    nodes = trees.flatten().field("fingerprint").to_numpy()
    probe_values = probes.flatten().to_numpy()
    fingerprints, vertex_ids = np.unique(
        np.concatenate([nodes, probe_values]), return_inverse=True
    )
    parents = np.arange(len(fingerprints))
    for probe_indices, node_indices in search_trees(trees, probes, radius):
        left = parents[vertex_ids[len(nodes) + probe_indices]]
        right = parents[vertex_ids[node_indices]]
        while (is_unmerged := left != right).any():
            left = left[is_unmerged]
            right = right[is_unmerged]
            np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := parents[parents]) != parents).any():
                parents = grandparents
            left, right = parents[left], parents[right]
    is_child = parents != np.arange(len(parents))
    return pa.record_batch(
        {"one": fingerprints[is_child], "other": fingerprints[parents[is_child]]}
    )

"""Approximate maximum inner product search with an inverted multi-index (Babenko and Lempitsky 2012).

The two halves of a vector are quantised separately, and the pair of centroids identifies its cell. A query probes cells
in order of the summed distance of its halves, where distance is the negative inner product with the centroid.
The entries in the probed cells are then reranked by their exact scores.
"""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmlink import settings
from firmlink.llm.arrays import sizes_to_offsets, expand_ranges, mix64
from firmlink.llm.groups import find_skewed_keys, with_salt
from firmlink.scratch import store

_MATCHES_SCHEMA = "query_id long, vec_id long, score double, cell int"
_KMEANS_ITERATIONS = 12
_ENTRIES_PER_CELL = 8
_ROW_BATCH_SIZE = 128


@dataclass(frozen=True)
class Quantiser:
    """A product quantiser with one codebook of centroids for each half of the vectors."""

    codebooks: tuple[np.ndarray, np.ndarray]

    @property
    def dimensions(self) -> int:
        """The number of dimensions of the full vectors."""
        return sum(codebook.shape[1] for codebook in self.codebooks)

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cell id of each vector."""
        first_codes, second_codes = map(
            _nearest_centroids, np.array_split(vectors, 2, axis=1), self.codebooks
        )
        return (first_codes * len(self.codebooks[1]) + second_codes).astype(np.int32)

    def traverse(self, query: np.ndarray) -> Iterator[int]:
        """Yield all cell ids, nearest first. The heap holds only the next cell of each grid row reached so far."""
        distances = [
            -codebook @ half
            for codebook, half in zip(self.codebooks, np.array_split(query, 2))
        ]
        rows, columns = (np.argsort(half, kind="stable").tolist() for half in distances)
        row_distances, column_distances = (np.sort(half).tolist() for half in distances)
        heap = [(row_distances[0] + column_distances[0], 0, 0)]
        while heap:
            _, row, column = heapq.heappop(heap)
            yield rows[row] * len(columns) + columns[column]
            if column + 1 < len(columns):
                heapq.heappush(
                    heap,
                    (
                        row_distances[row] + column_distances[column + 1],
                        row,
                        column + 1,
                    ),
                )
            if column == 0 and row + 1 < len(rows):
                heapq.heappush(
                    heap, (row_distances[row + 1] + column_distances[0], row + 1, 0)
                )


@dataclass(frozen=True)
class MultiIndex:
    """An inverted multi-index: the materialised `entries` (each vector with its `cell`) and the entry count per cell."""

    quantiser: Quantiser
    entries: DataFrame
    cell_sizes: np.ndarray


def build_index(
    vectors: DataFrame, sample_rows: int = 16384, max_centroids: int = 512
) -> MultiIndex:
    """Index all rows of `vectors` (`vec_id`, `embedding`), with centroids fitted on at most `sample_rows` of them.

    Rows are dropped if the id or the vector is null, or the vector is zero or has a null or non-finite component.
    For duplicate ids, the lexicographically greatest vector is kept. Shorter vectors are zero-padded. Other columns
    are ignored.
    """
    valid_vectors = store(_filter_valid_vectors(vectors))
    num_rows, dimensions = valid_vectors.agg(
        F.count("*"), F.coalesce(F.max(F.size("embedding")), F.lit(0))
    ).first()
    sample_table = (
        valid_vectors.orderBy(F.xxhash64("vec_id")).limit(sample_rows).toArrow()
    )
    sample = (
        _to_matrix(sample_table["embedding"].combine_chunks(), dimensions)
        if num_rows
        else np.zeros((1, 0))
    )
    num_centroids = min(math.isqrt(num_rows // _ENTRIES_PER_CELL) + 1, max_centroids)
    quantiser = Quantiser(
        tuple(
            _k_means(half, num_centroids) for half in np.array_split(sample, 2, axis=1)
        )
    )

    @F.arrow_udf("int")
    def assign_cell(embeddings: pa.Array) -> pa.Array:
        return pa.array(quantiser.cells(_to_matrix(embeddings, dimensions)))

    entries = store(valid_vectors.withColumn("cell", assign_cell("embedding")))
    cell_counts = entries.groupBy("cell").count().toArrow()
    cell_sizes = np.zeros(math.prod(map(len, quantiser.codebooks)), np.int64)
    cell_sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
    return MultiIndex(quantiser, entries, cell_sizes)


def estimate_cells_for_recall(
    index: MultiIndex,
    queries: DataFrame,
    neighbours: int,
    recall: float = 0.96,
    sample_queries: int = 200,
) -> int:
    """Estimate how many non-empty cells a query must probe to reach the target `recall`.

    The ground truth comes from a batched brute-force search of all entries for at most `sample_queries` queries.
    """
    sample = (
        _filter_valid_vectors(queries)
        .orderBy(F.xxhash64("vec_id"))
        .limit(sample_queries)
        .toArrow()
        .combine_chunks()
    )
    dimensions = index.quantiser.dimensions

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _rank_top_k(
                sample, pa.Table.from_batches([batch]), dimensions, neighbours
            ).to_batches()

    ground_truth = _best(
        index.entries.mapInArrow(brute_force_search, _MATCHES_SCHEMA), neighbours
    ).toArrow()
    query_ids = ground_truth["query_id"].to_numpy()
    true_cells = ground_truth["cell"].to_numpy()
    depths = [1]
    for query_id, query in zip(
        sample["vec_id"].to_pylist(),
        _to_matrix(sample["embedding"].combine_chunks(), dimensions),
    ):
        target_cells = true_cells[query_ids == query_id].tolist()
        remaining_cells = set(target_cells)
        non_empty_cells = (
            cell for cell in index.quantiser.traverse(query) if index.cell_sizes[cell]
        )
        for depth in count(1):
            if not remaining_cells:
                break
            if (cell := next(non_empty_cells)) in remaining_cells:
                remaining_cells.remove(cell)
                depths += [depth] * target_cells.count(cell)
    return int(np.quantile(depths, recall, method="higher"))


def search(
    index: MultiIndex,
    queries: DataFrame,
    neighbours: int,
    cells: int,
    shard_rows: int = 16384,
    tile_queries: int = 2048,
) -> DataFrame:
    """Find the top `neighbours` entries in the nearest `cells` non-empty cells of each query (`vec_id`, `embedding`).

    Returns `query_id`, the 1-based `rank`, `vec_id` and the inner product `score` in double precision. Ties go to the
    smaller `vec_id`, and the entry with the query's own id is excluded. A query probes more cells if needed to reach
    `neighbours` results, so it gets fewer only if the index is too small. Queries are validated like index entries.

    Cells are concatenated and split into shards of about `shard_rows` entries, so a skewed cell spans several shards.
    A query is routed only to the shards of its cells, and each task handles one shard and about `tile_queries` queries.
    """
    quantiser = index.quantiser
    cell_sizes = index.cell_sizes
    cell_starts = sizes_to_offsets(index.cell_sizes)

    @F.arrow_udf("long")
    def assign_shard(vec_ids: pa.Array, cell_ids: pa.Array) -> pa.Array:
        id_hashes = (mix64(vec_ids.to_numpy().view(np.uint64)) >> np.uint64(1)).astype(
            np.int64
        )
        return pa.array(
            (cell_starts[cell_ids] + id_hashes % cell_sizes[cell_ids]) // shard_rows
        )

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = cell_sizes.tolist()
        for batch in batches:
            for row, query in enumerate(
                _to_matrix(batch["embedding"], quantiser.dimensions)
            ):
                probe_cells = np.sort(
                    _select_probe_cells(quantiser, sizes, query, cells, neighbours + 1)
                )
                first_shards = cell_starts[probe_cells] // shard_rows
                last_shards = (cell_starts[probe_cells + 1] - 1) // shard_rows
                cell_indices, shards = expand_ranges(
                    first_shards, last_shards - first_shards + 1
                )
                shards, cell_counts = np.unique(shards, return_counts=True)
                shard_cells = pa.ListArray.from_arrays(
                    sizes_to_offsets(cell_counts).astype(np.int32),
                    probe_cells[cell_indices],
                )
                replicated = batch.take(np.full(len(shards), row))
                yield replicated.append_column("shard", pa.array(shards)).append_column(
                    "cells", shard_cells
                )

    def rerank(shard_queries: pa.Table, entries: pa.Table) -> pa.Table:
        return _rank_top_k(
            shard_queries, entries.sort_by("cell"), quantiser.dimensions, neighbours
        )

    # Use a fixed partition count: queries are small but CPU-intensive, so Spark must not coalesce their partitions.
    valid_queries = _filter_valid_vectors(queries).repartition(
        settings.shuffle_partitions(queries.sparkSession), F.xxhash64("vec_id")
    )
    routed = store(
        valid_queries.mapInArrow(
            route_queries,
            f"{valid_queries.schema.toDDL()}, shard long, cells array<int>",
        )
    )
    skewed_shards = find_skewed_keys(routed, ["shard"], tile_queries)
    entries = with_salt(
        index.entries.withColumn("shard", assign_shard("vec_id", "cell")),
        skewed_shards,
        ["vec_id"],
    )
    entries = entries.withColumn(
        "part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    )
    tiles = (
        with_salt(routed, skewed_shards, ["vec_id"])
        .groupBy("shard", "part")
        .cogroup(entries.groupBy("shard", "part"))
    )
    return _best(tiles.applyInArrow(rerank, _MATCHES_SCHEMA), neighbours).select(
        "query_id", "rank", "vec_id", "score"
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    valid_vectors = vectors.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x <> 0)"
    )
    return valid_vectors.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.max("embedding").alias("embedding")
    )


def _best(matches: DataFrame, neighbours: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches.withColumn("rank", rank).filter(F.col("rank") <= neighbours)


def _to_matrix(embeddings: pa.ListArray, dimensions: int) -> np.ndarray:
    rows, columns = expand_ranges(
        np.zeros(len(embeddings), np.int64), embeddings.value_lengths().to_numpy()
    )
    in_bounds = columns < dimensions
    matrix = np.zeros((len(embeddings), dimensions))
    matrix[rows[in_bounds], columns[in_bounds]] = embeddings.flatten().to_numpy()[
        in_bounds
    ]
    return matrix


def _k_means(points: np.ndarray, num_centroids: int) -> np.ndarray:
    """Run Lloyd's algorithm on the distinct points, so that duplicates do not bias the centroids."""
    points = np.random.default_rng(0).permutation(np.unique(points, axis=0))
    codebook = points[:num_centroids].copy()
    for _ in range(_KMEANS_ITERATIONS):
        assignments = _nearest_centroids(points, codebook)
        for centroid in np.unique(assignments):
            codebook[centroid] = points[assignments == centroid].mean(axis=0)
    return codebook


def _nearest_centroids(points: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    return np.argmax(points @ codebook.T - (codebook**2).sum(axis=1) / 2, axis=1)


def _select_probe_cells(
    quantiser: Quantiser,
    cell_sizes: list[int],
    query: np.ndarray,
    cells: int,
    entries_needed: int,
) -> np.ndarray:
    probe_cells = []
    for cell in quantiser.traverse(query):
        if cell_sizes[cell]:
            probe_cells.append(cell)
            entries_needed -= cell_sizes[cell]
            if len(probe_cells) >= cells and entries_needed <= 0:
                break
    return np.array(probe_cells, np.int32)


def _rank_top_k(
    queries: pa.Table, entries: pa.Table, dimensions: int, neighbours: int
) -> pa.Table:
    """Return each query's top `neighbours` entries from its `cells`, or from all entries if that column is absent.

    Matrix multiplication may round identical vectors differently, so it is only used to select candidates within a
    tolerance. Their scores are then recomputed by summing in component order, which keeps ties exact.
    """
    vec_ids = entries["vec_id"].to_numpy()
    cells = entries["cell"].to_numpy()
    vectors = _to_matrix(entries["embedding"].combine_chunks(), dimensions)
    tolerance = 1e-12 * np.linalg.norm(vectors, axis=1).max(initial=0)
    results = [
        pa.table(
            {
                "query_id": vec_ids[:0],
                "vec_id": vec_ids[:0],
                "score": np.empty(0),
                "cell": cells[:0],
            }
        )
    ]
    for batch in queries.to_batches(_ROW_BATCH_SIZE) if len(entries) else ():
        query_ids = batch["vec_id"].to_numpy()
        query_vectors = _to_matrix(batch["embedding"], dimensions)
        if "cells" in batch.column_names:
            approx_scores = _score_probed_cells(
                query_vectors, batch["cells"], vectors, cells
            )
        else:
            approx_scores = query_vectors @ vectors.T
        approx_scores[query_ids[:, None] == vec_ids] = -np.inf
        kth = max(len(entries) - neighbours, 0)
        cutoffs = np.partition(approx_scores, kth, axis=1)[
            :, kth
        ] - tolerance * np.linalg.norm(query_vectors, axis=1)
        rows, columns = np.nonzero(
            (approx_scores >= cutoffs[:, None]) & (approx_scores > -np.inf)
        )
        scores = np.zeros(len(rows))
        for query_component, entry_component in zip(
            query_vectors.T.copy(), vectors.T.copy()
        ):
            scores += query_component[rows] * entry_component[columns]
        order = np.lexsort((vec_ids[columns], -scores, rows))
        top_k = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < neighbours]
        matches = (
            query_ids[rows[top_k]],
            vec_ids[columns[top_k]],
            scores[top_k],
            cells[columns[top_k]],
        )
        results.append(pa.table(list(matches), results[0].column_names))
    return pa.concat_tables(results)


def _score_probed_cells(
    queries: np.ndarray,
    probe_cells: pa.ListArray,
    vectors: np.ndarray,
    cells: np.ndarray,
) -> np.ndarray:
    """Score each query against the entries in its probed cells; other scores are -inf. Entries must be sorted by cell."""
    scores = np.full((len(queries), len(vectors)), -np.inf)
    query_indices = np.repeat(
        np.arange(len(queries)), probe_cells.value_lengths().to_numpy()
    )
    flat_cells = probe_cells.flatten().to_numpy()
    unique_cells, counts = np.unique(flat_cells, return_counts=True)
    queries_by_cell = np.split(
        query_indices[np.argsort(flat_cells)], sizes_to_offsets(counts)[1:-1]
    )
    for rows, start, stop in zip(
        queries_by_cell,
        np.searchsorted(cells, unique_cells),
        np.searchsorted(cells, unique_cells, "right"),
    ):
        scores[rows, start:stop] = queries[rows] @ vectors[start:stop].T
    return scores

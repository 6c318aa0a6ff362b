import math

import numpy as np
import pytest

from firmlink.llm import queries
from firmlink.llm.nearest_neighbours import (
    Quantiser,
    build_index,
    estimate_cells_for_recall,
    search,
)
from firmlink.scratch import create_small_df
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import sort_rows, read_table_rows

INVALID_VECTOR_ROWS = [
    *enumerate([None, [], [0.0, 0.0], [1.0, None], [math.nan], [math.inf]], 900),
    (None, [1.0]),
]


def make_vectors_df(spark, rows):
    schema = "vec_id long, embedding array<float>, cell int, shard int"
    return create_small_df(spark, [(*row, 0, 0) for row in rows], schema)


def brute_force_neighbours(rows, query_ids, top_k):
    vectors = dict(rows)
    for query_id in query_ids:
        scores = {}
        for vec_id in vectors.keys() - {query_id}:
            scores[vec_id] = 0.0
            for x, y in zip(vectors[query_id], vectors[vec_id]):
                scores[vec_id] += x * y
        for rank, vec_id in enumerate(
            sorted(scores, key=lambda key: (-scores[key], key))[:top_k], 1
        ):
            yield query_id, rank, vec_id, scores[vec_id]


def recall(actual, expected):
    return len(
        {(row[0], *row[2:]) for row in actual}
        & {(row[0], *row[2:]) for row in expected}
    ) / len(expected)


def test_search_handles_skewed_cell_varying_norms_and_invalid_rows(spark):
    rng = np.random.default_rng(0)
    points = (rng.normal(size=(600, 7)) * rng.lognormal(size=(600, 1))).astype(
        np.float32
    )
    points[::3] = points[0] * 20
    rows = [*enumerate(points.tolist()), (620, [3.0, 1.0])]
    vectors_df = make_vectors_df(spark, rows + rows[:5] + INVALID_VECTOR_ROWS)
    index = build_index(vectors_df)
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    expected = list(brute_force_neighbours(rows, [*range(0, 600, 20), 620], 10))
    assert index.cell_sizes.sum() == len(rows)

    exhaustive_df = search(
        index, queries_df, 10, len(index.cell_sizes), shard_rows=64, tile_queries=8
    )
    assert collect_sorted_rows(exhaustive_df) == sort_rows(expected)
    num_probes = estimate_cells_for_recall(index, queries_df, 10)
    assert num_probes < np.count_nonzero(index.cell_sizes)
    assert recall(search(index, queries_df, 10, num_probes).collect(), expected) >= 0.95


@pytest.mark.parametrize(
    "rows", [[], [(0, [1.0])], [(0, [1.0]), (1, [-2.0]), (2, [0.5])]]
)
def test_returns_all_neighbours_when_index_is_smaller_than_k(spark, rows):
    vectors_df = make_vectors_df(spark, rows + INVALID_VECTOR_ROWS)
    index = build_index(vectors_df)
    neighbours_df = search(
        index, vectors_df, 20, estimate_cells_for_recall(index, vectors_df, 20)
    )
    assert collect_sorted_rows(neighbours_df) == sort_rows(
        brute_force_neighbours(rows, range(len(rows)), 20)
    )


def test_query_meets_target_recall_with_exact_scores(spark, sample_dir):
    rows = read_table_rows(sample_dir, "embeddings", "vec_id", "embedding")
    expected = list(
        brute_force_neighbours(
            rows, [vec_id for vec_id, _ in rows if vec_id % 20 == 0], 20
        )
    )
    actual = queries.nearest_embeddings(spark, sample_dir)
    assert actual.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert len(actual := actual.collect()) == len(expected)
    assert recall(actual, expected) >= 0.95


def test_traverse_yields_all_cells_ordered_by_summed_distance():
    rng = np.random.default_rng(1)
    first_codebook = rng.normal(size=(6, 3))
    second_codebook = rng.normal(size=(9, 2))
    query = rng.normal(size=5)
    distances = -np.add.outer(first_codebook @ query[:3], second_codebook @ query[3:])
    assert (
        list(Quantiser((first_codebook, second_codebook)).traverse(query))
        == np.argsort(distances.ravel()).tolist()
    )

import math
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from firmlink.llm.hard_negatives import (
    MiningConfig,
    TilingConfig,
    WindowSearch,
    assign_batches,
    quantize_embeddings,
    mine_hard_negatives,
)
from firmlink.llm.vector_blocks import hilbert_index, score_bounds, write_blocks
from firmlink.scratch import create_small_df
from tests.helpers import create_session
from tests.work import recorded

IS_ANCHOR = "vec_id % 5 = 0"
SMALL_TILES = TilingConfig(
    block_rows=8, shelf_blocks=4, batch_anchors=16, probe_blocks=3
)


def generate_random_rows(count, dimensions):
    rng = np.random.default_rng(dimensions)
    vectors = rng.normal(size=(count, dimensions))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    return list(
        zip(
            range(-20, count - 20),
            rng.integers(4, size=count).tolist(),
            vectors.tolist(),
        )
    )


def table(spark, rows):
    df = create_small_df(spark, rows, "vec_id long, label int, embedding array<double>")
    return df.withColumns(
        {
            name: F.lit("mine")
            for name in ("is_anchor", "vector", "block", "rank", "row", "a.b")
        }
    )


def reference_triplets(rows, config):
    valid_rows = [
        row
        for row in rows
        if None not in row and all(x is not None and math.isfinite(x) for x in row[2])
    ]
    by_id = {
        vec_id: (label, [math.floor(config.scale * x) for x in vector])
        for vec_id, label, vector in sorted(valid_rows)
    }
    for anchor in (vec_id for vec_id in by_id if vec_id % 5 == 0):
        label, vector = by_id[anchor]
        scores = {
            vec_id: sum(x * y for x, y in zip(vector, other))
            for vec_id, (_, other) in by_id.items()
            if vec_id != anchor
        }
        ranked = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))
        for positive in [vec_id for vec_id in ranked if by_id[vec_id][0] == label][
            : config.positives
        ]:
            low, high = (
                percent * scores[positive]
                for percent in (config.min_percent, config.max_percent)
            )
            negatives = [
                vec_id
                for vec_id in ranked
                if by_id[vec_id][0] != label and low <= 100 * scores[vec_id] <= high
            ]
            for rank, negative in enumerate(negatives[: config.negatives], start=1):
                yield anchor, positive, rank, negative, scores[positive], scores[
                    negative
                ]


EDGE_CASE_ROWS = [
    *((1000 + i, i % 3, [0.5, -0.5, 0.25]) for i in range(120)),
    *[
        (2000, None, [1.0]),
        (2005, 1, None),
        (2010, 1, [None, 1.0]),
        (2015, 1, [math.nan]),
        (2020, 1, [-math.inf]),
    ],
    *[
        (None, 1, [1.0]),
        (2025, 1, []),
        (2030, 2, [0.0, 0.0, 0.0]),
        (2035, 9, [1.0]),
        (2040, 0, [0.1, 0.2, 0.3, 0.4]),
    ],
    *[
        (2045, 1, [0.3, 0.1]),
        (2045, 1, [0.3, 0.1]),
        (2045, 2, [0.2]),
        (2050, 7, [1.0]),
        (2051, 7, [-1.0]),
    ],
]
LARGE_MAGNITUDE_ROWS = [
    (vec_id, label, [1e6 * x for x in vector])
    for vec_id, label, vector in generate_random_rows(60, 4)
]


@pytest.mark.parametrize(
    "rows, mining, tiling",
    [
        (generate_random_rows(200, 3) + EDGE_CASE_ROWS, MiningConfig(), SMALL_TILES),
        (generate_random_rows(600, 64), MiningConfig(), TilingConfig()),
        (
            generate_random_rows(150, 2),
            MiningConfig(
                positives=2, negatives=7, min_percent=33, max_percent=95, scale=4
            ),
            SMALL_TILES,
        ),
        (LARGE_MAGNITUDE_ROWS, MiningConfig(min_percent=0), SMALL_TILES),
    ],
    ids=["odd rows", "many dimensions", "many ties", "scores beyond doubles"],
)
def test_triplets_match_brute_force_scoring(spark, rows, mining, tiling):
    triplets = mine_hard_negatives(
        table(spark, rows), F.expr(IS_ANCHOR), mining, tiling
    ).collect()
    assert triplets and sorted(map(tuple, triplets)) == sorted(
        reference_triplets(rows, mining)
    )


@pytest.mark.parametrize(
    "rows",
    [[], [(1, 1, [1.0])], [(5, 1, [1.0]), (6, 1, [1.0])]],
    ids=["empty", "1", "2"],
)
def test_returns_no_triplets_without_rows_anchors_or_negatives(spark, rows):
    assert mine_hard_negatives(table(spark, rows), F.expr(IS_ANCHOR)).collect() == []


def test_rejects_embeddings_whose_scores_would_overflow(spark):
    with pytest.raises(ValueError, match="too large"):
        mine_hard_negatives(table(spark, [(5, 1, [1e308])]), F.expr(IS_ANCHOR))


@pytest.mark.parametrize("dimensions, bits", [(1, 3), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    hilbert_keys = [bytes(key) for key in hilbert_index(cells, bits)]
    path = cells[sorted(range(len(cells)), key=hilbert_keys.__getitem__)]
    assert len(set(hilbert_keys)) == len(cells) and set(
        np.abs(np.diff(path, axis=0)).sum(axis=1)
    ) == {1}


def test_score_bounds_equal_min_and_max_over_bounding_box_corners():
    anchors = np.array([[3, -2, 0], [-1, -1, 5]])
    low = np.array([[-4, 1, 2]])
    high = np.array([[1, 6, 2]])
    scores = np.array(list(product(*zip(low[0], high[0])))) @ anchors.T
    assert np.array_equal(
        score_bounds(anchors, low, high), [[scores.min(axis=0)], [scores.max(axis=0)]]
    )


def test_zone_maps_prune_most_reads_for_low_dimensional_vectors(spark):
    tiling = TilingConfig(block_rows=16, batch_anchors=8)
    vectors_df, space = quantize_embeddings(
        table(spark, generate_random_rows(4000, 3)), F.expr(IS_ANCHOR), 256
    )
    window = F.expr(
        "array(named_struct('name', 0L, 'floor', 60000L, 'ceiling', 66000L))"
    )
    anchors_df = (
        vectors_df.filter("is_anchor")
        .withColumnRenamed("vec_id", "anchor_id")
        .withColumn("windows", window)
    )
    blocks_df = write_blocks(vectors_df, ["curve"], space, tiling.block_rows)
    reads = (
        WindowSearch(space, tiling, False, 5)
        .reads(assign_batches(anchors_df, ["curve"], tiling), blocks_df)
        .collect()
    )
    assert (
        len(reads) < 0.2 * 100 * blocks_df.count()
        and sum(row.anchors for row in reads) < 0.15 * 800 * blocks_df.count()
    )


def test_probe_prunes_most_reads_of_unbounded_window_without_losing_top_k_rows(spark):
    tiling = TilingConfig(block_rows=16, batch_anchors=8, probe_blocks=6)
    single_label_rows = [
        (vec_id, 0, vector) for vec_id, _, vector in generate_random_rows(4000, 3)
    ]
    vectors_df, space = quantize_embeddings(
        table(spark, single_label_rows), F.expr(IS_ANCHOR), 256
    )
    window = F.expr(
        "array(named_struct('name', 0L, 'floor', -99999L, 'ceiling', 99999L))"
    )
    anchors_df = (
        vectors_df.filter("is_anchor")
        .withColumnRenamed("vec_id", "anchor_id")
        .withColumn("windows", window)
    )
    anchors_df = assign_batches(anchors_df, ["curve"], tiling)
    blocks_df = write_blocks(vectors_df, ["curve"], space, tiling.block_rows)
    search = WindowSearch(space, tiling, True, 5)
    narrowed_df = search.narrowed(anchors_df, blocks_df)
    assert search.reads(anchors_df, blocks_df).count() == 100 * blocks_df.count()
    assert search.reads(narrowed_df, blocks_df).count() < 0.2 * 100 * blocks_df.count()

    vectors = np.floor(256 * np.array([vector for *_, vector in single_label_rows]))
    lower_bounds = dict(
        narrowed_df.selectExpr("anchor_id + 20", "windows[0].floor").collect()
    )
    assert len(lower_bounds) == 800
    assert all(
        bound <= np.sort(np.delete(vectors @ vectors[index], index))[-5]
        for index, bound in lower_bounds.items()
    )


def test_skips_files_of_pruned_blocks(spark, tmp_path):
    session = create_session(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    tiling = TilingConfig(block_rows=4)
    vectors_df, space = quantize_embeddings(
        table(session, generate_random_rows(4000, 2)), F.expr("vec_id = 0"), 256
    )
    window = F.expr(
        "array(named_struct('name', 0L, 'floor', 64000L, 'ceiling', 67000L))"
    )
    anchors_df = (
        vectors_df.filter("is_anchor")
        .withColumnRenamed("vec_id", "anchor_id")
        .withColumn("windows", window)
    )
    blocks_df = write_blocks(vectors_df, ["curve"], space, tiling.block_rows)
    result_df = WindowSearch(space, tiling, False, 5).run(
        assign_batches(anchors_df, ["curve"], tiling), blocks_df
    )
    with recorded(session, tmp_path) as metrics:
        assert len(result_df.collect()) == 5
    assert metrics.rows_read < 0.6 * blocks_df.count()

"""Tests for the batch Jaro-Winkler scorer against known values and a reference implementation."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from firmlink.functions import similarity
from firmlink.functions.similarity import jaro_winkler, score_batch
from firmlink.scratch import create_small_df
from tests.helpers import get_physical_plan

KNOWN_SCORES = [
    ("martha", "marhta", 0.9611111111111111),
    ("dixon", "dicksonx", 0.8133333333333332),
    ("dwayne", "duane", 0.84),
    ("abcdefgh", "abcdefgx", 0.95),
    ("abcxyzuv", "abcmnopq", 0.5833333333333334),
    ("abcdef", "bcadef", 0.9444444444444445),
    ("ab", "ba", 0.0),
    ("a", "a", 1.0),
    ("a", "", 0.0),
    ("", "", 0.0),
    (None, "a", None),
]


def reference_jaro_winkler(left, right):
    match_distance = max(max(len(left), len(right)) // 2 - 1, 0)
    matches = []
    for i, char in enumerate(left):
        window = range(
            max(i - match_distance, 0), min(i + match_distance + 1, len(right))
        )
        matches += [j for j in window if right[j] == char and j not in matches][:1]
    if not matches:
        return 0.0
    transpositions = (
        sum(right[i] != right[j] for i, j in zip(matches, sorted(matches))) // 2
    )
    jaro = (
        len(matches) / len(left)
        + len(matches) / len(right)
        + (len(matches) - transpositions) / len(matches)
    ) / 3
    prefix_length = max(
        length for length in range(5) if left[:length] == right[:length]
    )
    return jaro + prefix_length * 0.1 * (1 - jaro) if jaro > 0.7 else jaro


def variable_length_texts():
    lengths = st.sampled_from([0, 1, 2, 3, 7, 20, 31, 32, 33, 63, 64, 65, 130])
    return lengths.flatmap(
        lambda length: st.text("abc 1", min_size=length, max_size=length)
    )


def test_known_scores_in_spark(spark):
    pairs_df = create_small_df(
        spark, [case[:2] for case in KNOWN_SCORES], "a string, b string"
    )
    scores = pairs_df.select(jaro_winkler(F.col("a"), F.col("b"))).collect()
    assert [score for (score,) in scores] == pytest.approx(
        [case[2] for case in KNOWN_SCORES], abs=1e-12
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(variable_length_texts(), variable_length_texts()), max_size=12)
)
def test_batch_scores_match_reference_exactly_and_are_symmetric(pairs):
    left, right = (
        pa.array([pair[side] for pair in pairs], pa.string()) for side in (0, 1)
    )
    expected = [reference_jaro_winkler(*pair) for pair in pairs]
    assert score_batch(left, right).to_pylist() == expected
    assert score_batch(right, left).to_pylist() == expected


@pytest.mark.filterwarnings("error::RuntimeWarning")
@settings(deadline=None, database=None)
@given(
    *[st.lists(st.none() | variable_length_texts(), max_size=size) for size in (4, 19)],
    st.integers(1, 3),
)
def test_indexed_pair_scores_match_reference_exactly(left_texts, right_texts, step):
    left_idx, right_idx = np.indices((len(left_texts), len(right_texts))).reshape(
        2, -1
    )[:, ::step]
    pairs = [(left_texts[i], right_texts[j]) for i, j in zip(left_idx, right_idx)]
    scores = similarity.score_indexed_pairs(
        pa.array(left_texts, pa.string()),
        left_idx,
        pa.array(right_texts, pa.string()),
        right_idx,
    )
    assert scores.to_pylist() == [
        None if None in pair else reference_jaro_winkler(*pair) for pair in pairs
    ]


def test_duplicate_text_pairs_are_scored_once(monkeypatch):
    def spy(left, right):
        batch_sizes.append(len(left))
        return original_fn(left, right)

    batch_sizes = []
    original_fn = similarity._score_pairs
    monkeypatch.setattr(similarity, "_score_pairs", spy)
    left, right, expected = zip(*KNOWN_SCORES * 50)
    assert score_batch(pa.array(left), pa.array(right)).to_pylist() == pytest.approx(
        expected, abs=1e-12
    )
    assert batch_sizes == [len(KNOWN_SCORES)]


def test_each_distinct_text_is_preprocessed_once(monkeypatch):
    def spy(side):
        table, columns = original_fn(side)
        table_sizes.append(len(table))
        return table, columns

    table_sizes = []
    original_fn = similarity._place_sets
    monkeypatch.setattr(similarity, "_place_sets", spy)
    names = [
        f"{'é' * (i % 3)}{i * 37} willow works {'ab' * i}"[: 3 * i] for i in range(30)
    ]
    left, right = zip(*((a, b) for a in names for b in names))
    expected = [
        reference_jaro_winkler(a.encode(), b.encode()) for a, b in zip(left, right)
    ]
    assert score_batch(pa.array(left), pa.array(right)).to_pylist() == expected
    assert table_sizes == [len(names)]


def test_long_texts_are_not_truncated():
    prefix = "willow works " * 100
    (score,) = score_batch(
        pa.array([prefix + "x" * 400]), pa.array([prefix + "y" * 400])
    ).to_pylist()
    assert (
        score == reference_jaro_winkler(prefix + "x" * 400, prefix + "y" * 400) < 0.95
    )


def test_filtering_on_score_evaluates_udf_once(spark):
    scored_df = spark.range(3).select(
        jaro_winkler(F.col("id").cast("string"), F.lit("1")).alias("score")
    )
    assert (
        get_physical_plan(scored_df.filter("score > 0.5")).count("ArrowEvalPython") == 1
    )

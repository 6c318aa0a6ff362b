import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from firmlink.llm import queries
from firmlink.llm.ordinal import SparseRows, fit_ordinal
from firmlink.llm.toxicity import drop_toxic, train_toxicity, with_severity
from firmlink.scratch import create_small_df
from tests.helpers import get_physical_plan, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_table_rows,
)

# Synthetic insult stems for each toxicity grade. Each occurrence gets a random suffix.
STEMS_BY_GRADE = {
    0: [],
    1: ["zork", "quux"],
    2: ["zork", "quux", "wump"],
    3: ["zork", "quux", "wump", "vexx"],
}


def text_of(doc_id):
    rng = random.Random(doc_id)
    insults = [
        stem + generate_text(rng.random(), 1) for stem in STEMS_BY_GRADE[doc_id % 4]
    ]
    return " ".join(
        [
            generate_text(doc_id, rng.randint(20, 200)),
            *insults,
            generate_text(-doc_id, 10),
        ]
    )


def make_grades_df(spark, rows):
    return create_small_df(spark, rows, "doc_id long, grade int")


@pytest.fixture(scope="module")
def documents(spark):
    return make_documents_df(
        spark,
        [(doc_id, text_of(doc_id)) for doc_id in [*range(400), 1]]
        + [(400, None), (None, "x")],
    )


@pytest.fixture(scope="module")
def model(spark, documents):
    grades = [(doc_id, doc_id % 4) for doc_id in [*range(300), 1]] + [
        (400, 1),
        (None, 1),
        (2, None),
        (999, 3),
    ]
    return train_toxicity(documents, make_grades_df(spark, grades), sample_rows=250)


def test_predicts_grades_for_held_out_documents(documents, model):
    assert (np.diff(model.regression.thresholds) > 0).all()
    held_out_rows = with_severity(
        documents.filter("doc_id BETWEEN 300 AND 399"), model
    ).collect()
    assert all(
        row.grade == row.doc_id % 4 and row.toxic == (row.grade > 0)
        for row in held_out_rows
    )
    assert max(abs(row.severity - row.grade) for row in held_out_rows) < 0.3


def test_keeps_edge_case_rows_and_detects_insult_at_end_of_long_text(spark, model):
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "fine"),
        (9, generate_text(1, 100_000)),
        (9, generate_text(1, 100_000)),
    ]
    filtered_df = drop_toxic(
        make_documents_df(
            spark, [*clean_rows, (10, f"{generate_text(1, 100_000)} “ZORKS!” quuxy")]
        ),
        model,
    )
    assert collect_sorted_rows(filtered_df) == collect_sorted_rows(
        make_documents_df(spark, clean_rows)
    )
    assert "Exchange" not in get_physical_plan(filtered_df)
    assert drop_toxic(make_documents_df(spark, []), model).collect() == []


def test_severity_scores_match_reference_implementation(spark, model):
    def reference_severity(text):
        words = re.findall(r"[^\W_]+", (text or "").lower())
        term_counts = Counter(
            words
            + [
                f"{word[:size]}*"
                for word in words
                for size in (4, 5, 6)
                if len(word) >= size
            ]
        )
        score = sum(
            count_weight * (1 + math.log(term_counts[term]))
            + frequency_weight * math.sqrt(100 * term_counts[term] / len(words))
            for term, (count_weight, frequency_weight) in zip(
                model.terms, model.regression.weights.reshape(-1, 2)
            )
            if term_counts[term]
        )
        return sum(
            1 / (1 + math.exp(threshold - score))
            for threshold in model.regression.thresholds
        )

    texts = [*map(text_of, range(500, 540)), "Zork! zork, ZORKY", *EDGE_CASE_TEXTS]
    predictions = (
        with_severity(make_documents_df(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.severity for row in predictions] == pytest.approx(
        list(map(reference_severity, texts))
    )


def test_vocabulary_includes_all_predictive_terms(spark):
    insults = set(generate_text(1, 2000, "pqrstuvw").split())
    rows = [
        (doc_id, " ".join(insults) if doc_id % 2 else generate_text(doc_id, 50))
        for doc_id in range(20)
    ]
    grades_df = make_grades_df(spark, [(doc_id, doc_id % 2) for doc_id in range(20)])
    assert (
        set(train_toxicity(make_documents_df(spark, rows), grades_df).terms) > insults
    )


@pytest.mark.parametrize("grades", [[], [(0, 0), (4, 0)]])
def test_model_trained_without_toxic_examples_predicts_non_toxic(
    spark, documents, grades
):
    predictions_df = with_severity(
        documents, train_toxicity(documents, make_grades_df(spark, grades))
    )
    assert set(collect_sorted_rows(predictions_df, "severity", "toxic")) == {
        (0.0, False)
    }


def test_query_predicts_three_grades_with_high_recall_and_few_false_positives(
    spark, larger_sample_dir
):
    predictions_by_id = {
        row.doc_id: row
        for row in queries.toxicity_grades(spark, larger_sample_dir).collect()
    }
    assert {row.grade for row in predictions_by_id.values()} == {0, 1, 2}
    labels = read_table_rows(larger_sample_dir, "labels", "doc_id", "toxic")
    assert (
        np.mean(
            [predictions_by_id[doc_id].toxic for doc_id, toxic in labels if not toxic]
        )
        < 0.01
    )
    assert (
        np.mean([predictions_by_id[doc_id].toxic for doc_id, toxic in labels if toxic])
        > 0.8
    )


def test_fit_ordinal_recovers_shared_weights_and_thresholds():
    rng = np.random.default_rng(0)
    matrix = rng.random((20_000, 30)) < 0.1
    weights = np.append([3.0, 2.0, 1.0], np.zeros(27))
    thresholds = np.array([1.0, 2.5, 4.0])
    grades = np.searchsorted(
        thresholds, matrix @ weights + rng.logistic(size=len(matrix))
    )
    features = SparseRows(*np.nonzero(matrix), np.ones(matrix.sum()), matrix.shape)
    fitted = fit_ordinal(features, grades, np.ones(len(grades)), penalty=1)
    assert np.allclose(fitted.weights, weights, atol=0.15)
    assert np.allclose(fitted.thresholds, thresholds, atol=0.15)
    assert np.allclose(fitted.probabilities(features).sum(axis=1), 1)

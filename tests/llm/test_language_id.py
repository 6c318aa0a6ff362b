import re
import zlib
from dataclasses import replace
from itertools import cycle

import numpy as np
import pytest
from pyspark.sql import functions as F

from firmlink.llm import queries
from firmlink.llm.language_id import TrainingConfig, train_language_model, with_language
from firmlink.scratch import create_small_df
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import make_documents_df, generate_text, read_table_rows

# Synthetic languages defined by their alphabets. The last two are indistinguishable.
ALPHABETS = {
    "aa": "abcdefgh",
    "bb": "cdefghij",
    "cc": "αβγδεζηθ",
    "dd": "pqrstuvw",
    "ee": "pqrstuvw",
}


def make_labelled_df(spark, languages, doc_ids):
    rows = [
        (doc_id, generate_text(doc_id, 40, ALPHABETS[lang]), lang)
        for doc_id, lang in zip(doc_ids, cycle(languages))
    ]
    edge_case_rows = [
        *rows[:2],
        (-1, None, "aa"),
        (-2, "123", "zz"),
        (None, "abc", "zz"),
        (-3, "abc", None),
    ]
    return create_small_df(
        spark, rows + edge_case_rows, "doc_id long, text string, lang string"
    )


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        make_labelled_df(spark, ["aa", "bb"] * 20 + ["cc"], range(820)),
        TrainingConfig(sample_rows=200),
    )


def test_learns_rare_language_and_predicts_from_full_text(spark, model):
    texts = [
        generate_text(1000, 30, ALPHABETS[language]) for language in ("aa", "bb", "cc")
    ]
    texts.append(
        f"{generate_text(1, 3000, ALPHABETS['aa'])} {generate_text(2, 90_000, ALPHABETS['bb'])}"
    )
    predictions_df = with_language(make_documents_df(spark, enumerate(texts)), model)
    expected = [(0, "aa", True), (1, "bb", True), (2, "cc", True), (3, "bb", True)]
    assert (
        collect_sorted_rows(predictions_df, "doc_id", "lang_pred", "accepted")
        == expected
    )


def reference_ngram_buckets(text):
    padded_words = [
        f"<{word}>".encode() for word in re.findall(r"[^\W_]+", text.lower())
    ]
    ngrams = (
        word[start : start + size]
        for word in padded_words
        for size in (2, 3, 4)
        for start in range(len(word) - size + 1)
    )
    return [
        int.from_bytes(ngram, "little") * 0x9E3779B97F4A7C15 % 2**64 >> 47
        for ngram in ngrams
    ]


def test_scores_match_reference_implementation(spark, model):
    texts = [
        f"{generate_text(seed, 1 + seed, 'abcdefghij')}, A1!" for seed in range(30)
    ] + [generate_text(1, 3, ALPHABETS["cc"])]
    for row in with_language(
        make_documents_df(spark, enumerate(texts)), model
    ).collect():
        exp_logits = np.exp(
            model.embeddings[:, reference_ngram_buckets(row.text)].mean(axis=1)
            @ model.output
            / model.temperature
        )
        assert row.lang_pred == model.languages[exp_logits.argmax()]
        assert row.score == pytest.approx(exp_logits.max() / exp_logits.sum(), abs=1e-4)


def test_training_uses_all_subwords_of_long_text(spark):
    rows = [(1, f"{'abc ' * 100_000} xyzzy", "aa"), (2, "def", "bb")]
    trained_model = train_language_model(
        create_small_df(spark, rows, "doc_id long, text string, lang string")
    )
    assert (
        trained_model.embeddings[:, reference_ngram_buckets("xyzzy")].any(axis=0).all()
    )


def test_breaks_language_ties_alphabetically(spark, model):
    prediction = with_language(
        make_documents_df(spark, [(1, "αβγ")]), replace(model, output=0 * model.output)
    ).first()
    assert (prediction.lang_pred, prediction.score) == ("aa", 1 / 3)


def test_marks_texts_without_letters_undetermined_and_rejects_unknown_scripts(
    spark, model
):
    texts = (None, None, "", " \n", "12 ?! \U0001f600")
    no_letters_df = with_language(
        make_documents_df(spark, [(None, text) for text in texts]), model
    )
    assert (
        collect_sorted_rows(no_letters_df, "lang_pred", "score", "accepted")
        == [("und", 0.0, False)] * 5
    )
    unknown_script_row = with_language(
        make_documents_df(spark, [(1, generate_text(1, 30, "漢字仮名"))]), model
    ).first()
    assert (
        unknown_script_row.lang_pred in model.languages
        and not unknown_script_row.accepted
    )
    assert with_language(make_documents_df(spark, []), model).collect() == []


def test_calibration_rejects_ambiguous_predictions(spark):
    languages = ["aa", "cc", "dd", "ee"]
    model = train_language_model(make_labelled_df(spark, languages, range(1200)))
    held_out_rows = with_language(
        make_labelled_df(spark, languages, range(2000, 2400)).filter("doc_id > 0"),
        model,
    ).collect()
    assert (
        np.mean([row.lang_pred == row.lang for row in held_out_rows if row.accepted])
        > 0.95
    )
    assert (
        np.mean([row.accepted for row in held_out_rows if row.lang in ("aa", "cc")])
        > 0.95
    )


def test_model_trained_without_labels_predicts_undetermined(spark):
    documents_df = make_documents_df(spark, [(1, "abc")]).withColumn(
        "lang", F.lit(None).cast("string")
    )
    assert collect_sorted_rows(
        with_language(documents_df, train_language_model(documents_df)),
        "lang_pred",
        "score",
    ) == [("und", 0.0)]


def test_query_is_accurate_on_held_out_documents(spark, larger_sample_dir):
    labels = dict(read_table_rows(larger_sample_dir, "documents", "doc_id", "lang"))
    rows = queries.document_languages(spark, larger_sample_dir).collect()
    assert len(rows) == len(labels)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        and 0 <= row.score <= 1
        for row in rows
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.97
    )

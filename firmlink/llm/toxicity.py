"""Score document toxicity using ordinal regression on word and stem features."""

from collections.abc import Iterator, Sized
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlink.llm.arrays import build_struct_lists
from firmlink.llm.groups import stratified_sample
from firmlink.llm.ordinal import OrdinalModel, SparseRows, fit_ordinal
from firmlink.llm.texts import (
    batch_by_bytes,
    split_normalized_words,
    valid_utf8_text,
    with_computed_columns,
)

STEM_LENGTHS = (4, 5, 6)
# G-test threshold for feature selection. An unrelated term is selected with a probability of about 1 in 400.
_MIN_G_STATISTIC = 8
_FEATURES_PER_TERM = 2


@dataclass(frozen=True)
class ToxicityModel:
    """The selected `terms` (stems end in an asterisk) and the ordinal regression fitted on their features."""

    terms: list[str]
    regression: OrdinalModel


def train_toxicity(
    documents: DataFrame,
    grades: DataFrame,
    sample_rows: int = 12000,
    penalty: float = 1.0,
) -> ToxicityModel:
    """Train a model on the documents labeled in `grades` (`doc_id`, `grade`: 0 for clean, higher for more toxic).

    Uses at most `sample_rows` labeled documents, sampled evenly across grades and reweighted to the true distribution.
    Spark selects the terms associated with toxic text, and only their counts are collected to the driver. Regularization
    (`penalty`) then selects among them. Weights are non-negative, so harmless text cannot offset an insult.

    If the labels are binary, clean (0) or toxic (1), toxic documents that an initial fit scores above the toxic
    median are relabeled as severe (2), and the model is refitted on the three grades.

    Rows with a null id, grade or text are ignored. With no labeled documents, the model classifies everything as clean.
    """
    sample = stratified_sample(
        documents,
        grades.selectExpr("doc_id", "CAST(grade AS long) AS label"),
        sample_rows,
    )
    terms = _select_toxic_terms(sample)

    def count_batch_terms(texts: pa.Array) -> dict:
        _, rows, columns, term_counts, word_counts = _count_terms(
            texts, pa.array(terms, pa.string())
        )
        offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
        return {
            "found": build_struct_lists(
                offsets,
                term=columns.astype(np.int32),
                uses=term_counts.astype(np.int32),
            ),
            "words": word_counts,
        }

    counts_df = with_computed_columns(
        sample,
        valid_utf8_text(),
        count_batch_terms,
        "found array<struct<term: int, uses: int>>, words long",
    )
    table = counts_df.drop("text").toArrow().sort_by("doc_id")
    doc_terms = table["found"].combine_chunks()
    labels = table["label"].to_numpy()
    coo_arrays = (
        column.to_numpy()
        for column in (doc_terms.value_parent_indices(), *doc_terms.flatten().flatten())
    )
    features = _build_features(terms, *coo_arrays, table["words"].to_numpy())
    _, label_indices, sampled_counts = np.unique(
        labels, return_inverse=True, return_counts=True
    )
    sample_weights = table["label_rows"].to_numpy() / sampled_counts[label_indices]
    sample_weights /= sample_weights.min(initial=np.inf)

    regression = fit_ordinal(features, labels, sample_weights, penalty)
    if regression.grades.tolist() == [0, 1]:
        scores = features.times(regression.weights)
        is_severe = (labels == 1) & (scores > np.median(scores[labels == 1]))
        regression = fit_ordinal(features, labels + is_severe, sample_weights, penalty)
    return ToxicityModel(terms, regression)


def with_severity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `severity` (expected grade), `grade` (median grade) and `toxic_probability` (probability of a grade above 0).

    `toxic` is true when that probability exceeds 0.5. Null and empty texts have no features and get the model's base
    rate. Each row is scored independently, without truncation or a shuffle, so duplicate rows are preserved and empty
    input gives an empty result. Existing columns with these names are replaced.
    """

    def predict(texts: pa.Array) -> dict:
        features = _build_features(
            *_count_terms(texts, pa.array(model.terms, pa.string()))
        )
        grades = model.regression.grades
        probabilities = model.regression.probabilities(features)
        median = grades[np.argmax(np.cumsum(probabilities, axis=1) >= 0.5, axis=1)]
        return {
            "severity": probabilities @ grades,
            "grade": median,
            "toxic_probability": np.minimum(probabilities @ (grades > 0), 1),
            "toxic": median > 0,
        }

    output_schema = (
        "severity double, grade long, toxic_probability double, toxic boolean"
    )
    return with_computed_columns(documents, valid_utf8_text(), predict, output_schema)


def drop_toxic(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Drop the rows that `with_severity` classifies as toxic and return the rest unchanged."""
    scored = with_severity(documents.select(F.struct("*").alias("row"), "text"), model)
    return scored.filter("NOT toxic").select("row.*")


def _select_toxic_terms(sample: DataFrame) -> list[str]:
    """Select the terms more common in toxic than in clean documents, using a G-test on the 2x2 contingency table."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in batch_by_bytes(batch["text"]):
                terms, rows, columns, _, _ = _count_terms(batch["text"][batch_slice])
                is_toxic = batch["label"][batch_slice].to_numpy()[rows] > 0
                toxic, clean = (
                    np.bincount(columns[mask], minlength=len(terms))
                    for mask in (is_toxic, ~is_toxic)
                )
                yield pa.record_batch({"term": terms, "toxic": toxic, "clean": clean})

    total_toxic, total_clean = sample.selectExpr(
        "count_if(label > 0)", "count_if(label <= 0)"
    ).first()
    if not total_toxic or not total_clean:
        return []
    texts = sample.select(valid_utf8_text().alias("text"), "label")
    partial_counts = texts.mapInArrow(
        count_doc_frequencies, "term string, toxic long, clean long"
    )
    counts = partial_counts.groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    toxic, clean = F.col("toxic"), F.col("clean")
    term_rate = (toxic + clean) / (total_toxic + total_clean)
    cells = [
        (toxic, total_toxic * term_rate),
        (total_toxic - toxic, total_toxic * (1 - term_rate)),
    ]
    cells += [
        (clean, total_clean * term_rate),
        (total_clean - clean, total_clean * (1 - term_rate)),
    ]
    g_statistic = 2 * sum(
        F.when(
            observed > 0, observed * F.log(F.try_divide(observed, expected))
        ).otherwise(0)
        for observed, expected in cells
    )
    significant_terms = counts.filter(
        (toxic * total_clean > clean * total_toxic) & (g_statistic >= _MIN_G_STATISTIC)
    )
    return [
        term
        for _, term in sorted(significant_terms.select(-g_statistic, "term").collect())
    ]


def _build_features(
    terms: Sized,
    rows: np.ndarray,
    columns: np.ndarray,
    term_counts: np.ndarray,
    word_counts: np.ndarray,
) -> SparseRows:
    """Build two features per term: its log-scaled count and the square root of its frequency per 100 words."""
    values = np.column_stack(
        [1 + np.log(term_counts), np.sqrt(100.0 * term_counts / word_counts[rows])]
    )
    feature_indices = _FEATURES_PER_TERM * columns[:, None] + np.arange(
        _FEATURES_PER_TERM, dtype=columns.dtype
    )
    shape = len(word_counts), _FEATURES_PER_TERM * len(terms)
    return SparseRows(
        rows.repeat(_FEATURES_PER_TERM), feature_indices.ravel(), values.ravel(), shape
    )


def _count_terms(texts: pa.Array, terms: pa.Array | None = None) -> tuple:
    """Count the given terms in each text, or all terms that occur if none are given.

    Returns the terms, the document-term matrix in COO format (text indices, term indices, counts), and the word
    count of each text.
    """
    words = split_normalized_words(texts)
    vocabulary, word_ids = words.distinct()
    stems = [_stems(vocabulary, length) for length in STEM_LENGTHS]
    word_forms = pa.concat_arrays([vocabulary, *stems])
    terms = word_forms.drop_null().unique() if terms is None else terms
    term_ids_by_word = (
        pc.index_in(word_forms, terms)
        .fill_null(-1)
        .to_numpy()
        .reshape(len(stems) + 1, -1)
    )
    matched_positions = np.flatnonzero((term_ids_by_word >= 0).any(axis=0)[word_ids])
    columns = term_ids_by_word[:, word_ids[matched_positions]]
    rows = np.searchsorted(words.offsets, matched_positions, "right") - 1
    packed_pairs, term_counts = np.unique(
        (rows << 32 | columns)[columns >= 0], return_counts=True
    )
    return terms, *np.divmod(packed_pairs, 1 << 32), term_counts, words.counts


def _stems(vocabulary: pa.Array, length: int) -> pa.Array:
    """Return the first `length` characters of each word followed by an asterisk, or null if the word is shorter."""
    stems = pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(vocabulary, 0, length), "", "*"
    )
    return pc.if_else(pc.less(pc.utf8_length(vocabulary), length), None, stems)

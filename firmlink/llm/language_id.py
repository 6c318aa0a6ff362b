"""Identify languages from averaged embeddings of hashed subwords and a linear softmax (Joulin et al. 2017)."""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlink.llm.arrays import (
    ODD_MULTIPLIER,
    byte_ngrams,
    sizes_to_offsets,
    pack_binary,
    expand_ranges,
    unpack_binary,
)
from firmlink.llm.groups import stratified_sample
from firmlink.llm.texts import (
    split_normalized_words,
    valid_utf8_text,
    with_computed_columns,
)

UNDETERMINED = "und"
SUBWORD_BYTES = (2, 3, 4)
_BUCKET_BITS = 17
_BATCH_ROWS = 16
_MIN_STEPS = 1500
_FULL_TEXT_EPOCH_INTERVAL = 4
_TEMPERATURES = np.geomspace(0.5, 8, 33)


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings for the language identification model.

    Training samples at most `sample_rows` labelled documents, stratified by language. About a fifth are held out to
    calibrate the model so that accepted predictions reach the target `precision`. The rest are used in full, as subword
    counts per hash bucket, so the size of each example is bounded regardless of text length.
    """

    sample_rows: int = 4000
    dimensions: int = 16
    epochs: int = 8
    learning_rate: float = 1.0
    precision: float = 0.99


@dataclass(frozen=True)
class LanguageModel:
    """Subword embeddings (one row per dimension), softmax weights and score calibration parameters."""

    languages: list[str]
    embeddings: np.ndarray
    output: np.ndarray
    temperature: float = 1.0
    min_score: float = 0.5

    def logits(self, texts: pa.Array) -> np.ndarray:
        """Return logits per text and language, computed from the mean embedding of all the text's subwords."""
        subwords = _Subwords(texts)
        sums = np.column_stack(
            [
                subwords.sum_by_text(row.take(subwords.buckets))
                for row in self.embeddings
            ]
        )
        return sums / np.maximum(subwords.counts, 1)[:, None] @ self.output


def train_language_model(
    documents: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a model to predict `lang` from `text`. `doc_id` is used only for sampling.

    Rows with a null in any of these columns, or with no letters, are ignored. Empty input gives a model with no
    languages.
    """
    sample = stratified_sample(
        documents, documents.selectExpr("doc_id", "lang AS label"), config.sample_rows
    )
    sample = sample.filter(F.col("text").rlike(r"\p{L}"))

    def count_subwords(texts: pa.Array) -> dict:
        return {"bag": pack_binary(*_Subwords(texts).bags())}

    is_held_out = F.pmod(F.xxhash64(F.lit("calibration"), "doc_id"), F.lit(5)) == 0
    # Never hold out all rows of a language.
    train_languages = [
        row.label
        for row in sample.filter(~is_held_out).select("label").distinct().collect()
    ]
    is_held_out &= F.col("label").isin(train_languages)
    table = (
        with_computed_columns(
            sample.filter(~is_held_out), valid_utf8_text(), count_subwords, "bag binary"
        )
        .drop("text")
        .toArrow()
    )
    order = pc.sort_indices(table["doc_id"]).to_numpy()
    languages, labels = np.unique(table["label"].to_numpy()[order], return_inverse=True)
    bags = [
        np.frombuffer(table["bag"][row].as_buffer(), np.uint32).reshape(-1, 2)
        for row in order
    ]
    model = LanguageModel(
        languages.tolist(), *_fit_sgd(bags, labels, len(languages), config)
    )
    return _calibrate(model, sample.filter(is_held_out), config.precision)


def with_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language `lang_pred`, its calibrated probability `score`, and an `accepted` flag.

    A prediction is rejected if its score is below the model's `min_score`. Null texts and texts with no letters get
    `und` with score 0, as do all texts if the model has no languages. Ties are broken by language name. Rows are
    scored independently on their full text, without a shuffle, so duplicates are preserved and empty input gives empty
    output. Existing columns with these names are replaced.
    """

    def predict(texts: pa.Array) -> dict:
        probs = np.zeros((len(texts), len(model.languages) + 1))
        has_letter = (
            pc.match_substring_regex(texts, r"\pL")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        if model.languages:
            probs[has_letter, 1:] = _softmax(
                model.logits(texts)[has_letter] / model.temperature
            )
        scores = probs.max(axis=1)
        predictions = pa.array([UNDETERMINED, *model.languages]).take(
            probs.argmax(axis=1)
        )
        return {
            "lang_pred": predictions,
            "score": scores,
            "accepted": scores >= model.min_score,
        }

    return with_computed_columns(
        documents,
        valid_utf8_text(),
        predict,
        "lang_pred string, score double, accepted boolean",
    )


class _Subwords:
    """Hashed byte n-grams of the words in a batch of texts, with boundary markers. Distinct words are hashed once."""

    def __init__(self, texts: pa.Array):
        self._words = split_normalized_words(texts)
        vocabulary, self._codes = self._words.distinct()
        data, offsets = unpack_binary(
            pc.binary_join_element_wise("<", vocabulary, ">", "")
        )
        remaining_bytes = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(
            len(data)
        )
        ngrams = np.column_stack([byte_ngrams(data, size) for size in SUBWORD_BYTES])[
            remaining_bytes[:, None] >= SUBWORD_BYTES
        ]
        self.buckets = (ngrams * ODD_MULTIPLIER >> np.uint64(64 - _BUCKET_BITS)).view(
            np.int64
        )
        self._sizes = np.maximum(np.diff(offsets)[:, None] + 1 - SUBWORD_BYTES, 0).sum(
            axis=1
        )
        self._firsts = sizes_to_offsets(self._sizes)[:-1]
        self.counts = np.diff(
            sizes_to_offsets(self._sizes[self._codes])[self._words.offsets]
        )

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        """Sum `values`, one per entry of `buckets`, over all subword occurrences in each text."""
        sums = np.zeros(len(self.counts))
        has_words = self.counts > 0
        word_sums = np.add.reduceat(values, self._firsts).take(self._codes)
        sums[has_words] = np.add.reduceat(
            word_sums, self._words.offsets[:-1][has_words], dtype=np.float64
        )
        return sums

    def bags(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated (bucket, subword count) pairs of all texts, and each text's offset into them."""
        text_ids = np.repeat(np.arange(len(self.counts)), self._words.counts)
        text_word_keys, word_counts = np.unique(
            text_ids << 32 | self._codes, return_counts=True
        )
        text_ids, word_ids = np.divmod(text_word_keys, 1 << 32)
        word_indices, subword_indices = expand_ranges(
            self._firsts[word_ids], self._sizes[word_ids]
        )
        text_bucket_keys, inverse = np.unique(
            text_ids[word_indices] << 32 | self.buckets[subword_indices],
            return_inverse=True,
        )
        bags = np.column_stack(
            [
                text_bucket_keys & 0xFFFFFFFF,
                np.bincount(inverse, word_counts[word_indices]),
            ]
        ).astype(np.uint32)
        return bags, np.searchsorted(
            text_bucket_keys >> 32, np.arange(len(self.counts) + 1)
        )


def _fit_sgd(
    bags: list[np.ndarray],
    labels: np.ndarray,
    num_languages: int,
    config: TrainingConfig,
) -> tuple:
    """Minimize cross-entropy with mini-batch SGD, decaying the learning rate linearly to zero.

    Every fourth epoch, including the last, trains on full texts. The others resample a few subwords from each text, so
    that the model also learns to classify short texts.
    """
    rng = np.random.default_rng(0)
    embeddings = np.zeros((config.dimensions, 1 << _BUCKET_BITS), np.float32)
    output = rng.normal(0, 1, (config.dimensions, num_languages))
    num_batches = -(-len(labels) // _BATCH_ROWS)
    epochs = max(config.epochs, -(-_MIN_STEPS // num_batches)) if num_batches else 0
    lr_schedule = iter(
        np.linspace(config.learning_rate, 0, epochs * num_batches, endpoint=False)
    )
    for epochs_left in reversed(range(epochs)):
        for batch_indices in np.array_split(rng.permutation(len(labels)), num_batches):
            batch_bags = [bags[i] for i in batch_indices]
            if epochs_left % _FULL_TEXT_EPOCH_INTERVAL:
                batch_bags = [
                    _sample_excerpt(bag, 16 << rng.integers(4), rng)
                    for bag in batch_bags
                ]
            _sgd_step(
                embeddings,
                output,
                batch_bags,
                np.eye(num_languages)[labels[batch_indices]],
                next(lr_schedule),
            )
    return embeddings, output


def _sample_excerpt(bag: np.ndarray, size: int, rng: np.random.Generator) -> np.ndarray:
    cumulative_counts = np.cumsum(bag[:, 1], dtype=np.int64)
    sampled = bag[
        np.searchsorted(
            cumulative_counts, rng.integers(cumulative_counts[-1], size=size), "right"
        )
    ]
    sampled[:, 1] = 1
    return sampled


def _sgd_step(
    embeddings: np.ndarray,
    output: np.ndarray,
    bags: list[np.ndarray],
    targets: np.ndarray,
    lr: float,
) -> None:
    sizes, (buckets, counts) = [len(bag) for bag in bags], np.concatenate(
        bags
    ).T.astype(np.int64, order="C")
    starts = sizes_to_offsets(sizes)[:-1]
    frequencies = (counts / np.add.reduceat(counts, starts).repeat(sizes)).astype(
        np.float32
    )
    hidden = np.add.reduceat(
        embeddings.take(buckets, axis=1) * frequencies, starts, axis=1
    )
    errors = _softmax(hidden.T @ output) - targets
    for embedding_row, update in zip(
        embeddings, (output @ errors.T * -lr).astype(np.float32)
    ):
        np.add.at(embedding_row, buckets, update.repeat(sizes) * frequencies)
    output -= lr / len(bags) * hidden @ errors


def _calibrate(
    model: LanguageModel, held_out: DataFrame, precision: float
) -> LanguageModel:
    """Fit temperature scaling on held-out texts and choose a score threshold that meets the target precision."""

    def compute_logits(texts: pa.Array) -> dict:
        return {"logits": pack_binary(model.logits(texts), np.arange(len(texts) + 1))}

    table = (
        with_computed_columns(
            held_out, valid_utf8_text(), compute_logits, "logits binary"
        )
        .drop("text")
        .toArrow()
        .sort_by("doc_id")
    )
    if not len(table):
        return model
    logits = (
        unpack_binary(table["logits"].combine_chunks())[0]
        .view(np.float64)
        .reshape(len(table), -1)
    )
    labels = np.searchsorted(model.languages, table["label"].to_pylist())

    def negative_log_likelihood(temperature: float) -> float:
        return -np.log(
            _softmax(logits / temperature)[np.arange(len(labels)), labels] + 1e-12
        ).sum()

    temperature = float(min(_TEMPERATURES, key=negative_log_likelihood))
    scores = _softmax(logits / temperature).max(axis=1)
    order = np.argsort(-scores, kind="stable")
    meets_precision = np.cumsum(
        (logits.argmax(axis=1) == labels)[order]
    ) >= precision * np.arange(1, len(order) + 1)
    min_score = (
        model.min_score
        if meets_precision[-1]
        else float(scores[order][meets_precision].min(initial=1))
    )
    return replace(model, temperature=temperature, min_score=min_score)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)

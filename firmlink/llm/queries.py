"""Queries that run each corpus operator over a full table. Each takes a SparkSession and the input data directory."""

import os
import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlink.llm import bpe, nearest_neighbours
from firmlink.llm.bpe_vocabulary import Vocabulary
from firmlink.llm.decontamination import with_leaks
from firmlink.llm.exact_dedup import exact_duplicate_groups
from firmlink.llm.html_extraction import with_main_text
from firmlink.llm.language_id import train_language_model, with_language
from firmlink.llm.near_dedup import near_duplicate_groups
from firmlink.llm.pseudonyms import pseudonymize
from firmlink.llm.substring_dedup import remove_repeated_windows
from firmlink.llm.suffix_dedup import remove_repeated_strings
from firmlink.llm.toxicity import ToxicityModel, train_toxicity, with_severity

PSEUDONYM_SECRET_CONF = "spark.firmlink.pseudonymSecret"
TOKENIZER_FILE = "word_bpe_49k.json"

REPEATED_WINDOWS_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words FROM texts
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
        AS passage
    FROM words
), judged AS (
    SELECT *, place + 12 <= n_words AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS is_repeat FROM windows
), marked AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS is_removed FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (is_removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), '')) AS kept_sha256
FROM texts LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
"""

EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    doc_id = max(doc_id) OVER copies AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fit_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the `toxic` flags in the `labels` table."""
    labels = read_corpus_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "toxic AS grade"
    )
    return train_toxicity(read_corpus_table(spark, data_dir, "documents"), labels)


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the pseudonymization key from the session config. If unset, warn and return an insecure hard-coded key."""
    if secret := spark.conf.get(PSEUDONYM_SECRET_CONF, None):
        return secret
    warnings.warn(
        f"{PSEUDONYM_SECRET_CONF} is not set, so anyone can undo these pseudonyms."
    )
    return "trial key, not secret"


def load_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the end-of-word BPE vocabulary from `tokenizer_dir`, defaulting to the `TOKENIZER_DIR` environment variable."""
    return Vocabulary(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of leaked benchmark items, and best match."""
    documents, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return with_leaks(documents.select("doc_id", "text"), benchmark).selectExpr(
        "doc_id",
        "size(leaks) > 0 AS contaminated",
        "size(leaks) AS n_items",
        "get(filter(leaks, leak -> leak.similarity = array_max(leaks.similarity)), 0).item_id AS item_id",
        "coalesce(array_max(leaks.similarity), 0) AS similarity",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, return the highest `doc_id` with identical text, the duplicate group size, and the text digest."""
    return exact_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and the first document in its near-duplicate group."""
    groups = near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=4, max_distance=4
    )
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 embeddings by inner product for every `vec_id` divisible by 20."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    index = nearest_neighbours.build_index(embeddings)
    queries = embeddings.filter("vec_id % 20 = 0")
    n_cells = nearest_neighbours.estimate_cells_for_recall(
        index, queries, neighbours=20
    )
    return nearest_neighbours.search(index, queries, neighbours=20, cells=n_cells)


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, return the bytes removed as repeated substrings of 400+ bytes and a digest of the remainder.

    A 50-word passage is often below that threshold and is retained. `n_repeated` covers those passages too: it counts
    the bytes in repeated substrings of 200+ bytes.
    """
    documents = read_corpus_table(spark, data_dir, "documents")
    return remove_repeated_strings(
        documents, min_bytes=400, report_bytes=200
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "CAST(size(spans) AS long) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
        "n_repeated",
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII replaced by pseudonyms, and the number of replacements."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return pseudonymize(documents, get_pseudonym_key(spark)).selectExpr(
        "doc_id", "text", "size(pseudonyms) AS n_replaced"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = with_main_text(read_corpus_table(spark, data_dir, "pages"))
    return pages.selectExpr(
        "page_id", "url", "text", "CAST(length(text) AS long) AS n_chars"
    )


def repeated_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, count the words in 13-word windows seen in an earlier document and hash the remaining text."""
    deduplicated = remove_repeated_windows(
        read_corpus_table(spark, data_dir, "documents"), window_words=13
    )
    return deduplicated.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256"
    )


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity flag and expected severity, from clean (0) to severe (2)."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_severity(documents, fit_toxicity_model(spark, data_dir)).drop("text")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents are excluded from training and flagged `held_out`."""
    documents = read_corpus_table(spark, data_dir, "documents")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = train_language_model(documents.filter(~is_held_out))
    return with_language(
        documents.select("doc_id", is_held_out.alias("held_out"), "text"), model
    ).drop("text")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token IDs and decoded text."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return bpe.round_trip(documents, load_vocabulary()).selectExpr(
        "doc_id",
        f"length(token_ids) DIV {bpe.ID_BYTES} AS n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )

"""Find records whose name and address resemble a master company's, using MinHash LSH instead of blocking keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlink.functions.trigrams import (
    minhash_bands,
    trigram_parity,
    trigram_similarity,
)
from firmlink.operators.blocking import join_blocks
from firmlink.operators.ranking import first_per_group
from firmlink.operators.skew import lookup_join
from firmlink.scratch import store

# With these LSH parameters, a pair is found with probability 0.977 at the threshold and 0.998 at similarity 0.85.
MIN_SIMILARITY = 0.8
_LSH_BANDS = 16
_HASHES_PER_BAND = 7

# Texts that meet the threshold differ in at most this fraction of their trigrams, plus a margin for rounding.
_MAX_DIFFERENCE_RATIO = (1 - MIN_SIMILARITY) / (1 + MIN_SIMILARITY) + 1e-9
_SIMILARITY_PREFILTER = f"bit_count(record.bits ^ target.bits) <= {_MAX_DIFFERENCE_RATIO}D * (record.trigrams + target.trigrams)"


def find_similar_companies(records: DataFrame, master_rows: DataFrame) -> DataFrame:
    """Return the most similar master company found for each record, with its exact trigram similarity.

    The search is approximate, so a few matches may be missed.
    """
    record_texts = store(_with_text(records).select("row_id", "text"))
    record_signatures = _compute_signatures(record_texts.select("text").distinct())
    master_signatures = _compute_signatures(
        _with_text(master_rows)
        .groupBy("text")
        .agg(F.min("row_num").alias("company_id"))
    )
    band_matches = join_blocks(
        _explode_bands(record_signatures),
        _explode_bands(master_signatures),
        _SIMILARITY_PREFILTER,
    )
    pair_ids = store(
        band_matches.selectExpr(
            "record.row_id", "target.row_id AS master_id"
        ).distinct()
    )
    master_texts = master_signatures.selectExpr(
        "row_id AS master_id", "text AS master_text", "company_id"
    )
    candidates = pair_ids.join(master_texts, "master_id").join(
        record_signatures.select("row_id", "text"), "row_id"
    )

    similarity = trigram_similarity(F.col("text"), F.col("master_text"))
    similar_pairs = candidates.withColumn("similarity", similarity).filter(
        F.col("similarity") >= MIN_SIMILARITY
    )
    best_matches = first_per_group(
        similar_pairs.drop(*pair_ids.columns, "master_text"),
        ["text"],
        [F.desc("similarity"), "company_id"],
    )
    matched_records = lookup_join(record_texts, best_matches, ["text"], "inner")
    return matched_records.selectExpr(
        "row_id AS record_key", "company_id", "similarity"
    )


def _with_text(df: DataFrame) -> DataFrame:
    non_blank = df.filter("'' NOT IN (name_match, address_norm)")
    return non_blank.withColumn("text", F.concat_ws(" ", "name_match", "address_norm"))


def _compute_signatures(texts: DataFrame) -> DataFrame:
    """Materialize distinct texts with their MinHash bands, trigram parity and a surrogate `row_id` for the search."""
    text = F.col("text")
    signatures = {
        "bands": minhash_bands(text, _LSH_BANDS, _HASHES_PER_BAND),
        "parity": trigram_parity(text),
    }
    return store(
        texts.withColumns(signatures).withColumn(
            "row_id", F.monotonically_increasing_id()
        )
    )


def _explode_bands(signatures: DataFrame) -> DataFrame:
    return signatures.selectExpr(
        "row_id",
        "parity[0] AS trigrams",
        "parity[1] AS bits",
        "explode(bands) AS block",
    )

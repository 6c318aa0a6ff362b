"""Helpers for skewed groups: salting oversized keys and drawing bounded stratified training samples."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlink.operators.skew import lookup_join
from firmlink.scratch import Measured, measure, store


def find_skewed_keys(df: DataFrame, keys: Sequence[str], max_rows: int) -> Measured:
    """Return keys with more than `max_rows` rows, and the number of salt buckets (`parts`) of about that size."""
    key_counts = df.groupBy(*keys).count().filter(F.col("count") > max_rows)
    return measure(
        key_counts.select(*keys, F.ceil(F.col("count") / max_rows).alias("parts")),
        store,
    )


def with_salt(
    df: DataFrame, skewed_keys: Measured, spread_by: Sequence[str]
) -> DataFrame:
    """Add the salt bucket count for each row's key (`parts`) and a salt hashed from `spread_by` (`part`)."""
    if skewed_keys.rows:
        keys = skewed_keys.frame.drop("parts").columns
        df = lookup_join(df, skewed_keys, keys, spread_by=spread_by).fillna(
            {"parts": 1}
        )
    else:
        df = df.withColumn("parts", F.lit(1).cast("long"))
    return df.withColumn("part", F.pmod(F.xxhash64(F.lit("part"), *spread_by), "parts"))


def stratified_sample(
    documents: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample up to `max_rows` documents, balanced across `labels` (`doc_id`, `label`) as far as class sizes allow.

    Returns `doc_id`, `text`, `label` and `label_rows`, the total row count for that label. Sampling is deterministic
    in the ids. Null ids, labels and texts are dropped; duplicate ids keep the maximum (label, text).
    """
    valid_labels = labels.select("doc_id", "label").dropna()
    with_counts = lookup_join(
        valid_labels,
        valid_labels.groupBy("label").agg(F.count("*").alias("label_rows")),
        ["label"],
        spread_by=["doc_id"],
    )
    approx_rank = (
        F.pmod(F.xxhash64("doc_id"), F.lit(1 << 52)) / (1 << 52) * F.col("label_rows")
    )
    sampled_labels = (
        with_counts.filter(approx_rank <= max_rows)
        .orderBy(approx_rank, "doc_id", "label")
        .limit(max_rows)
    )
    sampled_docs = (
        documents.select("doc_id", "text")
        .dropna()
        .join(F.broadcast(sampled_labels), "doc_id")
    )
    deduplicated = sampled_docs.groupBy("doc_id").agg(
        F.max(F.struct("label", "label_rows", "text")).alias("row")
    )
    return store(deduplicated.select("doc_id", "row.*"))

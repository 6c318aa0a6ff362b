"""Tokenize raw documents for training after filtering toxicity, deduplicating, decontaminating and pseudonymizing PII.

Each stage takes the session, the previous stage's output and the input table directory. All stages but the last
preserve the input columns, whatever their names; the last overwrites any that collide with its output columns. Texts
are never truncated. Duplicate rows are treated identically until the near-duplicate stage keeps one of them. Null and
empty texts pass both filters and count as near duplicates of each other; an empty input produces an empty output.

    spark-submit --conf spark.firmlink.pseudonymSecret=SECRET corpus_pipeline.py INPUT_FOLDER OUTPUT_FOLDER
"""

import sys
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlink.llm import bpe
from firmlink.llm.decontamination import drop_contaminated
from firmlink.llm.near_dedup import drop_near_duplicates
from firmlink.llm.pseudonyms import pseudonymize_text
from firmlink.llm.queries import (
    PSEUDONYM_SECRET_CONF,
    get_pseudonym_key,
    read_corpus_table,
    fit_toxicity_model,
    load_vocabulary,
)
from firmlink.llm.toxicity import drop_toxic
from firmlink.scratch import get_checkpoint_folder, working_copies
from firmlink.session import get_or_create_session
from firmlink.sources.files import ManagedFolders


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled input documents."""
    return drop_toxic(docs, fit_toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents linked by a SimHash Hamming distance of at most 4 and keep the lowest id per cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pseudonymize PII and recompute `n_chars` if that column exists."""
    masked_df = docs.withColumn(
        "text", pseudonymize_text(F.col("text"), get_pseudonym_key(spark))
    )
    return (
        masked_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else masked_df
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the packed `token_ids`, the token count, and SHA-256 digests of the ids and the decoded text."""
    token_columns = {
        "token_ids": F.col("token_ids"),
        "n_tokens": F.expr(f"length(token_ids) DIV {bpe.ID_BYTES}"),
        "ids_sha256": F.sha2("token_ids", 256),
        "decoded_sha256": F.sha2("decoded", 256),
    }
    encoded_df = bpe.round_trip(
        docs.select(F.struct("*").alias("row"), "text"), load_vocabulary()
    )
    row = reduce(
        lambda acc, field: acc.withField(*field), token_columns.items(), F.col("row")
    )
    return encoded_df.select(row.alias("row")).select("row.*")


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("personal_data", hide_personal_data),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, checkpointing each output as Parquet in the shared folder.

    A stage's checkpoint is deleted once the next stage completes or fails, so no copy containing PII is left behind.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    checkpoints = ManagedFolders(spark)
    retained_folders = []
    try:
        for name, stage in STAGES:
            folder = checkpoints.new(f"{get_checkpoint_folder(spark)}/{name}")
            with working_copies(spark):
                stage(spark, docs, sf_dir).write.parquet(folder)
            checkpoints.remove(but=[folder])
            docs = spark.read.parquet(folder)
        retained_folders = [folder]
    finally:
        checkpoints.remove(but=retained_folders)
    return docs


if __name__ == "__main__":
    if len(sys.argv) != 3 or not (session := get_or_create_session()).conf.get(
        PSEUDONYM_SECRET_CONF, None
    ):
        sys.exit(__doc__)
    run(session, sys.argv[1]).write.parquet(sys.argv[2])

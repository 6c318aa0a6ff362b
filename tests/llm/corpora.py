"""Small test corpora. All words, names and numbers are synthetic."""

import random

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from firmlink.scratch import create_small_df

# Column names that the operators use internally or return, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "block",
    "count",
    "document",
    "fingerprint",
    "identity",
    "label",
    "leaks",
    "row",
    "toxic",
    "a.b",
)
CONFLICTING_COLUMN_NAMES += (
    "decoded",
    "token_ids",
    "score",
    "lang_pred",
    "severity",
    "grade",
    "recipe",
    "salt",
    "bytes",
    "kept",
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "ÄÖ İ ΟΔΟΣ a b c d \U0001f600 \x00 é",
]


def generate_text(seed, num_words, alphabet="abcdefghij"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def apply_random_edits(text, seed, num_edits=1):
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = generate_text(rng.random(), 1)
    return " ".join(words)


def make_documents_df(spark, rows):
    """Create a DataFrame of `doc_id` and `text`, plus extra columns whose names collide with the operators' columns."""
    df = create_small_df(spark, list(rows), "doc_id long, text string")
    return df.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMN_NAMES})


def read_table_rows(data_dir, table_name, *columns):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in table.to_pylist()]


def sort_rows(rows):
    return sorted(rows, key=repr)

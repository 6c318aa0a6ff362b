import hashlib
from collections import defaultdict
from itertools import batched

import duckdb
import pytest

from firmlink.llm import queries
from firmlink.llm.exact_dedup import (
    ChunkingConfig,
    chunk_corpus,
    drop_exact_duplicates,
    exact_duplicate_groups,
)
from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    make_documents_df,
    sort_rows,
    generate_text,
)

LONG = generate_text(0, 200_000)
FIRST = generate_text(1, 300)
SECOND = generate_text(2, 300)
TEXTS = [
    *EDGE_CASE_TEXTS,
    LONG,
    LONG + " ",
    "x" * 20_000,
    "x" * 20_001,
    FIRST + SECOND,
    SECOND + FIRST,
    FIRST.upper(),
]
ROWS = [
    *enumerate(TEXTS + TEXTS[::-2] + [FIRST] * 60),
    (None, "one"),
    (None, "alone"),
    (999, FIRST),
    (999, FIRST),
]
FINE_CHUNKING = ChunkingConfig(spacing=16, min_bytes=4, max_bytes=40, id_bytes=1)


def reference_duplicate_groups(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    for text, ids in ids_by_text.items():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id), reverse=True)
        for rank, doc_id in enumerate(ids):
            yield doc_id, ids[0], len(ids), rank == 0, hashlib.sha256(
                text.encode()
            ).hexdigest()


@pytest.mark.parametrize(
    "chunking", [ChunkingConfig(), FINE_CHUNKING], ids=["usual", "colliding"]
)
def test_duplicate_groups_match_full_text_comparison(spark, chunking):
    groups_df = exact_duplicate_groups(
        make_documents_df(spark, ROWS).repartition(3), chunking
    )
    assert sort_rows(map(tuple, groups_df.collect())) == sort_rows(
        reference_duplicate_groups(ROWS)
    )


def test_recipes_reconstruct_texts_despite_initial_chunk_id_collisions(spark):
    corpus = chunk_corpus(make_documents_df(spark, enumerate(TEXTS)), FINE_CHUNKING)
    chunks = dict(corpus.chunks.collect())
    id_bytes = corpus.chunking.id_bytes
    assert (
        id_bytes > 1
        and len(chunks) == corpus.chunks.count()
        and max(map(len, chunks.values())) == FINE_CHUNKING.max_bytes
    )
    reconstructed = {
        row.doc_id: b"".join(
            chunks[bytes(chunk_id)] for chunk_id in batched(row.recipe, id_bytes)
        ).decode()
        for row in corpus.recipes.collect()
    }
    assert reconstructed == {doc_id: text or "" for doc_id, text in enumerate(TEXTS)}


def test_insertion_changes_only_nearby_chunks(spark):
    corpus = chunk_corpus(
        make_documents_df(spark, [(1, LONG), (2, f"{LONG[:99]} more {LONG[99:]}")])
    )
    first_ids, second_ids = (
        set(batched(row.recipe, corpus.chunking.id_bytes))
        for row in corpus.recipes.collect()
    )
    assert len(first_ids) > 500 and 0 < len(first_ids ^ second_ids) <= 4


def test_deduplication_keeps_one_complete_row_per_text(spark):
    deduplicated_rows = drop_exact_duplicates(make_documents_df(spark, ROWS)).collect()
    assert sort_rows(row.doc_id for row in deduplicated_rows) == sort_rows(
        row[0] for row in reference_duplicate_groups(ROWS) if row[3]
    )
    assert all(
        row[:2] in ROWS and row[2:] == ("mine",) * len(CONFLICTING_COLUMN_NAMES)
        for row in deduplicated_rows
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]], ids=["no rows", "no text"])
def test_handles_input_without_chunks(spark, rows):
    groups_df = exact_duplicate_groups(make_documents_df(spark, rows))
    assert sort_rows(map(tuple, groups_df.collect())) == sort_rows(
        reference_duplicate_groups(rows)
    )


def test_query_matches_reference_sql(spark, larger_sample_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{larger_sample_dir}/documents.parquet").create_view(
        "documents"
    )
    expected = connection.sql(queries.EXACT_DUPLICATES_SQL).to_arrow_table()
    assert_same_rows(
        queries.exact_duplicates(spark, larger_sample_dir).toArrow(), expected
    )

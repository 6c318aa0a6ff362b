import hashlib

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from firmlink.llm import queries
from firmlink.llm.blocks import BlockedCorpus
from firmlink.llm.count_min import estimate_counts
from firmlink.llm.routing import (
    ENVELOPE_SCHEMA,
    ShardRouter,
    unpack_response_bits,
    concat_received,
)
from firmlink.llm.substring_dedup import remove_repeated_windows
from tests.helpers import assert_same_rows, get_physical_plan, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    sort_rows,
    generate_text,
    read_table_rows,
)


def brute_force_substring_dedup(rows, window_size):
    ranked_docs = [
        (float("inf") if doc_id is None else doc_id, (text or "").encode().split())
        for doc_id, text in rows
    ]
    min_rank_by_window = {}
    for rank, words in sorted(ranked_docs):
        for i in range(len(words) - window_size + 1):
            min_rank_by_window.setdefault(tuple(words[i : i + window_size]), rank)
    for (doc_id, _), (rank, words) in zip(rows, ranked_docs):
        duplicate_starts = [
            i
            for i in range(len(words) - window_size + 1)
            if min_rank_by_window[tuple(words[i : i + window_size])] < rank
        ]
        removed_positions = {
            start + offset
            for start in duplicate_starts
            for offset in range(window_size)
        }
        yield doc_id, b" ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        ).decode(), len(words), len(removed_positions)


SMALL_SHARD_OPTIONS = {"block_bytes": 900, "shard_windows": 3000}


@pytest.mark.parametrize(
    "size, options",
    [
        (13, {}),
        (13, SMALL_SHARD_OPTIONS),
        (13, SMALL_SHARD_OPTIONS | {"fan_out": 4}),
        (1, {}),
    ],
)
def test_deduplication_matches_brute_force(spark, size, options):
    passage = generate_text(1, 13)
    article = generate_text(2, 300)
    texts = [
        f"{generate_text(seed, seed)}\n{passage}  {generate_text(-seed, 5)}"
        for seed in range(10, 40)
    ]
    texts += [
        article,
        apply_random_edits(article, 1, 9),
        article.upper(),
        *[generate_text(3, 12)] * 2,
        f"{generate_text(4, 20)} {generate_text(4, 20)}",
    ]
    rows = [
        *enumerate(texts + EDGE_CASE_TEXTS + ["la " * 30_000] * 2, -5),
        *[(90, generate_text(5, 40))] * 2,
        (None, article),
    ]
    deduplicated_df = remove_repeated_windows(
        make_documents_df(spark, rows), size, **options
    )
    assert collect_sorted_rows(deduplicated_df) == sort_rows(
        brute_force_substring_dedup(rows, size)
    )


def test_handles_empty_input_and_null_text(spark):
    assert (
        collect_sorted_rows(remove_repeated_windows(make_documents_df(spark, []))) == []
    )
    assert collect_sorted_rows(
        remove_repeated_windows(make_documents_df(spark, [(1, None)]))
    ) == [(1, "", 0, 0)]


def test_query_matches_reference_sql_and_scans_input_once(spark, sample_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
    result_df = queries.repeated_windows(spark, sample_dir)
    assert_same_rows(
        result_df.toArrow(),
        connection.sql(queries.REPEATED_WINDOWS_SQL).to_arrow_table(),
    )
    assert (
        get_physical_plan(result_df).split("== Initial Plan ==")[0].count("FileScan")
        == 1
    )


def test_query_matches_brute_force(spark, sample_dir):
    expected = brute_force_substring_dedup(
        read_table_rows(sample_dir, "documents", "doc_id", "text"), 13
    )
    digests = [
        (doc_id, *counts, hashlib.sha256(retained_text.encode()).hexdigest())
        for doc_id, retained_text, *counts in expected
    ]
    assert collect_sorted_rows(
        queries.repeated_windows(spark, sample_dir)
    ) == sort_rows(digests)


def test_count_min_sketch_never_underestimates_and_rarely_overestimates():
    hashes = np.random.default_rng(0).integers(2**32, size=50_000).astype(np.uint32)
    hashes = np.concatenate([hashes, hashes[:5000]])
    _, inverse, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    estimates = estimate_counts(hashes, np.ones(len(hashes), np.uint8))
    assert (estimates >= counts[inverse]).all()
    assert (estimates > counts[inverse]).mean() < 0.02


def test_router_colocates_equal_hashes_and_returns_responses_to_source_blocks(spark):
    def flag_duplicates(parts):
        _, inverse, counts = np.unique(
            concat_received(parts, "hashes", np.uint64),
            return_inverse=True,
            return_counts=True,
        )
        return counts[inverse] > 1

    rng = np.random.default_rng(0)
    router = ShardRouter(count=25, fan_out=3)
    hashes = np.sort(
        rng.choice(rng.integers(2**64, size=2000, dtype=np.uint64), size=(20, 100))
    )
    requests = [
        router.messages(block, block_hashes, hashes=block_hashes)
        for block, block_hashes in enumerate(hashes)
    ]
    assert max(map(len, requests)) == router.fan_out
    responses = router.ask(
        spark.createDataFrame(
            pa.concat_tables(requests), f"{ENVELOPE_SCHEMA}, hashes binary"
        ),
        flag_duplicates,
    ).toArrow()
    for block, block_hashes in enumerate(hashes):
        expected = [np.count_nonzero(hashes == value) > 1 for value in block_hashes]
        assert (
            unpack_response_bits(
                responses.filter(responses["block"].to_numpy() == block)
            ).tolist()
            == expected
        )


def test_duplicate_rows_are_distributed_across_blocks(spark):
    corpus = BlockedCorpus(
        make_documents_df(spark, [(None, generate_text(1, 20))] * 600),
        block_bytes=10_000,
    )
    block_sizes_df = corpus.apply(
        lambda block: pa.table({"size": [len(block.texts)]}), "size long"
    )
    sizes = [row.size for row in block_sizes_df.collect()]
    assert sum(sizes) == 600 and max(sizes) < 100

import hashlib
import os
import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from firmlink.llm import queries
from firmlink.llm.deep_shallow import build_suffix_array
from firmlink.llm.suffix_dedup import remove_repeated_strings
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    sort_rows,
    generate_text,
    read_table_rows,
)


def brute_force_suffix_dedup(rows, min_bytes):
    encoded_texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        data[start : start + min_bytes]
        for data in encoded_texts
        for start in range(len(data) - min_bytes + 1)
    )
    for (doc_id, _), data in zip(rows, encoded_texts):
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - min_bytes + 1):
            if window_counts[data[start : start + min_bytes]] > 1:
                duplicate_mask[start : start + min_bytes] = b"x" * min_bytes
        retained = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        yield doc_id, len(data), [
            match.span() for match in re.finditer(b"x+", duplicate_mask)
        ], retained


def removed(spark, rows, **options):
    result = remove_repeated_strings(
        make_documents_df(spark, rows), **options
    ).collect()
    return sort_rows(
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for row in result
    )


@pytest.mark.parametrize("options", [{}, {"block_bytes": 3000, "group_limit": 4}])
def test_deduplication_matches_brute_force_on_long_repeats(spark, options):
    passage = generate_text(1, 110)
    boundary_text = generate_text(2, 200)
    article = generate_text(3, 900, "aäöü€")
    texts = [
        f"{generate_text(n, n)} {passage[n % 7 : 600 - n]} {generate_text(-n, 50 - n)}"
        for n in range(10, 50)
    ]
    texts += [
        f"<{boundary_text[:399]}>",
        f"[{boundary_text[:399]}]",
        f"<{boundary_text[500:900]}>",
        boundary_text[500:900],
        boundary_text[:200],
        boundary_text[200:450],
    ]
    texts += [
        article,
        apply_random_edits(article, 1, 8),
        f"{generate_text(4, 90)} | {generate_text(4, 90)}",
        "z" * 400,
        "y" * 401,
        "ab " * 40_000,
    ]
    rows = [
        *enumerate(texts + EDGE_CASE_TEXTS),
        *[(900, generate_text(5, 100))] * 2,
        (None, passage),
        (None, generate_text(6, 100)),
    ]
    assert removed(spark, rows, **options) == sort_rows(
        brute_force_suffix_dedup(rows, 400)
    )


def test_deduplication_matches_brute_force_on_dense_random_repeats(spark):
    rng = random.Random(0)
    rows = [
        (doc_id, "".join(rng.choices("ab", k=rng.randrange(300))))
        for doc_id in range(60)
    ]
    assert removed(
        spark, rows, min_bytes=17, block_bytes=2000, group_limit=12
    ) == sort_rows(brute_force_suffix_dedup(rows, 17))


def test_reports_repeats_below_removal_threshold(spark):
    passage = generate_text(1, 55)
    documents_df = make_documents_df(
        spark, enumerate([f"<{passage}>", f"[{passage}]", generate_text(2, 55), None])
    )
    result = (
        remove_repeated_strings(documents_df, report_bytes=200)
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.spans, row.n_repeated) for row in result] == [
        ([], len(passage))
    ] * 2 + [([], 0)] * 2


def test_empty_input_returns_no_rows(spark):
    assert removed(spark, []) == []


def test_query_matches_brute_force(spark, sample_dir):
    rows = read_table_rows(sample_dir, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            size,
            size - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
            size - len(unrepeated),
        )
        for (doc_id, size, spans, retained), (*_, unrepeated) in zip(
            brute_force_suffix_dedup(rows, 400), brute_force_suffix_dedup(rows, 200)
        )
    ]
    assert collect_sorted_rows(
        queries.repeated_strings(spark, sample_dir)
    ) == sort_rows(expected)


@settings(deadline=None)
@given(
    st.lists(st.text("\x00ab", max_size=30).map(str.encode), min_size=1),
    st.sampled_from([0, 8, 24]),
)
def test_deep_shallow_sort_matches_builtin_sort(suffixes, shallow_depth):
    ranks, lcp_lengths = build_suffix_array(suffixes, shallow_depth)
    sorted_suffixes = sorted(suffixes)
    assert [sorted_suffixes[rank] for rank in ranks] == suffixes
    assert lcp_lengths[1:].tolist() == [
        len(os.path.commonprefix(pair))
        for pair in zip(sorted_suffixes, sorted_suffixes[1:])
    ]

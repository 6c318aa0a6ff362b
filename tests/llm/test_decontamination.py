import re
from collections import Counter

import numpy as np
import pytest

from firmlink.llm import queries
from firmlink.llm.decontamination import (
    HammingIndex,
    MatchConfig,
    drop_contaminated,
    with_leaks,
)
from firmlink.scratch import create_small_df
from tests.helpers import get_physical_plan, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    generate_text,
    read_table_rows,
)

ITEMS = [
    (item_id, generate_text(500 + item_id, 5 + 9 * item_id)) for item_id in range(12)
]
BENCHMARK = [
    *ITEMS,
    ITEMS[3],
    (40, ITEMS[4][1]),
    (None, generate_text(77, 20)),
    (41, None),
    (42, ""),
    (43, "one"),
]
BENCHMARK += [(44, "who wrote this play"), (45, "two words"), (46, "?!")]
TEXTS = [
    *(
        f"{generate_text(item_id, 30)} {text} {generate_text(-item_id, item_id)}"
        for item_id, text in ITEMS
    ),
    *(
        f"{generate_text(n, 8)} {apply_random_edits(ITEMS[n % 12][1], n, 1 + n // 24)} {generate_text(-n, 8)}"
        for n in range(12, 48)
    ),
    "«"
    + ITEMS[2][1].upper().replace(" ", ",\n")
    + "»!! "
    + ITEMS[1][1]
    + " "
    + ITEMS[1][1],
    f"{generate_text(1, 20_000)} {generate_text(77, 20)}",
    " ".join(ITEMS[11][1].split()[:40]),
    f"{generate_text(2, 30)} Who wrote this play? In two, words: who wrote this book",
    "wrote this play",
    *EDGE_CASE_TEXTS,
]


def make_benchmark_df(spark, rows):
    return create_small_df(spark, rows, "item_id long, text string")


def weighted_shingles(words, length=5):
    weights = Counter()
    for shingle in zip(*(words[offset:] for offset in range(min(length, len(words))))):
        weights[shingle] += len("".join(shingle).encode())
    return weights


def brute_force_window_matches(text):
    words = re.findall(r"\w+", (text or "").lower())
    doc_shingles = sum(
        (weighted_shingles(words, length) for length in range(1, 6)), Counter()
    )
    for item_id, item_text in set(BENCHMARK):
        item_words = (item_text or "").split()
        item_shingles = weighted_shingles(item_words)
        window_size = len(item_words)
        scores = []
        for start in (
            range(len(words) - window_size + 1) if item_shingles & doc_shingles else ()
        ):
            window_shingles = weighted_shingles(words[start : start + window_size])
            scores.append(
                (window_shingles & item_shingles).total()
                / (window_shingles | item_shingles).total()
            )
        if max(scores, default=0) >= 0.8:
            yield item_id, scores.index(max(scores)), window_size, max(scores)


@pytest.mark.parametrize("index_bytes", [16 << 20, 2500])
def test_leaks_match_brute_force_window_search(spark, index_bytes):
    documents_df = make_documents_df(spark, enumerate(TEXTS))
    exhaustive_config = MatchConfig(radius=64, hamming_blocks=32)
    result_df = with_leaks(
        documents_df,
        make_benchmark_df(spark, BENCHMARK),
        exhaustive_config,
        index_bytes,
    )
    assert result_df.columns == documents_df.columns
    actual = {row.doc_id: set(map(tuple, row.leaks)) for row in result_df.collect()}
    assert actual == {
        doc_id: set(brute_force_window_matches(text))
        for doc_id, text in enumerate(TEXTS)
    }


def test_default_radius_drops_only_contaminated_documents_without_shuffle(spark):
    rows = [
        *enumerate(TEXTS),
        (None, TEXTS[0]),
        (None, "clean"),
        (7, "clean"),
        (7, "clean"),
    ]
    documents_df = make_documents_df(spark, rows)
    clean_df = drop_contaminated(documents_df, make_benchmark_df(spark, BENCHMARK))
    assert collect_sorted_rows(clean_df) == [
        row
        for row in collect_sorted_rows(documents_df)
        if not list(brute_force_window_matches(row[1]))
    ]
    assert "Exchange" not in get_physical_plan(clean_df)
    assert get_physical_plan(clean_df).count("ArrowEvalPython") == 1


@pytest.mark.parametrize("items", [[], [(1, None), (2, "?")]])
def test_benchmark_without_usable_items_keeps_all_documents(spark, items):
    documents_df = make_documents_df(spark, [(1, "really?"), (2, None)])
    assert drop_contaminated(documents_df, make_benchmark_df(spark, items)).count() == 2
    assert (
        drop_contaminated(
            make_documents_df(spark, []), make_benchmark_df(spark, ITEMS)
        ).count()
        == 0
    )


def test_detects_contamination_in_script_without_spaces(spark):
    # Random sequences of Chinese characters.
    item, prefix, suffix = (
        generate_text(seed, 10, "山水木火土金日月").replace(" ", "")
        for seed in range(3)
    )
    documents_df = make_documents_df(
        spark, [(1, prefix + item + suffix), (2, prefix + suffix)]
    )
    assert collect_sorted_rows(
        drop_contaminated(documents_df, make_benchmark_df(spark, [(1, item)])), "doc_id"
    ) == [(2,)]


def test_query_flags_documents_containing_benchmark_item(spark, larger_sample_dir):
    def read_normalized_texts(table, id_column):
        rows = read_table_rows(larger_sample_dir, table, id_column, "text")
        return [
            (row_id, " ".join(re.findall(r"\w+", text.lower())))
            for row_id, text in rows
        ]

    items = read_normalized_texts("benchmark", "item_id")
    expected_ids = {
        doc_id
        for doc_id, text in read_normalized_texts("documents", "doc_id")
        if any(item in text for _, item in items)
    }
    assert expected_ids
    flagged_df = queries.benchmark_leaks(spark, larger_sample_dir).filter(
        "contaminated"
    )
    assert {row.doc_id for row in flagged_df.collect()} == expected_ids


@pytest.mark.parametrize("radius, blocks", [(0, 1), (3, 4), (15, 8), (14, 5)])
def test_hamming_index_finds_all_fingerprints_within_radius(radius, blocks):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(2**64, size=300, dtype=np.uint64)
    sizes = rng.integers(1, 3, size=300)
    flip_masks = [
        sum(1 << int(bit) for bit in rng.permutation(64)[: count % 20])
        for count in range(300)
    ]
    probes = fingerprints ^ np.array(flip_masks, np.uint64)
    expected = np.nonzero(
        (np.bitwise_count(probes[:, None] ^ fingerprints) <= radius)
        & (sizes[:, None] == sizes)
    )
    assert np.array_equal(
        HammingIndex(fingerprints, sizes, radius, blocks).within_radius(probes, sizes),
        expected,
    )

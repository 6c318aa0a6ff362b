"""Tests for generating pairs inside the tile scorer, which matches the join's output with far less data transfer."""

import pyarrow as pa
import pytest

from firmlink.operators import pairs, tile_scores
from firmlink.operators.staging import IS_RECORD
from firmlink.rules import DEFAULT_RULE, EXACT_COPY, Thresholds, standard_rule
from tests.helpers import company, make_record, collect_sorted_rows, stage_inputs


def generate_company_fields(seed):
    """Return synthetic company fields covering many combinations of matching, differing and null values."""
    names = [
        "Willow Works",
        "Willow Work",
        "Wilow Works Inc",
        "?",
        None,
        "Willow " * 6,
        "Willow Works " * 9,
    ]
    return {
        "name": names[seed % 7],
        "address": ["9 Elm St", "9 Elms Street", "12 Elm St", "PO Box 4", None][
            seed % 5
        ],
        "zip": ["11111", "11111", "22222", None][seed % 4],
        "city": ["Arbor", "Brook", None][seed % 3],
        "state": ["ZT", "QM", None][seed // 3 % 3],
        "website": ["willow.example", "works.example", None][seed // 2 % 3],
    }


@pytest.mark.parametrize(
    ("session", "rule"),
    [
        ("spark", DEFAULT_RULE),
        ("crowded_spark", standard_rule(Thresholds(), EXACT_COPY)),
    ],
    ids=["whole blocks", "tiles and a further key"],
)
def test_tile_scoring_matches_join_scoring(request, session, rule):
    master = [company(i, **generate_company_fields(i)) for i in range(30)]
    records = [
        make_record("aZé"[i % 3], i // 2, **generate_company_fields(i * 11))
        for i in range(60)
    ]
    df = stage_inputs(
        request.getfixturevalue(session), master, [*records, *records[:3]]
    )
    joined, tiled = (
        collect_sorted_rows(
            pairs.describe_pairs(
                pairs.scored_candidates(
                    df.filter(IS_RECORD), df, rule, shown=output_columns
                )
            )
        )
        for output_columns in (None, pairs.DESCRIPTION_COLUMNS)
    )
    assert tiled == joined
    assert {row[-1] for row in tiled} == {"duplicate", None}


def test_task_generates_each_pair_once_in_bounded_chunks(monkeypatch):
    monkeypatch.setattr(tile_scores, "_ENTRIES_AT_ONCE", 10)
    monkeypatch.setattr(tile_scores, "_PAIRS_AT_ONCE", 20)
    sides_by_tile = {
        -5: "rr",
        -1: "rt" * 12,
        0: "ttt",
        3: "trrt",
        4: "r",
        7: "rrrrrt",
        9: "t",
    }
    entries = [
        (tile, side == "r") for tile, sides in sides_by_tile.items() for side in sides
    ]
    tiles, record_flags = zip(*entries)
    batches = pa.table(
        {"tile": tiles, "is_record": record_flags, "id": range(len(entries))}
    ).to_batches(7)

    actual_pairs = []
    for table in tile_scores._rebatch_by_tile(iter(batches)):
        for chunk in tile_scores._portions(table):
            assert len(chunk.record_at) <= 20 + 12
            ids = chunk.records["id"].take(chunk.record_at), chunk.targets["id"].take(
                chunk.target_at
            )
            actual_pairs += zip(*(side.to_pylist() for side in ids))
    records = [(i, tile) for i, (tile, is_record) in enumerate(entries) if is_record]
    assert actual_pairs == [
        (i, j)
        for i, tile in records
        for j, entry in enumerate(entries)
        if entry == (tile, False)
    ]

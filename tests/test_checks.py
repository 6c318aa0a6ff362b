"""Tests that each data quality check detects injected violations without false positives."""

import random

import pytest

from firmlink.operators import checks
from firmlink.operators.changes import TableChange
from firmlink.plans import suite
from firmlink.scratch import create_small_df
from tests.helpers import collect_sorted_rows

CHECKS = (
    checks.unique("things", "code"),
    checks.not_null("things", "code", row_id="id"),
    checks.accepted_values("things", "code", ["a", "it's"]),
    checks.unique("things", "id"),
    checks.not_null("things", "id"),
)


@pytest.fixture
def things(spark):
    rows = [
        (1, "a"),
        (2, "a"),
        (3, "A"),
        (4, "A"),
        (5, "it's"),
        (6, None),
        (6, None),
        (7, ""),
    ]
    return create_small_df(spark, rows, "id int, code string")


def test_finds_and_summarizes_violations(things):
    violations_df = checks.find_violations({"things": things}, CHECKS)
    assert collect_sorted_rows(
        violations_df, "check_name", "offender", "occurrences"
    ) == [
        ("accepted_values:things.code", "", 1),
        ("accepted_values:things.code", "A", 2),
        ("not_null:things.code", "6", 2),
        ("unique:things.code", "A", 2),
        ("unique:things.code", "a", 2),
        ("unique:things.id", "6", 2),
    ]
    report = checks.summarize_violations(violations_df, CHECKS)
    assert list(report.failures.values()) == [2, 2, 2, 1, 0]
    assert report.passed == ["not_null:things.id"]


@pytest.mark.parametrize("is_few", [True, False], ids=["keys sought", "range read"])
@pytest.mark.parametrize(
    "seed, removed, added", [(1, 0, 8), (2, 9, 0), (3, 6, 6), (4, 20, 20)]
)
def test_incremental_violations_match_full_recompute(
    spark, seed, removed, added, is_few
):
    def make_df(rows):
        return create_small_df(spark, rows, "id int, code string")

    rng = random.Random(seed)
    rows = [
        (rng.choice([None, *range(16)]), rng.choice([None, "a", "it's", *"BCDEFGH"]))
        for _ in range(20 + added)
    ]
    removed_df = make_df(rows[:removed]) if removed else None
    change = TableChange(
        make_df(rows[:20]), make_df(rows[20:]), removed_df, added if is_few else None
    )
    previous_violations_df = checks.find_violations({"things": change.before}, CHECKS)
    updated_violations_df = checks.update_violations(
        previous_violations_df, {"things": change}, CHECKS
    )
    assert collect_sorted_rows(updated_violations_df) == collect_sorted_rows(
        checks.find_violations({"things": make_df(rows[removed:])}, CHECKS)
    )


def test_require_raises_with_failed_check_names(things):
    assert checks.require(things, checks.not_null("things", "id")) is things
    with pytest.raises(checks.ChecksFailed, match=r"unique:things.id \(1\)"):
        checks.require(things, *checks.primary_key("things", "id"))


def test_detects_duplicate_pairs(spark):
    pairs_df = create_small_df(
        spark,
        [("a-002", "1"), ("a-002", "1"), ("a-002", "2")],
        "record_key string, matched_id string",
    )
    violations_df = checks.find_violations({"pairs": pairs_df}, [suite.UNIQUE_PAIRS])
    assert collect_sorted_rows(violations_df, "offender", "occurrences") == [
        ("a-002 / 1", 2)
    ]

"""Tests for match rules and record classification."""

import pytest
from pyspark.sql import functions as F

from firmlink.operators.best_match import classify_records
from firmlink.operators.deliverables import build_new_companies
from firmlink.operators.pairs import PAIR_IDS, first_matching_tier_sql, generate_pairs
from firmlink.operators.staging import IS_RECORD
from firmlink.rules import (
    BLOCKING_KEYS,
    DEFAULT_RULE,
    EXACT_COPY,
    MatchRule,
    Thresholds,
    standard_rule,
)
from tests.helpers import company, make_record, collect_sorted_rows, stage_inputs


def collect_outcomes(staged_df, rule=DEFAULT_RULE):
    return {
        row.record_key: (row.status, row.matched_id)
        for row in classify_records(staged_df, rule).collect()
    }


@pytest.fixture(scope="module")
def cases(spark):
    """Stage independent test cases in one DataFrame, isolated from each other by ZIP code."""
    master = [
        company(1, "Willow Work", zip="10001"),
        company(2, "Tied", zip="10002"),
        company(10, "Tied", zip="10002"),
        company(3, "Branching", zip="10003"),
        company(4, "Seven Stars", zip="10004"),
        company(5, "Boxed", "PO Box 7", zip="10005"),
        company(6, "???", zip="10006"),
    ]
    records = [
        make_record("a", 1, "Willow Works", zip="10001"),
        make_record("b", 1, "Willow Works", zip="10001"),
        make_record("a", 2, "Tied", zip="10002"),
        make_record("a", 3, "Branching", "11 Elm St", zip="10003"),
        make_record("a", 4, "7*", zip="10004"),
        make_record("a", 5, "Boxed", "PO Box 7", zip="10005"),
        make_record("a", 6, "???", zip="10006"),
        make_record("c", 1, "Relay", zip=None, website="one.example"),
        make_record(
            "c", 2, "Relay", zip=None, website="one.example", primary_phone_number="42"
        ),
        make_record("c", 3, "Relay", zip=None, primary_phone_number="42"),
        *(
            make_record("d", row_num, "Long List", zip="10007")
            for row_num in (999, 1000, 1001)
        ),
        make_record("e", 1, "Long Lists", zip="10007"),
        make_record("e", 2, "Long Lists", zip="10007"),
    ]
    return stage_inputs(
        spark, master, records, [("7", "Seven Stars, Inc."), ("7!", "Zebra")]
    )


@pytest.fixture(scope="module")
def judged(cases):
    return collect_outcomes(cases)


def test_prefers_weaker_master_match_over_exact_cross_file_match(judged):
    assert judged["b-001"] == ("duplicate_of_crm", "1")


def test_prefers_cross_file_match_over_exact_same_file_match(judged):
    assert judged["e-002"] == ("duplicate_cross_file", "d-1000")


def test_breaks_ties_by_lexicographically_smallest_id(judged):
    assert judged["a-002"] == ("duplicate_of_crm", "10")


def test_different_street_number_is_new_location(judged):
    assert judged["a-003"] == ("new", None)


def test_conflicting_aliases_resolve_to_lexicographically_smallest_name(judged):
    assert judged["a-004"] == ("duplicate_of_crm", "4")


def test_exact_copies_missing_street_number_or_name_are_new(judged):
    assert judged["a-005"] == judged["a-006"] == ("new", None)


def test_match_target_can_itself_be_a_duplicate(judged):
    assert [judged[f"c-00{row_num}"][1] for row_num in (1, 2, 3)] == [
        None,
        "c-001",
        "c-002",
    ]


def test_row_numbers_sort_numerically_and_break_ties_lexicographically(judged):
    assert [judged[f"d-{row_num}"][1] for row_num in (999, 1000, 1001)] == [
        None,
        "d-999",
        "d-1000",
    ]


def test_exact_copy_tier_requires_name_but_not_street_number(cases):
    outcomes = collect_outcomes(cases, standard_rule(Thresholds(), EXACT_COPY))
    assert (outcomes["a-005"], outcomes["a-006"]) == (
        ("duplicate_of_crm", "5"),
        ("new", None),
    )


def test_supports_custom_similarity_function(cases):
    exact_rule = MatchRule(
        DEFAULT_RULE.tiers, lambda left, right: (left == right).cast("double")
    )
    assert collect_outcomes(cases, exact_rule)["b-001"] == (
        "duplicate_cross_file",
        "a-001",
    )


def test_each_blocking_key_generates_pairs_without_duplicates_across_keys(spark):
    shared_fields = {"city": "Alder", "state": "QA", "website": "a.example"}
    staged_df = stage_inputs(
        spark,
        [
            company(1, "A", phone_number="42", **shared_fields),
            company(2, "A", zip=None, city="Birch"),
        ],
        [
            make_record("a", 1, "A"),
            make_record("a", 2, "A", zip=None, city="ALDER", state="qa"),
            make_record("a", 3, "A", zip=None, primary_phone_number="4-2"),
            make_record("a", 4, "A", zip=None, website="www.a.example"),
            make_record("a", 5, "A", zip=None, city="Birch"),
            make_record("a", 6, "A", primary_phone_number="42", **shared_fields),
        ],
    )
    pairs_df = (
        generate_pairs(staged_df.filter(IS_RECORD), staged_df, BLOCKING_KEYS)
        .selectExpr(*PAIR_IDS)
        .filter("matched_side = 'crm'")
    )
    assert collect_sorted_rows(pairs_df, "record_key", "matched_id") == [
        (f"a-00{row_num}", "1") for row_num in (1, 2, 3, 4, 6)
    ]


@pytest.mark.parametrize(
    ("shared", "name_sim", "addr_sim", "tier"),
    [
        ("zip5", 0.85, 0.70, 1),
        ("zip5", 0.8499999999999999, 1.0, None),
        ("zip5", 1.0, 0.6999999999999999, None),
        ("phone10", 0.80, 0.0, 2),
        ("web_domain", 0.7999999999999999, 1.0, None),
        ("city_norm", 1.0, 1.0, None),
    ],
)
def test_thresholds_are_inclusive(spark, shared, name_sim, addr_sim, tier):
    non_null_columns = {"name_match", "street_num", shared}
    record_struct = F.struct(
        *(
            F.when(F.lit(name in non_null_columns), "1").alias(name)
            for name in DEFAULT_RULE.compared_columns
        )
    )
    pair_df = spark.range(1).withColumns(
        {
            "record": record_struct,
            "target": record_struct,
            "name_sim": F.lit(name_sim),
            "addr_sim": F.lit(addr_sim),
        }
    )
    assert pair_df.selectExpr(first_matching_tier_sql(DEFAULT_RULE)).first()[0] == tier


def test_ids_start_at_one_without_a_master(spark):
    staged_df = stage_inputs(
        spark,
        records=[
            make_record("b", 1, "Last"),
            make_record("a", 1000, "Middle"),
            make_record("a", 999, "Opening"),
        ],
    )
    ids = collect_sorted_rows(
        build_new_companies(staged_df), "company_id", "source_record_key"
    )
    assert ids == [(1, "a-999"), (2, "a-1000"), (3, "b-001")]

"""Tests for build outputs, including repeated builds, strict mode and exports."""

import json
from dataclasses import replace
from datetime import UTC, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from firmlink.operators.checks import ChecksFailed
from firmlink.plans import catalog
from firmlink.plans.build import BuildOptions, run_build
from firmlink.plans.published import explain_matches, with_review_effects
from firmlink.plans.runs import Run
from firmlink.queries.builds import rerun_import
from firmlink.schemas import REVIEW_SCHEMA
from firmlink.scratch import create_small_df
from firmlink.sources.warehouse import Warehouse
from tests.helpers import company, make_inputs, make_record, collect_sorted_rows

MASTER = [company(7, "Willow Works", phone_number="212.155.0147")]
RECORDS = [
    make_record("b", 1, "Willow Works LLC", website="willow.example"),
    make_record("a", 1000, 'Zorva "Tools"\né', "", address_2="4 Oak Rd"),
    make_record("a", 999, None),
]


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    warehouse = Warehouse(spark.newSession(), str(tmp_path_factory.mktemp("built")))
    run = Run("first")
    return (
        warehouse,
        run,
        run_build(warehouse, make_inputs(warehouse.spark, MASTER, RECORDS), run=run),
    )


def read_exported_rows(report, table):
    files = (
        file
        for folder in report.folders(table)
        for file in sorted(Path(folder).glob("*.json"))
    )
    return [
        json.loads(line)
        for file in files
        for line in file.read_text(encoding="utf-8").splitlines()
    ]


def test_master_values_take_precedence_and_new_ids_follow_max_master_id(built):
    _, _, result = built
    columns = (
        "company_id",
        "address",
        "phone_number",
        "website",
        "source",
        "source_record_key",
    )
    assert collect_sorted_rows(result.tables[catalog.DIMENSION], *columns) == [
        (7, "9 Elm St", "(212) 155-0147", None, "crm_company", None),
        (8, "9 Elm St", None, None, "a.csv", "a-999"),
        (9, "4 Oak Rd", None, None, "a.csv", "a-1000"),
    ]


def test_published_tables_are_timestamped_audited_and_queryable(built):
    warehouse, run, result = built
    for name in catalog.PUBLISHED_RELATIONS:
        df = warehouse.spark.table(name)
        assert (
            df.filter(df.run_timestamp == run.started_at).count()
            == result.row_counts[name]
            > 0
        )
    assert (
        dict(
            collect_sorted_rows(
                warehouse.read(catalog.AUDIT), "model_name", "row_count"
            )
        )
        == result.row_counts
    )


def test_record_statuses_are_stored_in_record_order(built):
    (folder,) = built[0].folders(catalog.RECORD_STATUS)
    assert pq.read_table(folder)["record_key"].to_pylist() == [
        "a-999",
        "a-1000",
        "b-001",
    ]


def test_failed_checks_are_recorded_without_stopping_the_build(built):
    warehouse, _, result = built
    assert (len(result.checks.passed), len(result.checks.failed)) == (16, 3)
    assert collect_sorted_rows(
        warehouse.read(catalog.CHECK_FAILURES), "check_name", "offender"
    ) == [
        ("match_keys_present", "a-999"),
        ("not_null:insert_set.company_name", "a-999"),
        ("not_null:naive_import.company_name", "a.csv: 9 Elm St"),
    ]


def test_explain_matches_reports_each_reason(spark, warehouse):
    master = [
        company(1, "Quill"),
        company(2, "Quill", zip="2"),
        company(3, "Quill", "8 Elm St"),
    ]
    master += [company(4, "Zorva"), company(5, "Quill", "9 Quarry Hollow Parkway")]
    run_build(
        warehouse,
        make_inputs(spark, master, [make_record("a", 1, "Quill")]),
        BuildOptions(keep_scored_pairs=True),
    )
    requested_pairs = [
        *(("a", 1, company_id) for company_id in range(1, 7)),
        ("a", 2, 1),
    ]
    explanations_df = explain_matches(
        warehouse,
        create_small_df(
            spark,
            requested_pairs,
            "source_file string, row_num bigint, company_id bigint",
        ),
    )
    reasons = [
        "duplicate",
        "no_shared_key",
        "street_number",
        "name",
        "address",
        "unknown_row",
    ]
    assert [
        (row.reason, row.status, row.compared)
        for row in sorted(explanations_df.collect())
    ] == [
        *((reason, "duplicate_of_crm", 4) for reason in reasons),
        ("unknown_row", None, None),
    ]


def test_latest_decided_review_overrides_rule_and_confirmed_match_takes_precedence(
    spark, warehouse
):
    master = [company(1, "Quill"), company(2, "The Old Mill", "PO Box 7", None)]
    records = [make_record("a", row_num, "Quill") for row_num in range(1, 5)] + [
        make_record("b", 1, None, None, None)
    ]
    # Synthetic reviews: (source_file, row_num, company_id, is_same, day of month).
    decisions = [
        ("a", 1, 1, True, 1),
        ("a", 1, 1, False, 2),
        ("a", 1, 1, None, 3),
        ("a", 2, 1, False, 1),
    ]
    decisions += [("a", 3, 2, True, 1), ("a", 4, 99, True, 1), ("b", 1, 2, True, 1)]
    rows = [
        (review_id, *row, datetime(2024, 1, day, tzinfo=UTC))
        for review_id, (*row, day) in enumerate(decisions)
    ]
    reviews_df = create_small_df(spark, rows, REVIEW_SCHEMA)
    result = run_build(
        warehouse, make_inputs(spark, master, records), BuildOptions(reviews=reviews_df)
    )
    outcomes_df = with_review_effects(
        warehouse, result.tables[catalog.RECORD_STATUS], reviews_df
    )
    assert collect_sorted_rows(
        outcomes_df, "record_key", "matched_id", "confirmed", "rule_status"
    ) == [
        ("a-001", None, False, "duplicate_of_crm"),
        ("a-002", "a-001", False, "duplicate_of_crm"),
        ("a-003", "2", True, "duplicate_of_crm"),
        ("a-004", "1", False, "duplicate_of_crm"),
        ("b-001", "2", True, "new"),
    ]


def test_failed_strict_build_writes_only_check_failures(spark, warehouse):
    run_build(warehouse, make_inputs(spark, MASTER), BuildOptions(strict=True))
    with pytest.raises(ChecksFailed, match="match_keys_present"):
        run_build(
            warehouse, make_inputs(spark, MASTER, RECORDS), BuildOptions(strict=True)
        )
    row_counts = [
        warehouse.read(name).count()
        for name in (catalog.DIMENSION, catalog.RECORD_STATUS, catalog.CHECK_FAILURES)
    ]
    assert row_counts == [1, 0, 3]

"""Tests for address validation against a synthetic postal directory."""

import pytest

from firmlink.operators.best_match import classify_records
from firmlink.operators.postal import (
    certify_addresses,
    complete_localities,
    propose_addresses,
)
from firmlink.schemas import POSTAL_SCHEMA
from firmlink.scratch import materialize, create_small_df
from tests.helpers import company, make_record, collect_sorted_rows, stage_inputs

POSTAL_DIRECTORY = [
    ("Quarry Hollow Avenue", 1, 99, "02134", "Alder", "QA"),
    ("Quarry Hollow Avenue", 1, 99, "02134", "Alder", "QA"),
    ("Quarry Hollow Avenue", 100, 199, "02135", "Alder", "QA"),
    ("Elm Street", 1, 99, "02134", "Alder", "QA"),
    ("Elm Street", 1, 99, "02135", "Alder", "QA"),
    ("County Route 58", 1, 99, "02134", "Alder", "QA"),
    (None, 1, 99, "02134", None, None),
]
ALDER_LOCALITY = {"city": "Alder", "state": "QA"}


@pytest.fixture(scope="module")
def certified(spark):
    records = [
        make_record("a", 1, "Willow", "9b Quary Hollow Ave, Suite 4", "02134"),
        make_record("a", 2, "Zorva", "150 Quarry Hollow", None, **ALDER_LOCALITY),
        make_record("a", 3, "Quill", "9 Elm St", None, **ALDER_LOCALITY),
        make_record("a", 4, "Marlow", "900 Elm St", "02134"),
        make_record("a", 5, "Boxed", "PO Box 7", "02134"),
        make_record("a", 6, "Huge", "9" * 30 + " Elm St", "02134"),
        make_record("a", 7, "Rural", "5 County Route 58", "02134", **ALDER_LOCALITY),
        make_record("a", 8, "Upstairs", "5 Elm Street #12", "02134", **ALDER_LOCALITY),
        make_record("a", 9, "Elsewhere", "45 Quarry Hollow Ave SW", "02134"),
    ]
    staged_df = stage_inputs(
        spark, [company(1, "Zorva", "150 Quarry Hollow Avenue", "02135")], records
    )
    directory_df = create_small_df(
        spark,
        [(range_id, *entry) for range_id, entry in enumerate(POSTAL_DIRECTORY)],
        POSTAL_SCHEMA,
    )
    return materialize(certify_addresses(staged_df, directory_df))


def test_addresses_are_verified_corrected_or_unchanged(certified):
    assert collect_sorted_rows(
        certified, "row_id", "address_norm", "zip5", "city_norm", "certification"
    ) == [
        ("1", "150 quarry hollow ave", "02135", "alder", "corrected"),
        ("a-001", "9b quarry hollow ave ste 4", "02134", "alder", "corrected"),
        ("a-002", "150 quarry hollow ave", "02135", "alder", "corrected"),
        ("a-003", "9 elm st", None, "alder", "ambiguous"),
        ("a-004", "900 elm st", "02134", None, "not_found"),
        ("a-005", "po box 7", "02134", None, "no_street_number"),
        ("a-006", "9" * 30 + " elm st", "02134", None, "not_found"),
        ("a-007", "5 county route 58", "02134", "alder", "verified"),
        ("a-008", "5 elm st 12", "02134", "alder", "verified"),
        ("a-009", "45 quarry hollow ave sw", "02134", None, "not_found"),
    ]


def test_rows_without_shared_blocking_key_match_after_certification(certified):
    assert collect_sorted_rows(
        classify_records(certified).filter("status <> 'new'"),
        "record_key",
        "matched_id",
    ) == [("a-002", "1")]


def test_prefers_longest_matching_street_then_smallest_range_id(spark):
    directory_rows = [
        (1, "Elm", 1, 99, "1", "Alder", "QA"),
        (9, "Elm Street", 1, 99, "9", "Alder", "QA"),
        (8, "ELM ST", 9, 9, None, "Alder", "QA"),
        (2, "Elm St North", 10, 99, "2", "Alder", "QA"),
    ]
    addresses = [
        "9 Elm St North",
        "10 Elm St North",
        "10 Elm St",
        "10 Elm Rd",
        "10 Elmer St",
        "100 Elm St",
    ]
    records = [
        make_record("a", row_num, "Quill", address, "7", **ALDER_LOCALITY)
        for row_num, address in enumerate(addresses, start=1)
    ]
    completed_df = complete_localities(
        stage_inputs(spark, records=records),
        create_small_df(spark, directory_rows, POSTAL_SCHEMA),
    )
    actual = [
        row[1:]
        for row in collect_sorted_rows(completed_df, "row_id", "range_id", "zip5")
    ]
    assert actual == [(8, "7"), (2, "2"), (9, "9"), (1, "1"), (None, "7"), (None, "7")]


def test_proposes_most_similar_street(spark):
    addresses = [
        "9b Quary Hollow Ave, Suite 4",
        "9 Elm Street Floor 2",
        "9 Oak Rd",
        "9",
        "PO Box 7",
    ]
    records = [
        make_record("a", row_num, "Quill", address, "7", **ALDER_LOCALITY)
        for row_num, address in enumerate(addresses, start=1)
    ]
    directory_df = create_small_df(
        spark,
        [(range_id, *entry) for range_id, entry in enumerate(POSTAL_DIRECTORY)],
        POSTAL_SCHEMA,
    )
    proposed_df = propose_addresses(stage_inputs(spark, records=records), directory_df)
    assert collect_sorted_rows(
        proposed_df, "row_id", "verdict", "range_id", "certified_address", "zip5"
    ) == [
        ("a-001", "corrected", 0, "9b quarry hollow ave", "02134"),
        ("a-002", "verified", 3, "9 elm st", "02134"),
        ("a-003", "not_found", None, None, "7"),
        ("a-004", "not_found", None, None, "7"),
        ("a-005", "no_number", None, None, "7"),
    ]

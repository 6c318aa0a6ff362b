"""Tests that compare approximate and sampled results with exact brute-force results."""

import math
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from firmlink.operators import sampling
from firmlink.operators.profiling import COUNTED_KEYS, HOT_KEYS, estimate_frequent_keys
from firmlink.queries import profiling, stewardship
from firmlink.schemas import REVIEW_SCHEMA
from firmlink.scratch import create_small_df
from tests.helpers import (
    company,
    make_record,
    collect_sorted_rows,
    stage_inputs,
    run_reference_sql,
)


@pytest.fixture(
    params=[("spark", "larger_sample_dir"), ("crowded_spark", "awkward_dir")],
    ids=lambda names: names[1],
)
def source(request):
    return tuple(map(request.getfixturevalue, request.param))


def test_distinct_counts_are_within_five_percent(source):
    rows_by_source = defaultdict(list)
    for row in run_reference_sql(source[1], "staged_rows").to_pylist():
        rows_by_source[row["source"]].append(row)
        rows_by_source["all"].append(row)
    estimates = profiling.approx_distinct_keys(*source).collect()
    assert {row.source: row.total_rows for row in estimates} == {
        name: len(rows) for name, rows in rows_by_source.items()
    }
    for estimate in estimates:
        for column, key in COUNTED_KEYS.items():
            exact_count = len(
                {row[key] for row in rows_by_source[estimate.source] if row[key]}
            )
            assert estimate[column] == pytest.approx(exact_count, rel=0.05)


def test_finds_all_frequent_keys_and_excludes_rare_keys(source):
    rows = run_reference_sql(source[1], "staged_rows")
    frequent_keys = profiling.approx_frequent_keys(*source).collect()
    for key in HOT_KEYS:
        exact_counts = Counter(filter(None, rows[key].to_pylist()))
        estimates = {
            row.key_value: row.estimated_rows
            for row in frequent_keys
            if row.key_name == key
        }
        assert {
            value
            for value, count in exact_counts.items()
            if count * 1000 >= exact_counts.total()
        } <= set(estimates)
        for value, estimate in estimates.items():
            assert (
                abs(estimate - exact_counts[value]) * 2000
                <= exact_counts.total()
                <= exact_counts[value] * 2000
            )


def test_finds_frequent_keys_when_sketch_capacity_is_exceeded(spark):
    key_expr = "IF(id % 3 = 1, 'hot', IF(id % 999 = 0, 'just', IF(id % 2100 = 2, 'rare', hex(id))))"
    df = spark.range(0, 600_000, numPartitions=4).selectExpr(f"{key_expr} AS zip5")
    estimates = dict(
        collect_sorted_rows(
            estimate_frequent_keys(df, keys=["zip5"]), "key_value", "estimated_rows"
        )
    )
    assert estimates == pytest.approx({"hot": 200_000, "just": 601}, abs=300)


def test_approx_missed_duplicates_has_full_precision_and_high_recall(source):
    def build_trigram_sets(rows, id_column):
        texts = {
            row[id_column]: f"{row['name_match']} {row['address_norm']}"
            for row in rows
            if row["name_match"] and row["address_norm"]
        }
        return {
            key: {text[i : i + 3] for i in range(len(text) - 2)}
            for key, text in texts.items()
        }

    new_records = [
        row
        for row in run_reference_sql(source[1], "judged_records").to_pylist()
        if row["status"] == "new"
    ]
    master_trigrams = build_trigram_sets(
        run_reference_sql(source[1], "stage_master").to_pylist(), "company_id"
    )
    inverted_index = defaultdict(list)
    for company_id, trigrams in master_trigrams.items():
        for trigram in trigrams:
            inverted_index[trigram].append(company_id)
    expected_similarities = {}
    for key, trigrams in build_trigram_sets(new_records, "record_key").items():
        for company_id, overlap in Counter(
            candidate_id
            for trigram in trigrams
            for candidate_id in inverted_index[trigram]
        ).items():
            if (
                jaccard := overlap
                / (len(trigrams) + len(master_trigrams[company_id]) - overlap)
            ) >= 0.8:
                expected_similarities[key, company_id] = jaccard

    matches = stewardship.approx_missed_duplicates(*source).collect()
    assert all(
        expected_similarities[row.record_key, row.company_id] == row.similarity
        for row in matches
    )
    assert (
        len({row.record_key for row in matches})
        == len(matches)
        >= 0.9 * len({key for key, _ in expected_similarities})
        > 0
    )


def test_sampling_among_duplicates_is_uniform_and_deterministic(spark):
    """Sample from three million pairs in two duplicate groups, where the first holds a quarter of the pairs."""
    master = [
        company(company_id, "Willow", zip="1" if company_id <= 1500 else "2")
        for company_id in range(1, 2251)
    ]
    records = [
        make_record("a", row_num, "Willow", zip="1" if row_num <= 500 else "2")
        for row_num in range(1, 3501)
    ]
    staged_df = stage_inputs(spark, master, records)
    reviews_df = create_small_df(spark, [], REVIEW_SCHEMA)
    first, second = (
        collect_sorted_rows(sampling.sample_pairs_for_review(df, reviews_df, 600))
        for df in (staged_df, staged_df.repartition(5))
    )
    assert first == second and len(first) == 600 and first[0][-1] == 3_000_000
    assert sum(company_id <= 1500 for _, company_id, *_ in first) == pytest.approx(
        150, abs=40
    )

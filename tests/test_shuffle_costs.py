"""Tests that shuffle and write volumes stay a small multiple of the input, however many blocking keys are populated."""

import hashlib
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from firmlink import settings
from firmlink.functions import trigrams
from firmlink.operators import (
    blocking,
    checks,
    clusters,
    lookalikes,
    pairs,
    profiling,
    sampling,
    stewardship,
)
from firmlink.operators.best_match import find_best_matches
from firmlink.operators.overruling import apply_review_overrides
from firmlink.operators.skew import lookup_join
from firmlink.operators.staging import IS_MASTER, IS_RECORD
from firmlink.plans.suite import UNIQUE_PAIRS
from firmlink.rules import DEFAULT_RULE
from firmlink.schemas import REVIEW_SCHEMA
from firmlink.scratch import materialize, create_small_df
from tests.helpers import (
    company,
    make_record,
    collect_sorted_rows,
    create_session,
    stage_inputs,
)
from tests.work import recorded

NUM_COMPANIES = 1200
NUM_ROWS = 4 * NUM_COMPANIES


def stage_synthetic_companies(spark, street_number_fn=lambda firm_id: firm_id):
    """Stage synthetic companies with all blocking keys populated, twice in the master and once in each of two source files."""
    master, records = [], []
    for firm_id in range(1, NUM_COMPANIES + 1):
        name_and_address = (
            f"Firm {firm_id}",
            f"{street_number_fn(firm_id)} Elm St",
            str(10_000 + firm_id),
        )
        fields = {
            "city": f"Town {firm_id}",
            "state": "ZZ",
            "website": f"f{firm_id}.example",
        }
        phone = str(2_000_000_000 + firm_id)
        master += [
            company(firm_id + offset, *name_and_address, phone_number=phone, **fields)
            for offset in (10_000, 20_000)
        ]
        records += [
            make_record(
                source_file,
                firm_id,
                *name_and_address,
                primary_phone_number=phone,
                **fields,
            )
            for source_file in "ab"
        ]
    return stage_inputs(spark, master, records)


def get_shuffle_write_bytes(metrics):
    return metrics.total("Shuffle Write Metrics", "Shuffle Bytes Written")


@pytest.fixture(scope="module")
def session(spark):
    """A session that restricts broadcasts to force the join strategies used for large tables."""
    return create_session(
        spark,
        {settings.BROADCAST_BYTES: 1000, "spark.sql.autoBroadcastJoinThreshold": -1},
    )


@pytest.fixture(scope="module")
def firms(session):
    return stage_synthetic_companies(session)


def test_ambiguous_matches_shuffle_each_row_once(session, firms, tmp_path):
    with recorded(session, tmp_path) as metrics:
        actual = collect_sorted_rows(stewardship.find_ambiguous_matches(firms))
    expected = {
        (f"{source_file}-{n:03}", 2, 10_000 + n, 1.0, 20_000 + n, 1.0)
        for source_file in "ab"
        for n in range(1, NUM_COMPANIES + 1)
    }
    assert actual == sorted(expected, key=repr)
    assert metrics.rows_shuffled < 3 * NUM_ROWS


def test_similarity_search_does_not_shuffle_text_per_band(session, tmp_path):
    names = {i: hashlib.shake_128(bytes(i)).hexdigest(300) for i in range(1, 301)}
    records = [
        make_record("a", row_num, name, "7 Elm St") for row_num, name in names.items()
    ]
    df = stage_inputs(
        session, [company(*id_and_name) for id_and_name in names.items()], records
    )
    with recorded(session, tmp_path) as metrics:
        actual = collect_sorted_rows(
            lookalikes.find_similar_companies(
                df.filter(IS_RECORD), df.filter(IS_MASTER)
            ),
            "company_id",
        )
    assert sorted(actual) == [(company_id,) for company_id in names]
    assert get_shuffle_write_bytes(metrics) < 6 * 2 * sum(map(len, names.values()))


def test_parity_hamming_distance_is_lower_bound_on_trigram_difference(spark):
    rng = random.Random(1)
    texts = [
        ("".join(rng.choices("ab 1", k=rng.randrange(3, 40))),) for _ in range(200)
    ]
    signatures = (
        create_small_df(spark, texts, "text string")
        .select("text", trigrams.trigram_parity(F.col("text")))
        .collect()
    )
    trigram_sets = [
        ({text[i : i + 3] for i in range(len(text) - 2)}, *parity)
        for text, parity in signatures
    ]
    assert all(len(trigram_set) == size for trigram_set, size, _ in trigram_sets)
    assert all(
        ((x ^ y) % 2**64).bit_count() <= len(left ^ right)
        for left, _, x in trigram_sets
        for right, _, y in trigram_sets
    )


def test_uniqueness_check_does_not_shuffle_every_pair(session, tmp_path):
    pairs_df = session.range(60_000).selectExpr(
        "string(id DIV 200) AS record_key", "string(id % 200) AS matched_id"
    )
    invalid_pairs = [("7", "3"), ("7", "3"), (None, "1"), (None, "2")]
    pairs_df = pairs_df.union(
        create_small_df(session, invalid_pairs, "record_key string, matched_id string")
    )
    with recorded(session, tmp_path) as metrics:
        violations_df = checks.find_violations(
            {"pairs": checks.find_possible_duplicates(pairs_df, UNIQUE_PAIRS)},
            [UNIQUE_PAIRS],
        )
        assert collect_sorted_rows(violations_df, "offender", "occurrences") == [
            ("7 / 3", 3),
            (None, 2),
        ]
    assert metrics.rows_shuffled < 1000


def test_duplicate_pairs_shuffle_each_row_once(session, firms, tmp_path):
    with recorded(session, tmp_path) as metrics:
        assert (
            pairs.duplicate_pairs(firms.filter(IS_RECORD), firms).count()
            == 5 * NUM_COMPANIES
        )
    assert metrics.rows_shuffled < 2 * NUM_ROWS


def test_skewed_street_number_is_spread_across_partitions(session):
    df = stage_synthetic_companies(
        session, lambda firm_id: 1 if firm_id % 10 else firm_id
    )
    partition_counts_df = (
        pairs.duplicate_pairs(df.filter(IS_RECORD), df)
        .groupBy(F.spark_partition_id())
        .count()
    )
    total, largest = partition_counts_df.agg(F.sum("count"), F.max("count")).first()
    assert total == 5 * NUM_COMPANIES
    assert largest < total / 2


def test_large_lookup_join_shuffles_each_side_once(session, tmp_path):
    df = session.range(20_000).selectExpr(
        "id AS row_id", "greatest(id, 10000) AS place"
    )
    lookup_df = session.range(10_000, 20_000).selectExpr(
        "int(id) AS place", "-id AS entry"
    )
    with recorded(session, tmp_path) as metrics:
        joined_df = lookup_join(df, lookup_df, ["place"])
        assert joined_df.selectExpr("count_if(entry = -place)", "count(*)").first() == (
            20_000,
            20_000,
        )
    assert metrics.rows_shuffled < 31_000


def test_stored_tables_are_compressed_with_zstandard(firms, warehouse):
    warehouse.replace("companies", firms)
    (folder,) = warehouse.folders("companies")
    footers = [pq.read_metadata(file) for file in Path(folder).glob("*.parquet")]
    assert {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    } == {"ZSTD"}


def test_review_overrides_shuffle_pairs_once(session, firms, tmp_path):
    records_df = firms.filter(IS_RECORD)
    master_df = firms.filter(IS_MASTER)
    pairs_df = pairs.describe_pairs(
        pairs.duplicate_pairs(records_df, firms)
    ).withColumn("confirmed", F.lit(False))
    exploded_ids = F.expr(
        "explode(transform(sequence(0, 19), n -> concat(matched_id, repeat('x', n))))"
    )
    expanded_df = materialize(pairs_df.withColumn("matched_id", exploded_ids))
    reviews_df = session.range(1, NUM_COMPANIES + 1).selectExpr(
        "id review_id",
        "'a' source_file",
        "id row_num",
        "id + 10000 company_id",
        "false is_same",
        "now() reviewed_at",
    )
    with recorded(session, tmp_path) as metrics:
        assert (
            apply_review_overrides(
                expanded_df, reviews_df, records_df, master_df, DEFAULT_RULE
            ).count()
            == 99 * NUM_COMPANIES
        )
    assert metrics.rows_shuffled < 150 * NUM_COMPANIES


def test_shared_block_filter_does_not_shuffle_wide_rows_per_key(
    session, firms, tmp_path
):
    notes = F.concat(
        *(F.sha2(F.concat("row_id", F.lit(f" {part}")), 512) for part in range(16))
    )
    wide_df = materialize(firms.withColumn("notes", notes))
    with recorded(session, tmp_path) as metrics:
        candidates = blocking.filter_by_shared_block(
            wide_df, firms.filter("row_num <= 300"), DEFAULT_RULE.search_keys
        ).collect()
    assert sorted(row.row_num % 10_000 for row in candidates) == sorted(
        [*range(1, 301)] * 4
    )
    assert get_shuffle_write_bytes(metrics) < 1.5 * 2048 * NUM_ROWS


def test_review_sample_shuffles_each_row_once(session, firms, tmp_path):
    with recorded(session, tmp_path) as metrics:
        sample_df = sampling.sample_pairs_for_review(
            firms, create_small_df(session, [], REVIEW_SCHEMA)
        )
        assert (
            collect_sorted_rows(sample_df, "band", "band_pairs")
            == [(4, 4 * NUM_COMPANIES)] * 50
        )
    assert metrics.rows_shuffled < 3 * NUM_ROWS


def test_review_sample_is_independent_of_skew_handling(spark, crowded_spark):
    def collect_sample(session):
        rows = [
            (i, "Willow Works", f"{1 if i < 30 else i // 2} Elm St")
            for i in range(1, 200)
        ]
        df = stage_inputs(
            session,
            [company(*row) for row in rows],
            [make_record("a", *row) for row in rows],
        )
        return collect_sorted_rows(
            sampling.sample_pairs_for_review(
                df, create_small_df(session, [], REVIEW_SCHEMA), per_band=3
            )
        )

    assert len(sample := collect_sample(spark)) == 3
    assert collect_sample(crowded_spark) == sample


def test_pass_yield_does_not_shuffle_rows_per_pass_combination(
    session, firms, tmp_path
):
    with recorded(session, tmp_path) as metrics:
        actual = collect_sorted_rows(profiling.compute_pass_yield(firms))
    assert actual == [
        (name, 5 * NUM_COMPANIES, 0, 5 * NUM_COMPANIES, 0)
        for name in ("city", "domain", "phone", "zip")
    ]
    assert metrics.rows_shuffled < 5 * NUM_ROWS


def test_cluster_review_enumerates_pairs_in_small_blocks(session, firms, tmp_path):
    with recorded(session, tmp_path) as metrics:
        actual = collect_sorted_rows(
            clusters.find_clusters_to_review(firms),
            "cluster_size",
            "master_rows",
            "duplicate_pairs",
        )
    assert actual == [(4, 2, 5)] * NUM_COMPANIES
    assert not any("variant#" in plan for plan in metrics.plans)


def test_best_matches_shuffle_each_row_once(session, firms, tmp_path):
    with recorded(session, tmp_path) as metrics:
        actual = collect_sorted_rows(
            find_best_matches(firms.filter(IS_RECORD), firms), "matched_id"
        )
    assert actual == [
        (str(10_000 + firm_id),)
        for firm_id in range(1, NUM_COMPANIES + 1)
        for _ in "ab"
    ]
    assert metrics.rows_shuffled < 3 * NUM_ROWS

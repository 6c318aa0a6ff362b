"""Sample candidate pairs for data stewards to label, stratified by name score band."""

from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlink.operators.blocking import first_shared_key_sql
from firmlink.operators.counting import Counting, distinct_variants
from firmlink.operators.labels import (
    PAIR_KEY,
    classify_pairs_by_id,
    shares_any_key_sql,
    with_record_key,
)
from firmlink.operators.pairs import with_scores
from firmlink.operators.ranking import top_per_group
from firmlink.operators.skew import lookup_join
from firmlink.operators.small_blocks import combine_sides, pair_unskewed_rows
from firmlink.operators.staging import IS_MASTER, IS_RECORD, ROW_ORDER
from firmlink.rules import BLOCKING_KEYS, SAME_STREET_KEYS, MatchRule, Tier
from firmlink.scratch import materialize, measure, store

BAND_LIMITS = (0.70, 0.80, 0.85, 0.95)
PAIRS_PER_BAND = 50

_BAND_SQL = " + ".join(f"int(name_sim >= {limit}D)" for limit in BAND_LIMITS)
_OVERSAMPLING_FACTOR = 100
_BLOCKING_ONLY_RULE = MatchRule((Tier(BLOCKING_KEYS),))


def sample_pairs_for_review(
    rows: DataFrame, reviews: DataFrame, per_band: int = PAIRS_PER_BAND, seed: int = 0
) -> DataFrame:
    """Return a reproducible random sample of unreviewed record-master candidate pairs with the same street number.

    Business chains produce too many pairs to enumerate, so sampling has two stages. Rows are hashed into random
    buckets and paired only within a bucket, which gives every pair in a band the same selection probability. The
    final sample is then drawn from those pairs.
    """
    reviewed = with_record_key(reviews).select(*PAIR_KEY).distinct()
    projected = rows.select("row_id", *ROW_ORDER, *_BLOCKING_ONLY_RULE.compared_columns)
    sides = combine_sides(projected.filter(IS_RECORD), projected.filter(IS_MASTER))
    pairs, skewed_rows = pair_unskewed_rows(sides, SAME_STREET_KEYS, "true")
    id_exprs = ("record.row_id AS record_key", "target.row_num AS company_id")
    unskewed_pairs = store(
        with_scores(pairs).selectExpr(*id_exprs, "name_sim", f"{_BAND_SQL} AS band")
    )
    reviewed_deductions = (
        classify_pairs_by_id(reviewed, rows)
        .filter(shares_any_key_sql(SAME_STREET_KEYS))
        .selectExpr(_BAND_SQL, "-1L")
    )
    counts = unskewed_pairs.selectExpr("band", "1L AS pairs").union(reviewed_deductions)
    if skewed_rows is not None:
        records, master, links = _build_variant_links(skewed_rows)
        counts = counts.union(links.select("band", "pairs"))
    counts_by_band = dict(counts.groupBy("band").sum("pairs").collect())
    band_sizes = {
        band: counts_by_band.get(band, 0) for band in range(len(BAND_LIMITS) + 1)
    }

    target_pool_size = _OVERSAMPLING_FACTOR * per_band
    while True:
        buckets_per_band = {
            band: max(size // target_pool_size, 1) for band, size in band_sizes.items()
        }
        candidates = unskewed_pairs.filter(
            _sample_bucket("record_key", buckets_per_band, seed)
            == _sample_bucket("string(company_id)", buckets_per_band, seed)
        )
        if skewed_rows is not None:
            candidates = candidates.union(
                _pairs_within_buckets(records, master, links, buckets_per_band, seed)
            )
        candidates = candidates.join(reviewed, list(PAIR_KEY), "left_anti")
        sample = measure(
            top_per_group(
                candidates,
                ["band"],
                [F.xxhash64(F.lit(seed), *PAIR_KEY), *PAIR_KEY],
                per_band,
            )
        )
        if (
            sample.rows >= sum(min(size, per_band) for size in band_sizes.values())
            or max(buckets_per_band.values()) == 1
        ):
            return sample.frame.selectExpr(
                *PAIR_KEY,
                "name_sim",
                "band",
                f"{_band_lookup_sql(band_sizes)} AS band_pairs",
            )
        target_pool_size *= 10


def _build_variant_links(rows: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the record entries, the master entries, and the links between their variants with signed `pairs` counts."""
    counting = Counting.of(_BLOCKING_ONLY_RULE)
    records, master = (
        counting.entries(rows.filter(side)) for side in (IS_RECORD, IS_MASTER)
    )
    scored = with_scores(
        counting.candidates(
            distinct_variants(records), distinct_variants(master), "true"
        )
    )
    links = scored.selectExpr(
        "record.variant",
        "target.variant AS master_variant",
        "sign * record.copies * target.copies AS pairs",
        "name_sim",
        f"{_BAND_SQL} AS band",
    )
    return records, master, materialize(links)


def _sample_bucket(
    id_sql: str, buckets_per_band: Mapping[int, int], seed: int
) -> Column:
    return F.expr(
        f"pmod(xxhash64({seed}, {id_sql}), {_band_lookup_sql(buckets_per_band)})"
    )


def _pairs_within_buckets(
    records: DataFrame,
    master: DataFrame,
    links: DataFrame,
    buckets_per_band: Mapping[int, int],
    seed: int,
) -> DataFrame:
    """Generate the pairs within each bucket, deduplicated by keeping only the first single blocking key they share."""
    bucket = _sample_bucket("row_id", buckets_per_band, seed)
    has_single_key = f"variant.pass_no < {len(BLOCKING_KEYS)}"
    records, master, links = (
        df.filter(has_single_key) for df in (records, master, links)
    )
    key_struct = F.struct("pass_no", *dict.fromkeys(chain(*SAME_STREET_KEYS)))
    linked_records = lookup_join(
        records.select("variant", "row_id", key_struct.alias("record")),
        links,
        ["variant"],
        "inner",
    )
    companies = master.select(
        F.expr("variant AS master_variant"),
        "row_id",
        "row_num",
        key_struct.alias("target"),
    )
    banded_companies = lookup_join(
        companies,
        links.select("master_variant", "band").distinct(),
        ["master_variant"],
        "inner",
    )
    bucketed_companies = banded_companies.withColumn("lot", bucket).drop("row_id")
    pairs = linked_records.withColumn("lot", bucket).join(
        bucketed_companies, ["lot", "band", "master_variant"]
    )
    unique_pairs = pairs.filter(first_shared_key_sql(SAME_STREET_KEYS))
    return unique_pairs.selectExpr(
        "row_id AS record_key", "row_num AS company_id", "name_sim", "band"
    )


def _band_lookup_sql(values: Mapping[int, int]) -> str:
    return f"array({', '.join(f'{values[band]}L' for band in sorted(values))})[band]"

"""Review reports for data stewards: unmatchable records, borderline matches and discarded values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlink.operators.best_match import (
    find_best_matches,
    find_new_records,
    classify_records,
)
from firmlink.operators.blocking import is_filled
from firmlink.operators.contenders import (
    MatchPreference,
    find_top_candidate_pairs,
    score_desc_sql,
)
from firmlink.operators.counting import Counting, distinct_variants
from firmlink.operators.deliverables import IS_NEW
from firmlink.operators.pairs import (
    HAS_NAME,
    PAIR_IDS,
    duplicate_pairs,
    keep_duplicates,
)
from firmlink.operators.ranking import Columns, first_per_group, top_per_group
from firmlink.operators.skew import lookup_join, with_group_size
from firmlink.operators.small_blocks import combine_sides, pair_unskewed_rows
from firmlink.operators.staging import IS_MASTER, IS_RECORD, as_records
from firmlink.operators.variants import VARIANT_KEY
from firmlink.rules import BLOCKING_KEYS, DEFAULT_RULE, MatchRule, Thresholds, Tier
from firmlink.scratch import materialize, store

NEAR_MISS_NAME_THRESHOLD = 0.75
FILLABLE_KEYS = ("zip5", "phone10", "web_domain")

# Any one of these conditions prevents the default rule from classifying a record as a duplicate.
MISSING_KEY_CONDITIONS = {
    "blank_name": f"NOT {HAS_NAME}",
    "no_street_number": "street_num IS NULL",
    "no_blocking_key": f"NOT ({' OR '.join(map(is_filled, BLOCKING_KEYS))})",
}


def find_unmatchable_records(records: DataFrame) -> DataFrame:
    """Return records with missing match keys, with a flag per condition and the number of imported `copies`."""
    # This prefilter keeps every copy of an unmatchable record: a copy also lacks a name, street number or zip.
    incomplete_df = records.filter(
        f"NOT {HAS_NAME} OR street_num IS NULL OR zip5 IS NULL"
    ).selectExpr(
        "row_id",
        *(
            f"{condition} AS {name}"
            for name, condition in MISSING_KEY_CONDITIONS.items()
        ),
        "'' IN (name_match, address_norm) AS stands_alone",
        "concat_ws('|', name_match, address_norm, zip5) AS spelling",
    )
    flagged_df = with_group_size(
        materialize(incomplete_df), "spelling", "copies"
    ).filter(" OR ".join(MISSING_KEY_CONDITIONS))
    return flagged_df.selectExpr(
        "row_id AS record_key",
        *MISSING_KEY_CONDITIONS,
        "IF(stands_alone, 1, copies) AS copies",
    )


def find_master_duplicates(
    master_df: DataFrame, rule: MatchRule = DEFAULT_RULE
) -> DataFrame:
    """Return duplicate pairs within the master, with the higher id as `company_id`."""
    return duplicate_pairs(master_df, master_df, rule).selectExpr(
        "record.row_num AS company_id",
        "target.row_num AS matched_company_id",
        "name_sim",
        "addr_sim",
        "tier",
    )


def find_ambiguous_matches(
    staged_df: DataFrame, rule: MatchRule = DEFAULT_RULE
) -> DataFrame:
    """Return records that match multiple master rows, with the match count and the top two matches.

    Pairs are enumerated in small blocks and counted by variant in skewed blocks.
    """
    order_by = [F.expr(score_desc_sql("name_sim")), "company"]
    named_df = staged_df.filter(HAS_NAME).select(
        "row_id", "source_file", *rule.compared_columns
    )
    combined_df = combine_sides(named_df.filter(IS_RECORD), named_df.filter(IS_MASTER))
    pairs_df, skewed_df = pair_unskewed_rows(combined_df, rule.search_keys, "true")
    matches_df = keep_duplicates(pairs_df, rule).selectExpr(
        "record.row_id",
        "target.row_id AS company",
        "name_sim",
        "1 AS rank",
        "1L AS rows",
    )
    if skewed_df is not None:
        matches_df = matches_df.unionByName(
            _top_master_matches_by_variant(skewed_df, rule, order_by).select(
                *matches_df.columns
            )
        )
    # The collected set is bounded: per record, each pass adds at most one small block's master rows plus two matches.
    per_record_df = matches_df.groupBy(F.col("row_id").alias("record_key")).agg(
        F.expr("sum(rows) FILTER (WHERE rank = 1) AS master_matches"),
        F.sort_array(F.collect_set(F.struct(*order_by, "name_sim"))).alias("ranked"),
    )
    return per_record_df.filter("master_matches > 1").selectExpr(
        "record_key",
        "master_matches",
        "bigint(ranked[0].company) AS best_company_id",
        "ranked[0].name_sim AS best_name_sim",
        "bigint(ranked[1].company) AS next_company_id",
        "ranked[1].name_sim AS next_name_sim",
    )


def find_near_misses(
    staged_df: DataFrame, min_name_sim: float = NEAR_MISS_NAME_THRESHOLD
) -> DataFrame:
    """Return each new record's closest candidate with the same street number, and which score missed its threshold."""
    lenient_rule = MatchRule((Tier(BLOCKING_KEYS, min_name_sim),))
    score_columns = ("name_sim", "addr_sim")
    pairs_df = find_top_candidate_pairs(
        store(find_new_records(staged_df)),
        staged_df,
        lenient_rule,
        MatchPreference(score_columns, master_first=False),
    )
    order_by = [
        *(F.expr(score_desc_sql(score)) for score in score_columns),
        "matched_id",
    ]
    closest_df = first_per_group(
        pairs_df.selectExpr(*PAIR_IDS, *score_columns), ["record_key"], order_by
    )
    meets_name_threshold = F.col("name_sim") >= Thresholds().tier1_name
    return closest_df.withColumn(
        "shortfall", F.when(meets_name_threshold, "address").otherwise("name")
    )


def find_new_locations(
    staged_df: DataFrame, rule: MatchRule = DEFAULT_RULE
) -> DataFrame:
    """Return new records whose name exists in the master, with its total and same-city master location counts."""
    master_df = staged_df.filter(f"{IS_MASTER} AND {HAS_NAME}")
    city_join_keys = ("name_match", "city_norm", "state_norm")
    name_counts_df = master_df.groupBy("name_match").agg(
        F.expr("count(*) AS master_locations"),
        F.expr("min(row_num) AS first_company_id"),
    )
    new_records_df = (
        find_new_records(staged_df, rule)
        .filter("street_num IS NOT NULL")
        .select("row_id", "street_num", *city_join_keys)
    )
    name_matches_df = lookup_join(
        materialize(new_records_df), name_counts_df, ["name_match"], "inner"
    )
    return lookup_join(
        name_matches_df, master_df.groupBy(*city_join_keys).count(), city_join_keys
    ).selectExpr(
        "row_id AS record_key",
        "name_match",
        "street_num",
        "master_locations",
        "coalesce(count, 0) AS same_city_locations",
        "first_company_id",
    )


def count_duplicates_avoided(
    staged_df: DataFrame, rule: MatchRule = DEFAULT_RULE
) -> DataFrame:
    """For each name with duplicates, count the rows in a naive import and the rows excluded by deduplication."""
    classified_df = classify_records(staged_df, rule).unionByName(
        staged_df.filter(IS_MASTER), allowMissingColumns=True
    )
    name_counts_df = classified_df.groupBy(F.expr("name_match AS cluster_key")).agg(
        F.expr("count(*) AS naive_rows"),
        F.expr(f"count_if({IS_MASTER}) AS master_rows"),
        F.expr(f"count_if({IS_NEW}) AS imported_rows"),
        F.expr(f"count_if(NOT {IS_NEW}) AS avoided_rows"),
        F.expr("count(DISTINCT source_file) AS lists"),
    )
    return name_counts_df.filter("avoided_rows > 0")


def find_discarded_values(
    staged_df: DataFrame, rule: MatchRule = DEFAULT_RULE
) -> DataFrame:
    """For each null key of a master company, return the most frequent value among its rejected duplicates."""
    master_df = staged_df.filter(IS_MASTER)
    duplicates_df = as_records(staged_df).join(
        find_best_matches(staged_df.filter(IS_RECORD), master_df, rule), "record_key"
    )
    duplicate_values_df = duplicates_df.unpivot(
        F.expr("bigint(matched_id) AS company_id"), FILLABLE_KEYS, "key_name", "value"
    )
    value_counts_df = (
        duplicate_values_df.filter("value IS NOT NULL")
        .groupBy("company_id", "key_name", "value")
        .count()
    )
    most_frequent_df = value_counts_df.groupBy("company_id", "key_name").agg(
        F.expr("min(struct(-count, value)).value AS offered_value"),
        F.expr("max(count) AS supporting_records"),
        F.expr("count(*) AS distinct_values"),
    )
    master_values_df = master_df.unpivot(
        F.expr("row_num AS company_id"), FILLABLE_KEYS, "key_name", "value"
    )
    return most_frequent_df.join(
        master_values_df.filter("value IS NULL"),
        ["company_id", "key_name"],
        "left_semi",
    )


def _top_master_matches_by_variant(
    skewed_df: DataFrame, rule: MatchRule, order_by: Columns
) -> DataFrame:
    """Return the top two master matches per record and pass, with their `rank` and the signed match count in `rows`.

    Each pair of variants is compared once. Only a variant's two master rows with the smallest ids can be returned.
    """
    counting = Counting.of(rule)
    record_entries, master_entries = (
        counting.entries(skewed_df.filter(side_filter)).select("row_id", *VARIANT_KEY)
        for side_filter in (IS_RECORD, IS_MASTER)
    )
    representatives_df = top_per_group(master_entries, VARIANT_KEY, ["row_id"], 2).join(
        master_entries.groupBy(*VARIANT_KEY).count(), list(VARIANT_KEY)
    )
    matches_df = materialize(
        counting.duplicates(
            distinct_variants(record_entries), materialize(representatives_df)
        ).selectExpr(
            "record.variant",
            "target.row_id company",
            "name_sim",
            "IF(target.rank = 1, sign * target.count, 0) AS rows",
        )
    )
    top_matches_df = top_per_group(matches_df, ["variant"], order_by, 2).select(
        "variant", "company", "name_sim", "rank"
    )
    totals_df = matches_df.groupBy("variant").agg(F.sum("rows").alias("rows"))
    return lookup_join(
        record_entries, top_matches_df.join(totals_df, "variant"), ["variant"], "inner"
    )

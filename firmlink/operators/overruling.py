"""Override the match rule with data stewards' decisions on pairs of a record and a master company."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlink.operators.best_match import status_sql
from firmlink.operators.labels import classify_pairs_by_id, get_latest_labels
from firmlink.operators.pairs import describe_pairs, pair_columns
from firmlink.operators.skew import lookup_join
from firmlink.rules import MatchRule
from firmlink.schemas import CRM
from firmlink.scratch import measure, store

_PAIR_KEY = ("record_key", "matched_id")


def apply_review_overrides(
    duplicates: DataFrame,
    reviews: DataFrame,
    records: DataFrame,
    master: DataFrame,
    rule: MatchRule,
) -> DataFrame:
    """Apply each pair's latest review decision to the flattened duplicate pairs of the staged `records`.

    Rejected pairs are removed. A `confirmed` pair is a duplicate even without a shared key, and is scored like any
    other. Reviews of rows that do not exist are ignored.
    """
    labels = measure(
        get_latest_labels(reviews).join(
            records.selectExpr("row_id AS record_key"), "record_key"
        )
    )
    if not labels.rows:
        return duplicates
    reviewed_keys = labels.narrowed(
        "true", "record_key", "string(company_id) AS matched_id"
    )
    columns = pair_columns(rule.search_keys)
    rows = records.select(*columns).union(master.select(*columns))
    confirmed = describe_pairs(
        classify_pairs_by_id(labels.frame.filter("is_same"), rows, rule, columns)
    )
    confirmed = confirmed.withColumns(
        {"match_class": F.lit("duplicate"), "confirmed": F.lit(True)}
    )
    return lookup_join(
        duplicates, reviewed_keys, _PAIR_KEY, "left_anti", spread_by=_PAIR_KEY
    ).unionByName(confirmed)


def add_review_effects(
    match_results: DataFrame,
    report: DataFrame,
    reviews: DataFrame,
    rows: DataFrame,
    rule: MatchRule,
) -> DataFrame:
    """Add `confirmed` (by a steward) and `rule_status` (without overrides) to the match results of a reviewed build.

    Matching is not rerun: the rule's pairs are the report's unconfirmed pairs plus the reviewed pairs it accepts.
    """
    labelled_pairs = classify_pairs_by_id(get_latest_labels(reviews), rows, rule)
    labelled_pairs = store(
        labelled_pairs.selectExpr(
            "record_key", "string(company_id) AS matched_id", "is_same", "tier"
        )
    )
    accepted = labelled_pairs.filter("tier IS NOT NULL").selectExpr(
        "record_key", f"'{CRM}' AS matched_side"
    )
    rule_matches = (
        report.filter("NOT confirmed").select(*accepted.columns).union(accepted)
    )
    rule_sides = rule_matches.groupBy("record_key").agg(
        F.expr("min(matched_side) AS rule_side")
    )
    joined = match_results.join(rule_sides, "record_key", "left").join(
        labelled_pairs, list(_PAIR_KEY), "left"
    )
    review_exprs = (
        "is_same IS TRUE AS confirmed",
        f"{status_sql('rule_side')} AS rule_status",
    )
    return joined.selectExpr(*match_results.columns, *review_exprs)

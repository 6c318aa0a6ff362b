"""Maintenance of the data steward's alias table: quality checks, impact analysis and alias suggestions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlink.functions.normalize import name_key
from firmlink.operators.best_match import find_best_matches, with_status
from firmlink.operators.blocking import filter_by_shared_block
from firmlink.operators.copies import group_copies
from firmlink.operators.pairs import HAS_NAME, generate_pairs
from firmlink.operators.skew import lookup_join
from firmlink.operators.staging import (
    IS_MASTER,
    IS_RECORD,
    as_records,
    normalize_aliases,
)
from firmlink.rules import DEFAULT_RULE, MatchRule
from firmlink.scratch import materialize


def audit_aliases(aliases: DataFrame, rows: DataFrame) -> DataFrame:
    """Report each normalized alias with its spelling and target counts, chosen name, `finding` and matching row count."""
    per_alias = normalize_aliases(aliases).groupBy("alias_norm")
    alias_stats = materialize(
        per_alias.agg(
            F.expr("count(*) AS spellings"),
            F.expr("count(DISTINCT canonical_norm) AS targets"),
            F.expr("min(canonical_norm) AS chosen_name"),
        )
    )
    remapped_names = alias_stats.filter("chosen_name <> alias_norm").selectExpr(
        "alias_norm AS chosen_name", "true AS leads_on"
    )
    row_counts = rows.groupBy(
        name_key(F.col("company_name")).alias("alias_norm")
    ).count()
    finding_sql = """CASE WHEN targets > 1 THEN 'conflict' WHEN targets = 0 THEN 'blank_target'
                      WHEN leads_on THEN 'chained' WHEN spellings > 1 THEN 'collision' ELSE 'ok' END"""
    enriched = lookup_join(
        alias_stats, remapped_names, ["chosen_name"], spread_by=["alias_norm"]
    ).join(row_counts, "alias_norm", "left")
    return enriched.selectExpr(
        *alias_stats.columns,
        f"{finding_sql} AS finding",
        "coalesce(count, 0) AS rows_hit",
    )


def alias_impact(rows: DataFrame, rule: MatchRule = DEFAULT_RULE) -> DataFrame:
    """Return records whose status or match would differ without aliases. Only blocks near aliased rows are matched."""
    blocking_keys = [
        tuple(column for column in key if column != "name_match")
        for key in rule.search_keys
    ]
    affected = materialize(
        filter_by_shared_block(
            rows.filter(IS_RECORD),
            rows.filter("name_match <> name_norm"),
            blocking_keys,
        )
    )
    targets = materialize(filter_by_shared_block(rows, affected, blocking_keys))

    def classify_by(name_column: str) -> DataFrame:
        sides = (
            side.withColumn("name_match", F.col(name_column))
            for side in (affected, targets)
        )
        return with_status(as_records(affected), find_best_matches(*sides, rule))

    aliased = classify_by("name_match").select(
        "record_key", "company_name", "status", "matched_id"
    )
    baseline = classify_by("name_norm").selectExpr(
        "record_key", "status AS plain_status", "matched_id AS plain_matched_id"
    )
    return aliased.join(baseline, "record_key").filter(
        "status <> plain_status OR NOT matched_id <=> plain_matched_id"
    )


def suggest_aliases(rows: DataFrame) -> DataFrame:
    """Suggest aliases where a list record and a master row share street number and phone or domain but have dissimilar names."""
    _, contact_tier = DEFAULT_RULE.tiers
    groups = group_copies(
        rows.filter(HAS_NAME), ("name_match", "street_num", "phone10", "web_domain")
    )
    pairs = generate_pairs(
        groups.filter(IS_RECORD), groups.filter(IS_MASTER), contact_tier.full_keys
    )
    name_columns = ("suggested_alias", "suggested_name")
    name_pairs = pairs.filter("record.name_match <> target.name_match").selectExpr(
        "record.name_match AS suggested_alias",
        "target.name_match AS suggested_name",
        "struct(record.row_id, 0L AS companies, record.copies AS records) AS record_group",
        "struct(target.row_id, target.copies AS companies, 0L AS records) AS master_group",
    )
    scored_pairs = name_pairs.withColumn(
        "name_sim", DEFAULT_RULE.similarity(*map(F.col, name_columns))
    )
    dissimilar_pairs = scored_pairs.filter(F.col("name_sim") < contact_tier.min_name)
    supporting_groups = dissimilar_pairs.selectExpr(
        *name_columns, "inline(array(record_group, master_group))"
    ).distinct()
    return supporting_groups.groupBy(*name_columns).agg(
        F.expr("sum(companies) AS companies"), F.expr("sum(records) AS records")
    )

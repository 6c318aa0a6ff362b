"""Find each record's best duplicate, pruning candidate pairs that cannot be the best match.

All pruning follows one dominance rule: a target is never the best match if an earlier target is preferred to it,
because every record that can match the later target can also match the earlier one, on a side that ranks no lower.
"""

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmlink import settings
from firmlink.operators.name_screen import name_score_upper_bound_sql
from firmlink.operators.pairs import TARGET_IS_EARLIER
from firmlink.operators.ranking import first_per_group
from firmlink.operators.skew import lookup_join
from firmlink.operators.staging import ROW_ORDER
from firmlink.operators.variants import (
    VARIANT_KEY,
    most_common_variants,
    link_variants,
    search_small_blocks,
)
from firmlink.rules import MatchRule
from firmlink.scratch import materialize, measure


def score_desc_sql(score: str) -> str:
    """Return a SQL sort key that orders scores descending and ignores floating-point noise."""
    return f"-bigint(({score}) * 1e9 + 0.5D)"


@dataclass(frozen=True)
class MatchPreference:
    """The ranking of targets: master rows first if `master_first`, then higher `scores`, then lower `tie_break`.

    `tie_break` must be `row_id` or a column that is constant within a source list.
    """

    scores: tuple[str, ...] = ()
    tie_break: str = "row_id"
    master_first: bool = True

    def keys(self, score_overrides: Mapping[str, str] | None = None) -> list[str]:
        """Return SQL sort keys that rank the best target first. `score_overrides` maps scores to replacement SQL."""
        side_keys = ["(target.source_file IS NOT NULL)"] if self.master_first else []
        score_keys = [
            score_desc_sql(score_overrides[score] if score_overrides else score)
            for score in self.scores
        ]
        return [*side_keys, *score_keys, f"target.{self.tie_break}"]


def find_top_candidate_pairs(
    records: DataFrame, targets: DataFrame, rule: MatchRule, preference: MatchPreference
) -> DataFrame:
    """Return duplicate pairs that include each record's best match, even if a third of all rows are one company.

    The guarantee also holds if the caller ranks by side before `preference`. The result may contain other pairs, and
    the same pair more than once.
    """
    scores = preference.scores
    passthrough_columns = dict.fromkeys(("row_id", *ROW_ORDER, preference.tie_break))
    record = _struct_sql("record", *passthrough_columns)
    target = _struct_sql("target", *passthrough_columns, "company_name")
    small_block_pairs, skewed = search_small_blocks(
        records,
        targets,
        rule,
        "addr_sim" in scores,
        (*passthrough_columns, "company_name"),
    )
    pairs = small_block_pairs.selectExpr(record, target, *scores)
    if skewed is None:
        return pairs

    links = _link_top_candidates(
        skewed.records,
        _select_representatives(skewed.targets, preference),
        rule,
        preference,
    )
    variant_candidates = links.selectExpr(
        "record.block", "record.variant", target, *scores
    )
    top_candidates = _keep_running_best(variant_candidates, preference)
    members = skewed.records.alias("record").selectExpr(*VARIANT_KEY, "row_id", record)
    skewed_pairs = lookup_join(members, top_candidates, VARIANT_KEY, "inner").filter(
        TARGET_IS_EARLIER
    )
    return pairs.unionByName(skewed_pairs.select("record", "target", *scores))


def _select_representatives(
    entries: DataFrame, preference: MatchPreference
) -> DataFrame:
    """Return the members of each variant that can win a tie-break within that variant.

    Ids of equal length from the same source list sort the same lexicographically and numerically, so the first id in
    each such group represents the whole group.
    """
    first_entries = first_per_group(
        entries, [*VARIANT_KEY, "source_file", F.length("row_id")], ["row_id"]
    )
    return materialize(
        _keep_running_best(
            first_entries.alias("target"), replace(preference, scores=())
        )
    )


def _link_top_candidates(
    entries: DataFrame,
    representatives: DataFrame,
    rule: MatchRule,
    preference: MatchPreference,
) -> DataFrame:
    """Link record variants to representative targets.

    If there are many variants, each is first scored against its block's most common variant to set a threshold.
    Later representatives are then scored only if the upper bounds of their scores could meet that threshold.
    """
    variant_counts = entries.groupBy(*VARIANT_KEY).agg(F.count("*").alias("members"))
    variants = measure(
        variant_counts.selectExpr("*", "variant.*", "xxhash64(variant) AS row_id")
    )
    if variants.rows <= settings.block_limit(entries.sparkSession):
        return link_variants(variants.frame, representatives, rule)

    most_common = representatives.join(
        most_common_variants(variants.frame), list(VARIANT_KEY), "left_semi"
    ).alias("target")
    tie_break_order = [F.expr(key) for key in replace(preference, scores=()).keys()]
    baseline_links = link_variants(
        variants.frame,
        materialize(first_per_group(most_common, ["block"], tie_break_order)),
        rule,
    )
    thresholds = baseline_links.selectExpr(
        "record.block",
        "record.variant",
        "target.source_file AS bar_file",
        "target.row_num AS bar_row",
        *(f"{key} AS bar_{i}" for i, key in enumerate(preference.keys())),
    )

    misses_threshold = "false"
    best_case_keys = preference.keys(
        {"name_sim": name_score_upper_bound_sql(rule), "addr_sim": "1"}
    )
    for i, key in reversed(list(enumerate(best_case_keys))):
        misses_threshold = (
            f"(record.bar_{i} < {key} OR record.bar_{i} = {key} AND {misses_threshold})"
        )
    target_is_later = """record.bar_file IS NULL OR record.bar_file < target.source_file
                     OR record.bar_file = target.source_file AND record.bar_row < target.row_num"""
    with_thresholds = materialize(
        variants.frame.join(thresholds, list(VARIANT_KEY), "left")
    )
    return link_variants(
        with_thresholds,
        representatives,
        rule,
        f"({misses_threshold} AND ({target_is_later})) IS NOT TRUE",
    )


def _keep_running_best(candidates: DataFrame, preference: MatchPreference) -> DataFrame:
    """Keep the targets that outrank all earlier targets for the same variant."""
    preceding_window = (
        Window.partitionBy(*VARIANT_KEY)
        .orderBy("target.source_file", "target.row_num")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rank = F.struct(*map(F.expr, preference.keys()))
    is_dominated = F.min(rank).over(preceding_window) <= rank
    return (
        candidates.withColumn("is_beaten", is_dominated)
        .filter("is_beaten IS NOT TRUE")
        .drop("is_beaten")
    )


def _struct_sql(side: str, *columns: str) -> str:
    return f"struct({', '.join(f'{side}.{column}' for column in columns)}) AS {side}"

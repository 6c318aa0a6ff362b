"""Find duplicates without generating every pair in a skewed block.

Small blocks are compared row by row. In a skewed block, entries that are equal in every column used by the
block's tier form one *variant*. For example, all branches of a chain with the same name, domain and street
number are one variant, regardless of city. Callers compare a few representatives of each variant, so the
cost scales with the number of variants in a block rather than quadratically with its row count.
"""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlink.operators.blocking import (
    build_block_entries,
    find_skewed_blocks,
    first_shared_key_sql,
    join_blocks,
)
from firmlink.operators.name_screen import name_prefilter_sql, with_letter_counts
from firmlink.operators.pairs import HAS_NAME, TARGET_IS_EARLIER, keep_duplicates
from firmlink.operators.ranking import first_per_group
from firmlink.operators.skew import fits_broadcast, lookup_join
from firmlink.operators.small_blocks import SIDE_FLAGS, combine_sides, pair_small_blocks
from firmlink.operators.staging import ROW_ORDER
from firmlink.rules import MatchRule
from firmlink.scratch import materialize

VARIANT_KEY = ("block", "variant")


@dataclass(frozen=True)
class SkewedEntries:
    """The record and target entries of all skewed blocks, each with a `variant` column."""

    records: DataFrame
    targets: DataFrame


def search_small_blocks(
    records: DataFrame,
    targets: DataFrame,
    rule: MatchRule,
    keep_addresses: bool = False,
    extra_columns: Iterable[str] = (),
) -> tuple[DataFrame, SkewedEntries | None]:
    """Return the duplicate pairs in small blocks and the skewed entries still to be searched, or None if there are none.

    `keep_addresses` distinguishes variants by address even if their tier ignores it. Rows retain `row_id`, the
    `ROW_ORDER` columns, the columns that the rule compares and any `extra_columns`.
    """
    keys = rule.search_keys
    columns = dict.fromkeys(
        ("row_id", *ROW_ORDER, *extra_columns, *rule.compared_columns, *SIDE_FLAGS)
    )
    combined_df = combine_sides(records, targets).filter(HAS_NAME).select(*columns)
    entries_by_side = [
        build_block_entries(combined_df.filter(side_flag).drop(*SIDE_FLAGS), keys)
        for side_flag in SIDE_FLAGS
    ]
    condition = f"{TARGET_IS_EARLIER} AND {_not_covered_by_other_pass_sql(rule)}"
    skewed_blocks = find_skewed_blocks(*entries_by_side)
    pairs_df = keep_duplicates(
        pair_small_blocks(combined_df, keys, condition, skewed_blocks), rule
    )
    if not skewed_blocks.rows:
        return pairs_df, None

    skewed_entries = [
        lookup_join(df, skewed_blocks, ["block"], "left_semi") for df in entries_by_side
    ]
    if not fits_broadcast(skewed_blocks):
        skewed_entries = [materialize(df) for df in skewed_entries]
    return pairs_df, SkewedEntries(
        *(_with_variant(df, rule, keep_addresses) for df in skewed_entries)
    )


def link_variants(
    records: DataFrame, targets: DataFrame, rule: MatchRule, condition: str = "true"
) -> DataFrame:
    """Return duplicate pairs of variant representatives that satisfy `condition`, regardless of row order."""
    candidate_filter = f"({condition}) AND {name_prefilter_sql(rule)} AND {_not_covered_by_other_pass_sql(rule)}"
    return keep_duplicates(
        join_blocks(
            with_letter_counts(records), with_letter_counts(targets), candidate_filter
        ),
        rule,
    )


def most_common_variants(variants: DataFrame) -> DataFrame:
    """Return the variant with the most `members` in each block."""
    return first_per_group(variants, ["block"], [F.desc("members"), "variant"])


def _not_covered_by_other_pass_sql(rule: MatchRule) -> str:
    """Return a SQL predicate that excludes pairs covered by an earlier pass.

    A skewed block applies only its own tier, so an earlier pass covers a pair only if its tier is no stricter.
    """
    tiers = [tier for _, tier in rule.searches]
    return first_shared_key_sql(
        rule.search_keys,
        lambda earlier, later: tiers[earlier].is_as_lenient_as(tiers[later]),
    )


def _with_variant(
    entries: DataFrame, rule: MatchRule, keep_addresses: bool
) -> DataFrame:
    """Null out the columns that an entry's tier ignores and add a `variant` struct of the pass and compared columns."""
    passes_by_column: dict[str, list[str]] = {
        column: ["-1"] for column in rule.compared_columns
    }
    for pass_no, (key, tier) in enumerate(rule.searches):
        scored_columns = (
            ("name_match", "address_norm")
            if keep_addresses or tier.min_address
            else ("name_match",)
        )
        for column in {*key, *scored_columns}:
            passes_by_column[column].append(str(pass_no))
    masked_df = entries.withColumns(
        {
            name: F.expr(f"IF(pass_no IN ({', '.join(passes)}), {name}, NULL)")
            for name, passes in passes_by_column.items()
        }
    )
    return masked_df.withColumn("variant", F.struct("pass_no", *rule.compared_columns))

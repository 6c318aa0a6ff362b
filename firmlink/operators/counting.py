"""Count a business chain's duplicate pairs without enumerating them, even if no two branches are exact duplicates.

A tier that ignores the address compares only the name and a key. For a given key, rows that are equal on those columns
form one *variant*, so variants are compared and their sizes multiplied. Pairs that share several of the tier's keys
are handled by inclusion-exclusion: a pair sharing two keys is counted under each and subtracted under their
combination. The other tiers then add only the pairs that this tier does not match.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain, combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlink.operators.blocking import (
    build_block_entries,
    first_shared_key_sql,
    join_blocks,
)
from firmlink.operators.name_screen import (
    name_score_upper_bound_sql,
    with_letter_counts,
)
from firmlink.operators.pairs import HAS_NAME, classify_pairs, tier_condition_sql
from firmlink.rules import Key, MatchRule, Tier
from firmlink.scratch import materialize


def key_sets(keys: Sequence[Key]) -> tuple[tuple[Key, ...], ...]:
    """Return all non-empty subsets of the keys, smallest first."""
    return tuple(
        subset
        for size in range(1, len(keys) + 1)
        for subset in combinations(keys, size)
    )


def distinct_variants(entries: DataFrame) -> DataFrame:
    """Return one row per `variant` with its row count as `copies`, for results that are joined back to the entries."""
    variants = entries.groupBy("block", "variant").agg(F.count("*").alias("copies"))
    return materialize(variants).withColumn("row_id", F.xxhash64("variant"))


@dataclass(frozen=True)
class Counting:
    """The blocking passes for counting pairs: one per key set of the `by_name` tier, then those of the other tiers."""

    rule: MatchRule
    by_name: Tier | None
    key_sets: tuple[tuple[Key, ...], ...]

    @classmethod
    def of(cls, rule: MatchRule) -> "Counting":
        """Build the passes whose pairs, weighted by `sign`, sum to the rule's duplicate pair count."""
        by_name = next((tier for tier in rule.tiers if not tier.min_address), None)
        return cls(rule, by_name, key_sets(by_name.full_keys) if by_name else ())

    @property
    def keys(self) -> list[Key]:
        """The blocking key of each pass, indexed by `pass_no`."""
        merged_keys = [
            tuple(dict.fromkeys(chain(*key_set))) for key_set in self.key_sets
        ]
        return merged_keys + [
            key for key, tier in self.rule.searches if tier is not self.by_name
        ]

    def entries(self, df: DataFrame) -> DataFrame:
        """Return one entry per row and pass, with its `block` and a `variant` struct of the columns the pass compares."""
        variant_fields = []
        for column in self.rule.compared_columns:
            masked_passes = [
                n
                for n, key in enumerate(self.keys[: len(self.key_sets)])
                if column not in ("name_match", *key)
            ]
            variant_fields.append(
                F.when(~F.col("pass_no").isin(masked_passes), F.col(column)).alias(
                    column
                )
            )
        return build_block_entries(df, self.keys).withColumn(
            "variant", F.struct("pass_no", *variant_fields)
        )

    def candidates(
        self,
        records: DataFrame,
        targets: DataFrame,
        condition: str,
        prefilter: str = "true",
    ) -> DataFrame:
        """Pair rows that have `row_id`, `block` and `variant` columns, adding each pair's inclusion-exclusion `sign`."""
        sides = (
            with_letter_counts(side.select("*", "variant.*"))
            for side in (records, targets)
        )
        dedup_condition = first_shared_key_sql(
            self.keys, lambda earlier, _: earlier >= len(self.key_sets)
        )
        negative_passes = [
            pass_no
            for pass_no, key_set in enumerate(self.key_sets)
            if len(key_set) % 2 == 0
        ]
        sign = F.when(F.col("record.pass_no").isin(negative_passes), -1).otherwise(1)
        return join_blocks(
            *sides, f"({condition}) AND {dedup_condition}", prefilter
        ).withColumn("sign", sign)

    def duplicates(
        self, records: DataFrame, targets: DataFrame, condition: str = "true"
    ) -> DataFrame:
        """Return the `candidates` that represent duplicate pairs, with their `name_sim`."""
        named_sides = (
            side.filter(f"variant.{HAS_NAME}") for side in (records, targets)
        )
        prefilter = f"{name_score_upper_bound_sql(self.rule)} >= {min(tier.min_name for tier in self.rule.tiers)}D"
        matches_name_tier = (
            f"({tier_condition_sql(self.by_name) if self.by_name else 'false'}) IS TRUE"
        )
        classified = classify_pairs(
            self.candidates(*named_sides, condition, prefilter), self.rule
        )
        return classified.filter(
            f"tier IS NOT NULL AND ({matches_name_tier}) = (record.pass_no < {len(self.key_sets)})"
        )

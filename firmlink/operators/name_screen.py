"""Rule out unlike names inside the join, by an upper bound on their Jaro-Winkler score.

A filler phone number puts many unrelated firms into one block. Letters that one name has more often than the
other cannot be matched, which caps the score. That takes two bit counts and spares the scorer about nine in ten
such pairs, and it never rules out a pair that would have reached the threshold.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlink.functions.similarity import (
    MAX_PREFIX_LENGTH,
    PREFIX_BONUS_WEIGHT,
    jaro_winkler,
    letter_bitmask,
)
from firmlink.rules import MatchRule

LETTER_COUNTS = ("letters", "name_length", "initial")

_ROUNDING_MARGIN = 1e-12


def with_letter_counts(
    rows: DataFrame, text: str = "name_match", counts: Sequence[str] = LETTER_COUNTS
) -> DataFrame:
    """Add the `counts` of a text that `score_bound` reads. They are not computed in a plan that leaves it out."""
    column = F.col(text)
    return rows.withColumns(
        dict(
            zip(
                counts,
                (letter_bitmask(column), F.octet_length(column), F.ascii(column)),
            )
        )
    )


def score_upper_bound_sql(counts: Sequence[str] = LETTER_COUNTS) -> str:
    """SQL: a Jaro-Winkler score that the two texts of a pair with these `counts` cannot exceed."""
    letters, length, initial = counts
    most_matches = f"""least(record.{length} - bit_count(record.{letters} & ~target.{letters}),
                             target.{length} - bit_count(target.{letters} & ~record.{letters}))"""
    per_match = f"1D / greatest(record.{length}, 1) + 1D / greatest(target.{length}, 1)"
    most_bonus = f"IF(record.{initial} = target.{initial}, {MAX_PREFIX_LENGTH * PREFIX_BONUS_WEIGHT}D, 0)"
    return f"({1 + _ROUNDING_MARGIN}D - (2 - {most_matches} * ({per_match})) / 3 * (1 - {most_bonus}))"


def name_score_upper_bound_sql(rule: MatchRule) -> str:
    """SQL: a score that a pair's names cannot exceed. It is 1 if the rule has a similarity of its own."""
    return score_upper_bound_sql() if rule.similarity is jaro_winkler else "1D"


def score_with_pruning(text: str, counts: Sequence[str], minimum: float) -> Column:
    """The Jaro-Winkler score of a pair's two texts, or 0 where their `counts` show it to be below the minimum."""
    may_reach = F.expr(f"{score_upper_bound_sql(counts)} >= {minimum}D")
    sides = (
        F.when(may_reach, F.col(f"{side}.{text}")).otherwise("")
        for side in ("record", "target")
    )
    return jaro_winkler(*sides)


def name_prefilter_sql(rule: MatchRule) -> str:
    """SQL for a pair of entries of `rule.search_keys`: the names could reach the threshold of their pass."""
    thresholds = ", ".join(f"{tier.min_name}D" for _, tier in rule.searches)
    return f"{name_score_upper_bound_sql(rule)} >= array({thresholds})[record.pass_no]"

"""Pair records with their targets, score the pairs and tell the duplicates.

A record's targets are all master rows and all earlier records, duplicates included. The functions here
return one row per pair, so they serve results that list pairs. For verdicts see `best_match`, and for
counts of pairs see `copies`.
"""

from collections.abc import Callable, Sequence
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlink.functions.similarity import jaro_winkler
from firmlink.operators.blocking import (
    agree_on,
    build_block_entries,
    find_skewed_blocks,
    first_shared_key_sql,
    join_blocks,
)
from firmlink.operators.name_screen import name_prefilter_sql, with_letter_counts
from firmlink.operators.skew import lookup_join
from firmlink.operators.small_blocks import SIDE_FLAGS, combine_sides, pair_small_blocks
from firmlink.operators.tile_scores import ComparisonSpec, score_tiles
from firmlink.rules import DEFAULT_RULE, PASSES, Key, MatchRule, Tier
from firmlink.schemas import CRM, CROSS_FILE, WITHIN_FILE
from firmlink.scratch import Measured

HAS_NAME = "name_match <> ''"
_HAS_BLANK_NAME = "'' IN (record.name_match, target.name_match)"

TARGET_IS_EARLIER = """IF(target.source_file <=> record.source_file,
                          target.row_num < record.row_num,
                          target.source_file IS NULL OR target.source_file < record.source_file)"""

MATCHED_SIDE = f"""CASE WHEN target.source_file IS NULL THEN '{CRM}'
                        WHEN target.source_file <> record.source_file THEN '{CROSS_FILE}'
                        ELSE '{WITHIN_FILE}' END"""

PAIR_IDS = (
    "record.row_id AS record_key",
    f"{MATCHED_SIDE} AS matched_side",
    "target.row_id AS matched_id",
)

# A flag is null where a missing value leaves it open; a record without a street number matches no street.
EXACT_SIGNALS = {
    "zip": agree_on(PASSES["zip"]),
    "city": agree_on(PASSES["city"]),
    "street": f"nvl2(record.street_num, {agree_on(('street_num',))}, false)",
    "phone": agree_on(PASSES["phone"]),
    "domain": agree_on(PASSES["domain"]),
}

_DISPLAY_COLUMNS = (
    "source_file",
    "row_num",
    "company_name",
    "address_1",
    "city",
    "state",
    "zip",
)
_SCORE_SOURCE_COLUMNS = {"name_sim": "name_match", "addr_sim": "address_norm"}

# The values that `describe_pairs` reads of a record and of its target.
DESCRIPTION_COLUMNS = (
    ("row_id", *_DISPLAY_COLUMNS),
    ("row_id", "source_file", "company_name", "address_1"),
)


def pair_columns(keys: Sequence[Key]) -> tuple[str, ...]:
    """All that is needed of a staged row to find its pairs by these keys, classify them and describe them."""
    return tuple(
        dict.fromkeys(
            ("row_id", *_DISPLAY_COLUMNS, *DEFAULT_RULE.compared_columns, *chain(*keys))
        )
    )


def find_skewed_blocks_for_keys(
    records: DataFrame, targets: DataFrame, keys: Sequence[Key]
) -> Measured:
    """The crowded blocks of a search by these keys, for a caller that needs them for more than the search."""
    return find_skewed_blocks(
        build_block_entries(records, keys), build_block_entries(targets, keys)
    )


def generate_pairs(
    records: DataFrame,
    targets: DataFrame,
    keys: Sequence[Key],
    condition: str = TARGET_IS_EARLIER,
    screen: str = "true",
    crowded: Measured | None = None,
) -> DataFrame:
    """Every record and target that share one of the keys and meet the condition, once."""
    once = f"({condition}) AND {first_shared_key_sql(keys)}"
    return join_blocks(
        build_block_entries(records, keys),
        build_block_entries(targets, keys),
        once,
        screen,
        crowded,
    )


def with_scores(pairs: DataFrame, rule: MatchRule = DEFAULT_RULE) -> DataFrame:
    """Add `name_sim` and `addr_sim`. A score that nothing reads later is not computed."""
    sides = {
        score: (F.col(f"record.{text}"), F.col(f"target.{text}"))
        for score, text in _SCORE_SOURCE_COLUMNS.items()
    }
    return pairs.withColumns(
        {score: rule.similarity(*texts) for score, texts in sides.items()}
    )


def classify_pairs(pairs: DataFrame, rule: MatchRule = DEFAULT_RULE) -> DataFrame:
    """Add the scores and `tier`: the number of the first tier that holds, or null for a non-match."""
    return with_scores(pairs, rule).withColumn(
        "tier", F.expr(first_matching_tier_sql(rule))
    )


def tier_condition_sql(tier: Tier) -> str:
    """SQL: a scored pair satisfies the tier. Null if missing values leave that open."""
    minimums = {"name_sim": tier.min_name, "addr_sim": tier.min_address}
    reached = [
        f"{score} >= double('{minimum}')"
        for score, minimum in minimums.items()
        if minimum > 0
    ]
    return " AND ".join([f"({' OR '.join(map(agree_on, tier.full_keys))})", *reached])


def first_matching_tier_sql(rule: MatchRule, is_nameless: str = _HAS_BLANK_NAME) -> str:
    """SQL: the number of the first tier that a scored pair satisfies. Null if there is none or it `is_nameless`."""
    cases = (
        f"WHEN {tier_condition_sql(tier)} THEN {number}"
        for number, tier in enumerate(rule.tiers, start=1)
    )
    return f"CASE WHEN {is_nameless} THEN NULL {' '.join(cases)} END"


def keep_duplicates(pairs: DataFrame, rule: MatchRule = DEFAULT_RULE) -> DataFrame:
    """Score the pairs and keep those that the rule calls duplicates."""
    return classify_pairs(pairs, rule).filter("tier IS NOT NULL")


def duplicate_pairs(
    records: DataFrame,
    targets: DataFrame,
    rule: MatchRule = DEFAULT_RULE,
    condition: str = TARGET_IS_EARLIER,
    crowded: Measured | None = None,
) -> DataFrame:
    """Every duplicate pair. Blocks include the street number, so most candidates are never formed.

    All columns of the rows travel with them, so leave out those that nothing reads.
    """
    keys = rule.search_keys
    sides = combine_sides(records, targets).filter(HAS_NAME)
    once = f"({condition}) AND {first_shared_key_sql(keys)}"
    crowded = crowded or find_skewed_blocks_for_keys(
        *map(sides.where, SIDE_FLAGS), keys
    )
    pairs = pair_small_blocks(sides, keys, once, crowded)
    if crowded.rows:
        entries = with_letter_counts(
            lookup_join(
                build_block_entries(sides, keys), crowded, ["block"], "left_semi"
            )
        )
        tiled = join_blocks(
            *map(entries.where, SIDE_FLAGS), once, name_prefilter_sql(rule), crowded
        )
        packed = (
            F.struct(*(f"{side}.{column}" for column in ("pass_no", *sides.columns)))
            for side in pairs.columns
        )
        pairs = pairs.union(tiled.select(*packed))
    return keep_duplicates(pairs, rule)


def scored_candidates(
    records: DataFrame,
    targets: DataFrame,
    rule: MatchRule = DEFAULT_RULE,
    condition: str = TARGET_IS_EARLIER,
    crowded: Measured | None = None,
    shown: tuple[Sequence[str], Sequence[str]] | None = None,
) -> DataFrame:
    """Every candidate pair, classified, whether it is a duplicate or not, and whether a side `is_nameless`.

    Name as `shown` the columns of the record and of the target whose values will be read. Pairs are then formed where
    they are scored, which is several times faster, and the other match keys can only be tested for equality between
    the two sides. A condition or a similarity of the caller's own is an expression, and so needs the join.
    """
    if (
        shown is None
        or condition != TARGET_IS_EARLIER
        or rule.similarity is not jaro_winkler
    ):
        pairs = with_scores(
            generate_pairs(
                records, targets, rule.blocking_keys, condition, crowded=crowded
            ),
            rule,
        )
        pairs = pairs.withColumn("is_nameless", F.expr(f"({_HAS_BLANK_NAME}) IS TRUE"))
    else:
        equated = tuple(
            dict.fromkeys(chain(*rule.search_keys, *DEFAULT_RULE.search_keys))
        )
        wanted = ComparisonSpec(
            rule.blocking_keys, _SCORE_SOURCE_COLUMNS, equated, "name_match", shown
        )
        pairs = score_tiles(records, targets, wanted, crowded)
    return pairs.withColumn(
        "tier", F.expr(first_matching_tier_sql(rule, "is_nameless"))
    )


def find_incremental_pairs(
    find: Callable[..., DataFrame],
    added: DataFrame,
    stored: DataFrame,
    rule: MatchRule = DEFAULT_RULE,
) -> DataFrame:
    """The pairs that further rows bring: among themselves, and with stored rows before or after them.

    `find` is `duplicate_pairs` or `scored_candidates`.
    """
    added = added.withColumn("is_stored", F.lit(False))
    stored = stored.withColumn("is_stored", F.lit(True))
    once = f"(target.is_stored OR {TARGET_IS_EARLIER}) AND nvl(record.source_file, target.source_file) IS NOT NULL"
    return _orient_pairs(find(added, added.unionByName(stored), rule, once))


def describe_pairs(classified: DataFrame) -> DataFrame:
    """Classified pairs as flat rows: both sides as they were written, the scores and the exact signals."""
    record_key, matched_side, matched_id = PAIR_IDS
    return classified.selectExpr(
        record_key,
        *(f"record.{column}" for column in _DISPLAY_COLUMNS),
        matched_side,
        matched_id,
        "target.company_name AS matched_name",
        "target.address_1 AS matched_address",
        "name_sim",
        "addr_sim",
        *(f"{signal} AS {name}_match" for name, signal in EXACT_SIGNALS.items()),
        "nvl2(tier, 'duplicate', NULL) AS match_class",
    )


def _orient_pairs(pairs: DataFrame) -> DataFrame:
    """Let the two rows of a classified pair change places where the target is the later. The rule is symmetric."""
    return pairs.selectExpr(
        f"IF({TARGET_IS_EARLIER}, struct(record.*), struct(target.*)) AS record",
        f"IF({TARGET_IS_EARLIER}, struct(target.*), struct(record.*)) AS target",
        "name_sim",
        "addr_sim",
        "tier",
    )

"""Select each record's best match and derive its match status."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlink.operators.contenders import (
    MatchPreference,
    find_top_candidate_pairs,
    score_desc_sql,
)
from firmlink.operators.pairs import PAIR_IDS
from firmlink.operators.ranking import first_per_group
from firmlink.operators.staging import IS_RECORD, ROW_ORDER, as_records
from firmlink.rules import DEFAULT_RULE, MatchRule
from firmlink.schemas import NEW, STATUS_BY_SIDE

MATCH_COLUMNS = ("record_key", "matched_side", "matched_id", "matched_name", "name_sim")


def select_best_match(*matches: DataFrame) -> DataFrame:
    """Union the match DataFrames and return the best row of `MATCH_COLUMNS` for each record.

    Master matches rank first, then matches in another list, then matches in the record's own list. Ties are
    broken by highest name similarity, then by lexicographically smallest id.
    """
    order_by = ["matched_side", F.expr(score_desc_sql("name_sim")), "matched_id"]
    candidates = reduce(DataFrame.union, (df.select(*MATCH_COLUMNS) for df in matches))
    return first_per_group(candidates, ["record_key"], order_by)


def find_top_match_candidates(
    records: DataFrame, targets: DataFrame, rule: MatchRule = DEFAULT_RULE
) -> DataFrame:
    """Return a few candidates per matched record, including its best match. Both inputs are read multiple times."""
    pairs = find_top_candidate_pairs(
        records, targets, rule, MatchPreference(scores=("name_sim",))
    )
    row_order_columns = (f"record.{column}" for column in ROW_ORDER)
    return pairs.selectExpr(
        *PAIR_IDS, "target.company_name AS matched_name", "name_sim", *row_order_columns
    )


def find_best_matches(
    records: DataFrame, targets: DataFrame, rule: MatchRule = DEFAULT_RULE
) -> DataFrame:
    """Return the best match for each record that has one. Both inputs are staged rows and are read multiple times."""
    return select_best_match(find_top_match_candidates(records, targets, rule))


def status_sql(side_column: str) -> str:
    """Build a SQL expression that maps the side of a record's best match to its status. Unmatched records are new."""
    cases = " ".join(
        f"WHEN '{side}' THEN '{status}'" for side, status in STATUS_BY_SIDE.items()
    )
    return f"CASE {side_column} {cases} ELSE '{NEW}' END"


def with_status(records: DataFrame, best_matches: DataFrame) -> DataFrame:
    """Add each record's best match and its `status`."""
    return records.join(best_matches, "record_key", "left").withColumn(
        "status", F.expr(status_sql("matched_side"))
    )


def classify_records(rows: DataFrame, rule: MatchRule = DEFAULT_RULE) -> DataFrame:
    """Return every record in the staged rows with its best match and `status`."""
    return with_status(
        as_records(rows), find_best_matches(rows.filter(IS_RECORD), rows, rule)
    )


def find_new_records(rows: DataFrame, rule: MatchRule = DEFAULT_RULE) -> DataFrame:
    """Return the unmatched records in the staged rows, keeping the staging schema."""
    matched_row_ids = (
        find_top_candidate_pairs(rows.filter(IS_RECORD), rows, rule, MatchPreference())
        .select("record.row_id")
        .distinct()
    )
    return rows.filter(IS_RECORD).join(matched_row_ids, "row_id", "left_anti")

"""Build the five published tables and the master-only dimension."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlink import settings
from firmlink.functions.display import format_phone, join_address_lines, source_label
from firmlink.functions.normalize import collapse_spaces, trim_spaces, upper_case
from firmlink.operators.best_match import find_new_records, status_sql
from firmlink.operators.blocking import build_block_entries
from firmlink.operators.contenders import score_desc_sql
from firmlink.operators.ranking import number_rows
from firmlink.operators.record_order import RecordRanges, number_in_record_order
from firmlink.operators.skew import lookup_join, with_duplicate_flag
from firmlink.operators.staging import IS_MASTER, ROW_ORDER, as_records
from firmlink.rules import DEFAULT_RULE, Key, MatchRule
from firmlink.schemas import (
    LANDING_COLUMNS,
    LIST_FIELDS,
    LIST_SUFFIX,
    MASTER_COLUMNS,
    MASTER_SOURCE,
    NEW,
)
from firmlink.scratch import Measured, store

IS_NEW = f"status = '{NEW}'"

# Extra columns the duplicate report must keep so that record statuses can be derived from it.
RANKING_COLUMNS = ("row_num", "matched_side", "name_sim", "confirmed")

_RECORD_COLUMNS = ("record_key", "source_file", *LIST_FIELDS, "phone10")
_MATCH_RANK_ORDER = (
    "NOT confirmed",
    "matched_side",
    score_desc_sql("name_sim"),
    "matched_id",
)
_VIEW_SALT_BUCKETS = 4096


def build_duplicate_report(
    described_pairs: DataFrame, *extra_columns: str
) -> DataFrame:
    """Project duplicate pairs to the report schema, rounding scores to three decimals."""
    return described_pairs.selectExpr(
        "record_key",
        "source_file",
        "company_name",
        "address_1",
        "city",
        "state",
        "zip",
        "matched_id",
        "matched_name",
        "matched_address",
        f"{_round_score_sql('name_sim')} AS name_similarity",
        f"{_round_score_sql('addr_sim')} AS address_similarity",
        "phone_match",
        "domain_match",
        "match_class",
        *extra_columns,
    )


def compute_balanced_ranges(
    records: DataFrame, keys: Sequence[Key], skewed_blocks: Measured
) -> RecordRanges:
    """Compute record ranges that distribute the staged records' pairs evenly, before any pairs are generated.

    A record in a skewed block is weighted by half the block size, its expected number of pairs.
    """
    if not skewed_blocks.rows:
        return RecordRanges.of(records)
    weight = (
        f"target_stripes * {settings.block_limit(records.sparkSession)} DIV 2 AS weight"
    )
    skewed_entries = lookup_join(
        build_block_entries(records, keys), skewed_blocks, ["block"], "inner"
    )
    return RecordRanges.of(records, skewed_entries.selectExpr(*ROW_ORDER, weight))


def build_ordered_statuses(
    staged: DataFrame, matches: DataFrame, ranges: RecordRanges
) -> DataFrame:
    """Return the match status and `row_num` of every staged record, in record order.

    `matches` must have the `RANKING_COLUMNS` and may have any number of rows per record: each map task keeps only its
    best match per record before the shuffle. A confirmed match outranks all others.
    """
    rank_exprs = (
        f"{key} AS rank_{i}" if key not in matches.columns else key
        for i, key in enumerate(_MATCH_RANK_ORDER)
    )
    records = as_records(staged).select(*_RECORD_COLUMNS, "row_num")
    with_best_match = ranges.sort_with_least(
        records, matches.selectExpr(*ROW_ORDER, *rank_exprs, "matched_name")
    )
    status_columns = (
        f"{status_sql('matched_side')} AS status",
        "matched_id",
        "matched_name",
    )
    return with_best_match.selectExpr(*_RECORD_COLUMNS, *status_columns, "row_num")


def get_max_master_id(staged: DataFrame) -> int:
    """Return the highest master id, after which imported companies are numbered, or 0 if no master rows are staged."""
    return staged.filter(IS_MASTER).selectExpr("coalesce(max(row_num), 0)").first()[0]


def assign_new_company_ids(ordered_statuses: DataFrame, last_id: int) -> DataFrame:
    """Return the new records with consecutive `company_id` values, assigned in record order after `last_id`."""
    return number_rows(ordered_statuses.filter(IS_NEW), "company_id", after=last_id)


def insert_set(statuses: DataFrame, last_id: int) -> DataFrame:
    """Convert the new records in stored `statuses` to companies with `row_num`. Ids follow `last_id` in record order."""
    return as_companies(
        number_in_record_order(statuses.filter(IS_NEW), "company_id", after=last_id),
        "row_num",
    )


def build_new_companies(staged: DataFrame, rule: MatchRule = DEFAULT_RULE) -> DataFrame:
    """Build the insert set directly from staged rows, for callers that do not need record statuses."""
    records = store(
        as_records(find_new_records(staged, rule)).select(
            "record_key", *LANDING_COLUMNS
        )
    )
    return as_companies(
        number_in_record_order(records, "company_id", after=get_max_master_id(staged))
    )


def as_companies(records: DataFrame, *extra_columns: str) -> DataFrame:
    """Project records that have a `company_id` to the master schema, plus source lineage columns."""
    return records.select(
        "company_id",
        "company_name",
        join_address_lines(
            F.col("address_1"), F.col("address_2"), F.col("address_3")
        ).alias("address"),
        "city",
        "state",
        "zip",
        F.expr("primary_phone_number AS phone_number"),
        "website",
        F.expr("string(NULL) AS primary_contact"),
        "source_file",
        F.expr("record_key AS source_record_key"),
        *extra_columns,
    )


def with_company_ids(statuses: DataFrame, inserts: DataFrame) -> DataFrame:
    """Add the `company_id` under which each record was imported, or null for duplicates."""
    return statuses.join(
        inserts.selectExpr("source_record_key AS record_key", "company_id"),
        "record_key",
        "left",
    )


def build_dimension_rows(master: DataFrame, inserts: DataFrame) -> DataFrame:
    """Union master and imported companies into dimension rows."""
    return as_dimension(master.unionByName(inserts, allowMissingColumns=True))


def as_dimension(companies: DataFrame) -> DataFrame:
    """Project companies to the dimension schema, adding `source`. Only the phone number is reformatted."""
    display_columns = {
        "phone_number": format_phone(F.col("phone_number")),
        "source": source_label(F.col("source_file")),
    }
    return companies.withColumns(display_columns).select(
        *MASTER_COLUMNS, "source", "source_record_key"
    )


def naive_import(
    staged: DataFrame, *extra_columns: str, row_count: int | None = None
) -> DataFrame:
    """Return all staged rows without deduplication, flagging those that share a name with another row.

    Callers that will read every column can pass `row_count` to reduce disk usage.
    """
    base_columns = (
        "company_name",
        "address_1",
        "city",
        "state",
        "zip",
        "primary_phone_number",
        "source_file",
        "name_match",
    )
    projected = staged.select(*dict.fromkeys(("row_id", *base_columns, *extra_columns)))
    return with_duplicate_flag(projected, "name_match", "in_cluster", row_count).select(
        "company_name",
        F.expr("address_1 AS address"),
        "city",
        "state",
        "zip",
        F.expr("primary_phone_number AS phone_number"),
        source_label(F.col("source_file")).alias("source"),
        F.expr("name_match AS cluster_key"),
        "in_cluster",
        *extra_columns,
    )


def naive_import_sql(staged_table: str) -> str:
    """Return the SQL equivalent of `naive_import` over a staged table with `run_timestamp`, for a catalog view.

    Every row has a matching count. The left join is used only so Spark can eliminate it when `in_cluster` is not read.
    """
    salted = f"(SELECT *, pmod(xxhash64(row_id), {_VIEW_SALT_BUCKETS}) AS salt FROM {staged_table})"
    return f"""
        SELECT company_name, address_1 AS address, city, state, zip, primary_phone_number AS phone_number,
               nvl(source_file || '{LIST_SUFFIX}', '{MASTER_SOURCE}') AS source, name_match AS cluster_key,
               namesakes > 1 AS in_cluster, run_timestamp
        FROM {salted}
        LEFT JOIN (SELECT name_match, salt, sum(count(*)) OVER (PARTITION BY name_match) AS namesakes
                   FROM {salted} GROUP BY name_match, salt) USING (name_match, salt)"""


def clean_master(master: DataFrame) -> DataFrame:
    """Collapse spaces in the master's name and address, trim city, state and zip, and uppercase the state."""
    return master.withColumns(
        {
            "company_name": collapse_spaces(F.col("company_name")),
            "address": collapse_spaces(F.col("address")),
            "city": trim_spaces(F.col("city")),
            "state": upper_case(trim_spaces(F.col("state"))),
            "zip": trim_spaces(F.col("zip")),
        }
    )


def _round_score_sql(score: str) -> str:
    """Return SQL that rounds half up to three decimals, with an epsilon to absorb floating-point error."""
    return f"floor(({score} + 1e-12) * 1000 + 0.5D) / 1000"

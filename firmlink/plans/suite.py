"""The suite of nineteen data quality checks run on a build."""

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from firmlink.functions.display import source_label
from firmlink.operators.changes import TableChange
from firmlink.operators.checks import (
    Check,
    CheckReport,
    accepted_values,
    failure_counts,
    find_violations,
    find_possible_duplicates,
    not_null,
    primary_key,
    update_violations,
)
from firmlink.operators.staging import IS_MASTER, IS_RECORD
from firmlink.plans import catalog
from firmlink.schemas import STATUSES
from firmlink.scratch import create_small_df
from firmlink.sources.warehouse import Update, Warehouse

logger = logging.getLogger(__name__)

_ALIASES_TABLE = "company_name_aliases"

# A row with a blank name never matches, so every duplicate of it would be imported.
MATCH_KEYS_PRESENT = Check(
    "match_keys_present",
    "staged_rows",
    "name_match",
    "row_id",
    "coalesce(name_match, '') = ''",
    counts_rows=True,
)

# A pair must appear only once, even if it shares all four blocking keys (zip, city, phone and domain).
UNIQUE_PAIRS = Check(
    "unique_candidate_pairs",
    "pairs",
    "record_key",
    "concat(record_key, ' / ', matched_id)",
    "true",
    tolerated=1,
)

MASTER_CHECKS = primary_key("stage_master", "company_id", "company_name")
RECORD_CHECKS = primary_key("stage_incoming", "record_key", "source_file")
RECORD_STATUS_CHECKS = (
    *primary_key("record_status", "record_key", "source_file"),
    not_null("record_status", "status", "record_key"),
    accepted_values("record_status", "status", STATUSES),
)
INSERT_ID_CHECKS = primary_key("insert_set", "company_id", "source_record_key")
INSERT_NAME_CHECK = not_null("insert_set", "company_name", "source_record_key")
DIMENSION_CHECKS = primary_key("dim_company", "company_id")

SUITE = (
    *primary_key(_ALIASES_TABLE, "alias", "canonical_name"),
    *(check.within("staged_rows", IS_MASTER) for check in MASTER_CHECKS),
    *(check.within("staged_rows", IS_RECORD) for check in RECORD_CHECKS),
    MATCH_KEYS_PRESENT,
    UNIQUE_PAIRS,
    *RECORD_STATUS_CHECKS,
    *INSERT_ID_CHECKS,
    INSERT_NAME_CHECK,
    *DIMENSION_CHECKS,
    not_null(
        "naive_import", "company_name", "concat_ws(': ', source, address_1)"
    ).within("staged_rows"),
    not_null("naive_import", "source", "company_name").within("staged_rows"),
)

_RESULT_SCHEMA = "check_name string, failures bigint, passed boolean"
_VIOLATIONS_CURRENT_MARKER = "offenders are current"


def run_suite(warehouse: Warehouse, aliases_df: DataFrame) -> CheckReport:
    """Validate every row of the published build and overwrite the stored results and violations."""
    with warehouse.update("checks") as update:
        write_results(update, report := check_all(update, aliases_df))
    return report


def check_all(update: Update, aliases_df: DataFrame) -> CheckReport:
    """Validate every row of a build and store the violations, partitioned by check."""
    tables = {
        name: _with_check_columns(table, update.read(table))
        for name, table in _relation_names(update).items()
    }
    if update.has(catalog.SCORED_PAIRS):
        tables["pairs"] = find_possible_duplicates(tables["pairs"], UNIQUE_PAIRS)
    row_count = sum(map(update.size, _relation_names(update).values()))
    return _store_violations(
        update, find_violations(tables | {_ALIASES_TABLE: aliases_df}, SUITE, row_count)
    )


def check_changes(
    update: Update, aliases_df: DataFrame, aliases_changed: bool = False
) -> CheckReport:
    """Validate an amended build incrementally, using the stored violations and the rows that the update changed.

    The result is the same as that of `check_all`, which is the fallback when the stored violations are stale.
    """
    if not update.warehouse.note(_VIOLATIONS_CURRENT_MARKER):
        return check_all(update, aliases_df)
    changes = {
        name: TableChange(
            *(
                None if df is None else _with_check_columns(table, df)
                for df in change[:3]
            ),
            change.added_rows,
        )
        for name, table in _relation_names(update).items()
        if (change := update.change(table))
    }
    violations_df = update_violations(
        update.read(catalog.CHECK_FAILURES), changes, SUITE
    )
    if aliases_changed:
        alias_violations_df = find_violations({_ALIASES_TABLE: aliases_df}, SUITE)
        violations_df = violations_df.filter(
            F.col("table_name") != _ALIASES_TABLE
        ).unionByName(alias_violations_df)
    return _store_violations(update, violations_df)


def write_results(update: Update, report: CheckReport) -> None:
    """Write one result row per check and log the pass and fail counts."""
    results = [(name, count, count == 0) for name, count in report.failures.items()]
    update.replace(
        catalog.CHECK_RESULTS,
        create_small_df(update.warehouse.spark, results, _RESULT_SCHEMA).coalesce(1),
    )
    level = logging.WARNING if report.failed else logging.INFO
    logger.log(
        level,
        "%d checks passed, %d failed: %s",
        len(report.passed),
        len(report.failed),
        report.failed,
    )


def publish_check_results(aborted_update: Update, report: CheckReport) -> None:
    """Publish the check results and violations of an aborted build. The next build then runs a full validation."""
    with aborted_update.warehouse.update("checks") as update:
        update.tables[catalog.CHECK_FAILURES] = aborted_update.tables[
            catalog.CHECK_FAILURES
        ]
        update.notes[_VIOLATIONS_CURRENT_MARKER] = False
        write_results(update, report)


def _relation_names(update: Update) -> dict[str, str]:
    """Map the relation names used by the checks to warehouse table names."""
    return {
        "staged_rows": catalog.STAGED_ROWS,
        "pairs": (
            catalog.SCORED_PAIRS
            if update.has(catalog.SCORED_PAIRS)
            else catalog.DUPLICATE_REPORT
        ),
        "record_status": catalog.RECORD_STATUS,
        "insert_set": catalog.INSERT_SET,
        "dim_company": catalog.DIMENSION,
    }


def _with_check_columns(table: str, df: DataFrame) -> DataFrame:
    """Add the columns that the master, record and naive import checks expect. Only applies to staged rows."""
    if table != catalog.STAGED_ROWS:
        return df
    source = source_label(F.col("source_file"))
    return df.withColumns(
        {
            "company_id": F.col("row_num"),
            "record_key": F.col("row_id"),
            "source": source,
        }
    )


def _store_violations(update: Update, violations_df: DataFrame) -> CheckReport:
    observation = Observation()
    observed_df = violations_df.observe(observation, *failure_counts(SUITE))
    update.replace(
        catalog.CHECK_FAILURES, observed_df, catalog.layout(catalog.CHECK_FAILURES)
    )
    update.notes[_VIOLATIONS_CURRENT_MARKER] = True
    metrics = observation.get
    return CheckReport({check.name: metrics[check.name] for check in SUITE})

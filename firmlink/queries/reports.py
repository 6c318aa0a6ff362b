"""Metrics, previews and searches for import operators and list buyers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlink.operators import audit, copies, deliverables, deliveries, summaries
from firmlink.operators.best_match import classify_records
from firmlink.operators.ranking import with_position
from firmlink.operators.staging import IS_RECORD, as_master, stage
from firmlink.plans import runs
from firmlink.queries.common import create_warehouse, read_staged_keys, staged_rows
from firmlink.sources.tables import read_inputs, read_table

SAVED_SEARCHES = (" Willow ", "LLC 1", "")


def import_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an import's summary metrics without writing its tables or enumerating its pairs."""
    return copies.import_totals(stage(read_inputs(spark, data_dir)))


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records by match status."""
    return summaries.status_counts(classify_records(read_staged_keys(spark, data_dir)))


def list_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each list's new records and its duplicates by type."""
    return summaries.list_scorecard(classify_records(read_staged_keys(spark, data_dir)))


def list_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each list's overlap with the master, each earlier list and itself, to detect resold lists."""
    return copies.list_overlap(stage(read_inputs(spark, data_dir)))


def load_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the companies added and duplicates blocked by each delivery, in arrival order."""
    metric_columns = (
        "records_processed",
        "duplicates_blocked",
        "companies_total",
        "companies_added",
        "duplicates_added",
    )
    return (
        _replay_runs(spark, data_dir)
        .filter("run_seq > 0")
        .select("run_seq", "source_file", *metric_columns)
    )


def run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last twelve run history entries after a reset followed by one run per delivery."""
    entries_df = _replay_runs(spark, data_dir).select(
        "run_seq",
        F.when(F.col("run_seq") == 0, runs.RESET)
        .otherwise(runs.LOAD_NEXT)
        .alias("run_action"),
        F.col("source_file").alias("loaded_file"),
        "added",
        "companies_total",
    )
    with create_warehouse(spark).update() as update:
        return runs.append_history(update, entries_df, start_over=True).select(
            *entries_df.columns
        )


def late_list_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the statuses and company ids that the latest delivery changed because it sorts before earlier lists."""
    late_list = deliveries.get_latest_delivery(
        read_table(spark, data_dir, "list_deliveries")
    )
    return deliveries.find_changes_from_list(
        read_staged_keys(spark, data_dir), late_list
    )


def search_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the companies in the dimension that match each saved search."""
    staged_df = staged_rows(spark, data_dir)
    dimension_df = deliverables.build_dimension_rows(
        as_master(staged_df), deliverables.build_new_companies(staged_df)
    )
    results_df = summaries.search(dimension_df, SAVED_SEARCHES)
    return results_df.select(
        "search_no", "company_id", *summaries.SEARCHED_FIELDS, "source"
    )


def sample_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic preview of the naive import: its first 120 rows, ordered by all columns."""
    return summaries.preview(deliverables.naive_import(staged_rows(spark, data_dir)))


def sorted_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full naive import with a sort position that groups rows by name, master rows first."""
    naive_df = deliverables.naive_import(
        staged_rows(spark, data_dir), "row_id", "source_file", "row_num"
    )
    output_columns = ("row_id", "company_name", "source", "cluster_key", "in_cluster")
    projected_df = naive_df.selectExpr(
        *output_columns, f"{IS_RECORD} AS is_record", "row_num"
    )
    sort_columns = ["cluster_key", "is_record", "source", "row_num"]
    return with_position(projected_df, sort_columns, "sort_position").select(
        "sort_position", *output_columns
    )


def latest_audit_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 200 most recent rows of the build audit."""
    return audit.get_latest_audit_rows(read_table(spark, data_dir, "build_audit"))


def audit_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each table's last load time, row count and change in row count."""
    return audit.summarize_table_freshness(read_table(spark, data_dir, "build_audit"))


def _replay_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return deliveries.replay_deliveries(
        read_staged_keys(spark, data_dir),
        read_table(spark, data_dir, "list_deliveries"),
    )

"""Queries over the audit log, which stores one row count per published table and build."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlink.operators.ranking import top_rows, with_position

DEFAULT_AUDIT_LIMIT = 200


def get_latest_audit_rows(
    audit: DataFrame, limit: int = DEFAULT_AUDIT_LIMIT
) -> DataFrame:
    """Return the latest audit entries, newest first."""
    return top_rows(
        audit, [F.desc("loaded_at"), "model_name", "invocation_id", "row_count"], limit
    )


def summarize_table_freshness(audit: DataFrame) -> DataFrame:
    """Return each table's load count, last load time, latest row count and delta, and number of row count decreases.

    All entries belong to a handful of tables, so a window partitioned by table would be skewed. Each entry is
    joined to its predecessor by position instead.
    """
    entries = with_position(
        audit.distinct(),
        ["model_name", "loaded_at", "invocation_id", "row_count"],
        "position",
    )
    previous = entries.selectExpr(
        "model_name", "position + 1 AS position", "row_count AS previous_count"
    )
    with_previous = entries.join(previous, ["position", "model_name"], "left")
    return with_previous.groupBy("model_name").agg(
        F.expr("count(*) AS loads"),
        F.expr("max(loaded_at) AS last_loaded_at"),
        F.expr("max_by(row_count, position) AS last_row_count"),
        F.expr("max_by(row_count - previous_count, position) AS last_change"),
        F.expr("count_if(row_count < previous_count) AS shrinks"),
    )

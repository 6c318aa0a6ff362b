"""Analyze how the arrival order of source files affected the import."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmlink.operators import deliverables
from firmlink.operators.best_match import find_best_matches, with_status
from firmlink.operators.blocking import filter_by_shared_block
from firmlink.operators.contenders import MatchPreference, find_top_candidate_pairs
from firmlink.operators.ranking import sort_rows, with_position
from firmlink.operators.skew import lookup_join
from firmlink.operators.staging import IS_MASTER, IS_RECORD, ROW_ORDER, as_records
from firmlink.rules import DEFAULT_RULE, MatchRule
from firmlink.schemas import CRM
from firmlink.scratch import materialize, create_small_df

_OUTCOME_COLUMNS = ("status", "matched_id", "company_id")


def replay_deliveries(
    rows: DataFrame, deliveries: DataFrame, rule: MatchRule = DEFAULT_RULE
) -> DataFrame:
    """Simulate loading one source file per run, in arrival order, and return the totals after each run.

    Run 0 contains only the master data. Matching is done once rather than once per run: a record counts as a
    duplicate from the first run in which both it and any of its matches are loaded.
    """
    runs = with_position(deliveries, ["arrived_at", "source_file"], "run_seq").select(
        "source_file", "run_seq"
    )
    loaded = (
        lookup_join(rows, runs, ["source_file"])
        .filter(f"{IS_MASTER} OR run_seq IS NOT NULL")
        .fillna(0, ["run_seq"])
    )
    pairs = find_top_candidate_pairs(
        loaded.filter(IS_RECORD), loaded, rule, MatchPreference(tie_break="run_seq")
    )
    duplicates = pairs.groupBy(
        "record.row_id", F.expr("record.run_seq AS own_run")
    ).agg(F.expr("min(greatest(record.run_seq, target.run_seq)) AS run_seq"))

    all_runs = runs.union(
        create_small_df(
            rows.sparkSession, [(None, 0)], "source_file string, run_seq bigint"
        )
    )
    row_counts = loaded.groupBy("run_seq").agg(
        F.expr("count(*) AS rows"), F.expr(f"count_if({IS_RECORD}) AS records")
    )
    duplicate_counts = duplicates.groupBy("run_seq").agg(
        F.expr("count(*) AS duplicates_added"),
        F.expr("count_if(own_run = run_seq) AS blocked_on_arrival"),
    )
    return _running_totals(
        all_runs.join(row_counts, "run_seq", "left")
        .join(duplicate_counts, "run_seq", "left")
        .fillna(0)
    )


def get_latest_delivery(deliveries: DataFrame) -> str | None:
    """Return the most recently delivered source file, or None if there are no deliveries."""
    return deliveries.selectExpr(
        "max(struct(arrived_at, source_file)).source_file"
    ).first()[0]


def find_changes_from_list(
    rows: DataFrame, late_file: str | None, rule: MatchRule = DEFAULT_RULE
) -> DataFrame:
    """Return the records of other source files whose status, match or company id changes when `late_file` is added.

    Only records whose best match is in that file had a different match result before, so only those are rematched.
    """
    is_late = F.col("source_file").eqNullSafe(late_file) & F.expr(IS_RECORD)
    prior_rows = rows.filter(~is_late)
    best_matches = materialize(find_best_matches(rows.filter(IS_RECORD), rows, rule))
    matched_file = F.regexp_replace("matched_id", r"-[0-9]+\z", "")
    matches_late_file = matched_file.eqNullSafe(late_file) & (
        F.col("matched_side") != CRM
    )

    affected_ids = best_matches.filter(matches_late_file).selectExpr(
        "record_key AS row_id"
    )
    affected = materialize(prior_rows.join(affected_ids, "row_id", "left_semi"))
    rematched = find_best_matches(
        affected,
        materialize(filter_by_shared_block(prior_rows, affected, rule.search_keys)),
        rule,
    )
    max_master_id = deliverables.get_max_master_id(rows)
    old = _compute_outcomes(
        prior_rows,
        best_matches.filter(~matches_late_file).unionByName(rematched),
        max_master_id,
        "old",
    )
    new = _compute_outcomes(rows, best_matches, max_master_id, "new")
    output_exprs = (
        f"{version}.{field} AS {version}_{field}"
        for field in _OUTCOME_COLUMNS
        for version in ("old", "new")
    )
    return (
        old.join(new, "record_key")
        .filter("old <> new")
        .selectExpr("record_key", *output_exprs)
    )


def _running_totals(run_counts: DataFrame) -> DataFrame:
    """Compute cumulative totals. The unpartitioned window is safe because there is only one row per run."""
    run_window = Window.orderBy("run_seq")
    totals = run_counts.select(
        "run_seq",
        "source_file",
        "duplicates_added",
        F.expr("records - blocked_on_arrival AS added"),
        F.sum("records").over(run_window).alias("records_processed"),
        F.sum("duplicates_added").over(run_window).alias("duplicates_blocked"),
        F.expr("sum(rows - duplicates_added)")
        .over(run_window)
        .alias("companies_built"),
    )
    # Rows are never deleted from the dimension table, so its size is the running maximum of the build sizes.
    with_total = totals.withColumn(
        "companies_total", F.max("companies_built").over(run_window)
    ).drop("companies_built")
    return with_total.withColumn(
        "companies_added",
        F.col("companies_total") - F.lag("companies_total").over(run_window),
    )


def _compute_outcomes(
    rows: DataFrame, best_matches: DataFrame, max_master_id: int, alias: str
) -> DataFrame:
    statuses = with_status(as_records(rows), best_matches).select(
        "record_key", *ROW_ORDER, "status", "matched_id"
    )
    sorted_df = sort_rows(statuses, ROW_ORDER)
    rejected = sorted_df.filter(f"NOT {deliverables.IS_NEW}")
    outcomes = deliverables.assign_new_company_ids(
        sorted_df, max_master_id
    ).unionByName(rejected, allowMissingColumns=True)
    return outcomes.select("record_key", F.struct(*_OUTCOME_COLUMNS).alias(alias))

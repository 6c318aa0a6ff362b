"""Full builds from the landed lists, and upserts into the resulting tables."""

import uuid
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlink.operators import deliverables
from firmlink.operators.checks import ChecksFailed, primary_key, require
from firmlink.operators.skew import anti_join_by_key
from firmlink.operators.staging import IS_MASTER
from firmlink.operators.versions import apply_versions, latest_versions
from firmlink.plans import catalog, loads, suite, upkeep
from firmlink.plans.amend import extend_build
from firmlink.plans.build import BuildOptions, BuildResult, run_build, drop_blank_names
from firmlink.plans.export import (
    build_relations,
    count_exported,
    describe_export,
    export_relations,
    export_report,
)
from firmlink.plans.published import explain_matches, reconcile, with_review_effects
from firmlink.plans.runs import Run
from firmlink.queries.common import (
    create_built_warehouse,
    read_dimension,
    create_warehouse,
    publish,
    read_record_outcomes,
    split_off_last_list,
)
from firmlink.schemas import MASTER_COLUMNS
from firmlink.scratch import new_scratch_path, create_small_df
from firmlink.sources.tables import read_inputs, read_table
from firmlink.sources.warehouse import Warehouse

STEWARD_TABLES = (catalog.INSERT_SET, "stg_purchased_company", "company_name_aliases")


def import_company_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full build and return the company dimension: the master rows plus all new records."""
    return read_dimension(create_built_warehouse(spark, data_dir))


def published_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each of the five tables that a build publishes."""
    result = run_build(create_warehouse(spark), read_inputs(spark, data_dir))
    return create_small_df(
        spark, list(result.row_counts.items()), "table_name string, row_count bigint"
    )


def rerun_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the build twice on one warehouse and return the audit table, which shows that the build is idempotent."""
    warehouse = create_warehouse(spark)
    inputs = read_inputs(spark, data_dir)
    for invocation_id in ("run-1", "run-2"):
        run_build(warehouse, inputs, run=Run(invocation_id))
    return warehouse.read(catalog.AUDIT).select(
        "invocation_id", "model_name", "row_count", "loaded_at"
    )


def gated_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempt a strict build on the raw inputs, then again with blank names dropped. Return one row per attempt."""
    warehouse = create_warehouse(spark)
    inputs = read_inputs(spark, data_dir)
    outcomes = []
    for attempt, attempt_inputs in enumerate(
        (inputs, drop_blank_names(inputs)), start=1
    ):
        try:
            report = run_build(
                warehouse, attempt_inputs, BuildOptions(strict=True)
            ).checks
        except ChecksFailed as exc:
            report = exc.report
        company_count = (
            read_dimension(warehouse).count() if warehouse.has(catalog.DIMENSION) else 0
        )
        outcomes.append(
            (
                attempt,
                report.failures[suite.MATCH_KEYS_PRESENT.name],
                not report.failed,
                company_count,
            )
        )
    return create_small_df(
        spark,
        outcomes,
        "attempt int, blank_names bigint, published boolean, companies_total bigint",
    )


def import_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine records with blank names, import the rest, and return the outcome of every record."""
    warehouse = create_built_warehouse(spark, data_dir, BuildOptions(quarantine=True))
    quarantined_df = warehouse.read(catalog.QUARANTINE).selectExpr(
        "record_key", "'quarantined' AS status"
    )
    return (
        read_record_outcomes(warehouse)
        .drop("company_name")
        .unionByName(quarantined_df, allowMissingColumns=True)
    )


def rows_added_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build without the last list by name, load that list incrementally, and return the companies that it added."""
    warehouse = create_warehouse(spark)
    before_df = _build_in_two_loads(warehouse, data_dir).tables[catalog.DIMENSION]
    return anti_join_by_key(read_dimension(warehouse), before_df, "company_id")


def import_with_postal_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build with zip, city and state standardized by the postal directory. Return each row's keys and outcome."""
    options = BuildOptions(
        postal_directory=read_table(spark, data_dir, "postal_directory")
    )
    warehouse = create_built_warehouse(spark, data_dir, options)
    outcomes_df = read_record_outcomes(warehouse).withColumnRenamed(
        "record_key", "row_id"
    )
    joined_df = warehouse.read(catalog.STAGED_ROWS).join(outcomes_df, "row_id", "left")
    company_id = f"IF({IS_MASTER}, row_num, company_id) AS company_id"
    return joined_df.selectExpr(
        "row_id",
        "range_id",
        "zip5",
        "city_norm",
        "state_norm",
        "status",
        "matched_id",
        company_id,
    )


def publish_named_tables(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> DataFrame:
    """Publish two loads to a catalog namespace (a new one by default) and reconcile them from a separate session."""
    namespace = namespace or f"firmlink_{uuid.uuid4().hex}"
    _build_in_two_loads(
        create_warehouse(spark), data_dir, BuildOptions(namespace=namespace)
    )
    reader_session = spark.newSession()
    return reconcile(
        {
            name: reader_session.table(f"{namespace}.{name}")
            for name in catalog.PUBLISHED_RELATIONS
        }
    )


def explain_pair_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist the scored pairs of two loads and use them to explain why each reviewed pair did or did not match."""
    warehouse = create_warehouse(spark)
    _build_in_two_loads(warehouse, data_dir, BuildOptions(keep_scored_pairs=True))
    return explain_matches(warehouse, read_table(spark, data_dir, "pair_reviews"))


def reviewed_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build with steward reviews overriding the match rule. Return each record's final and rule-based outcomes."""
    reviews_df = read_table(spark, data_dir, "pair_reviews")
    warehouse = create_built_warehouse(
        spark, data_dir, BuildOptions(reviews=reviews_df)
    )
    outcomes_df = with_review_effects(
        warehouse, read_record_outcomes(warehouse), reviews_df
    )
    return outcomes_df.select(
        "record_key", "status", "matched_id", "confirmed", "company_id", "rule_status"
    )


def withdraw_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, withdraw the largest list, and return each record's status and company id before and after."""

    def read_outcomes() -> DataFrame:
        return deliverables.with_company_ids(
            warehouse.read(catalog.RECORD_STATUS), warehouse.read(catalog.DIMENSION)
        )

    warehouse = create_built_warehouse(spark, data_dir)
    inputs = read_inputs(spark, data_dir)
    before_df = read_outcomes().selectExpr(
        "record_key", "status AS old_status", "company_id AS old_company_id"
    )
    if (
        largest_list := inputs.records.groupBy("source_file")
        .count()
        .orderBy(F.desc("count"), "source_file")
        .first()
    ):
        loads.withdraw_list(warehouse, largest_list.source_file, inputs.aliases)
    output_exprs = (
        "nvl(status, 'withdrawn') AS status",
        "matched_id",
        "old_company_id",
        "company_id",
    )
    return before_df.join(read_outcomes(), "record_key", "left").selectExpr(
        "record_key", "old_status", *output_exprs
    )


def master_refresh_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, apply the CRM updates and rebuild. Flag dimension rows written only by the first build as stale."""
    warehouse, rerun = _rebuild_on_updated_master(spark, data_dir)
    flagged_df = warehouse.read(catalog.DIMENSION).withColumn(
        "is_stale", F.col("run_timestamp") != rerun.started_at
    )
    return flagged_df.drop("run_timestamp")


def reclaim_storage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build twice, delete superseded data, and return the visible and stored row counts per table and source."""
    warehouse, _ = _rebuild_on_updated_master(spark, data_dir)
    upkeep.reclaim(warehouse)
    return upkeep.storage_report(warehouse)


def upsert_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the master, upsert each company's latest version, and label every row as inserted, replaced or kept."""
    warehouse = create_warehouse(spark)
    before_df = warehouse.replace(
        "companies", read_table(spark, data_dir, "crm_company")
    )
    latest_df = latest_versions(read_table(spark, data_dir, "crm_updates")).select(
        *MASTER_COLUMNS
    )
    with warehouse.update() as update:
        upserted_df = update.upsert("companies", latest_df, "company_id")
        after_df = require(
            update.read("companies"), *primary_key("companies", "company_id")
        )
    existing_df = before_df.selectExpr("company_id", "'replaced' AS outcome")
    outcomes_df = (
        upserted_df.select("company_id")
        .join(existing_df, "company_id", "left")
        .fillna("inserted", ["outcome"])
    )
    return after_df.join(outcomes_df, "company_id", "left").fillna("kept", ["outcome"])


def clean_master_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a cleaned company dimension from the master only, without loading or matching any lists."""
    cleaned_df = deliverables.clean_master(read_table(spark, data_dir, "crm_company"))
    return publish(catalog.DIMENSION, cleaned_df, *suite.DIMENSION_CHECKS)


def export_report_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, export the result as gzipped JSON, and count the objects and explicit nulls in the exported files."""
    return count_exported(
        export_report(
            create_built_warehouse(spark, data_dir),
            new_scratch_path(spark, "export"),
            gzip=True,
        )
    )


def export_configured_tables(
    spark: SparkSession, data_dir: str, tables: Sequence[str] = STEWARD_TABLES
) -> DataFrame:
    """Build, export the given tables in full plus a sample of every table as JSON, and describe the output files."""
    warehouse = create_built_warehouse(
        spark, data_dir, BuildOptions(keep_scored_pairs=True)
    )
    relations = build_relations(
        warehouse, read_table(spark, data_dir, "company_name_aliases")
    )
    return describe_export(
        export_relations(relations, new_scratch_path(spark, "export"), tables)
    )


def _rebuild_on_updated_master(
    spark: SparkSession, data_dir: str
) -> tuple[Warehouse, Run]:
    """Build, then rebuild with the CRM updates applied to the master. Return the warehouse and the second run."""
    warehouse = create_built_warehouse(spark, data_dir)
    inputs = read_inputs(spark, data_dir)
    updated_master_df = apply_versions(
        inputs.master, read_table(spark, data_dir, "crm_updates")
    )
    rerun = Run()
    run_build(warehouse, replace(inputs, master=updated_master_df), run=rerun)
    return warehouse, rerun


def _build_in_two_loads(
    warehouse: Warehouse, data_dir: str, options: BuildOptions = BuildOptions()
) -> BuildResult:
    """Build without the last list by name, then load that list incrementally. Return the initial build's result."""
    inputs = read_inputs(warehouse.spark, data_dir)
    earlier_lists_df, last_list_df = split_off_last_list(inputs.records)
    initial_result = run_build(
        warehouse, replace(inputs, records=earlier_lists_df), options
    )
    extend_build(warehouse, last_list_df, inputs.aliases, options)
    return initial_result

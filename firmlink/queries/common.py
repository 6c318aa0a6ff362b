"""Helpers shared by the query modules."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlink.operators import deliverables
from firmlink.operators.checks import Check, require
from firmlink.operators.record_order import RecordRanges
from firmlink.operators.staging import ROW_ORDER, from_master, stage, with_match_keys
from firmlink.plans import catalog
from firmlink.plans.build import BuildOptions, run_build
from firmlink.plans.landing import Landing
from firmlink.plans.loads import Loader
from firmlink.plans.runs import Run
from firmlink.schemas import MATCH_KEYS
from firmlink.scratch import new_scratch_path, store
from firmlink.sources import files
from firmlink.sources.drop_folder import restore_files
from firmlink.sources.tables import TABLE_SCHEMAS, read_inputs, read_table
from firmlink.sources.typed_csv import read_csv, write_csv
from firmlink.sources.warehouse import Warehouse

MATCHING_COLUMNS = ("row_id", *ROW_ORDER, "company_name", *MATCH_KEYS)

_MAX_FILES_TO_UNION = 64


def staged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage master rows and records with all fields and match keys, materialized so that scans can be pruned."""
    return store(stage(read_inputs(spark, data_dir)))


def read_staged_keys(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = MATCHING_COLUMNS
) -> DataFrame:
    """Like `staged_rows`, but select only `columns`, which defaults to those needed for matching."""
    return store(stage(read_inputs(spark, data_dir)).select(*columns))


def read_staged_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like `read_staged_keys`, but for master rows only."""
    master_df, aliases_df = (
        read_table(spark, data_dir, name)
        for name in ("crm_company", "company_name_aliases")
    )
    return store(
        with_match_keys(from_master(master_df), aliases_df).select(*MATCHING_COLUMNS)
    )


def split_off_last_list(records_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the records into those of the earlier lists and those of the last list, ordered by file name."""
    is_last = F.col("source_file") == records_df.agg(F.max("source_file")).first()[0]
    return records_df.filter(~is_last), records_df.filter(is_last)


def create_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in the shared scratch directory."""
    return Warehouse(spark, new_scratch_path(spark, "warehouse"))


def restore_drop_folder(spark: SparkSession, data_dir: str) -> str:
    """Restore the files archived in the `incoming_files` table to a new folder and return its path."""
    folder = new_scratch_path(spark, "drop-folder")
    restore_files(read_table(spark, data_dir, "incoming_files"), folder)
    return folder


def publish(
    table: str, df: DataFrame, *checks: Check, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write a table with `run_timestamp`, publish it if the checks pass, and return it with its original columns."""
    with (warehouse or create_warehouse(df.sparkSession)).update() as update:
        stored_df = update.replace(table, Run().stamp(df), catalog.layout(table))
        if checks:
            require(stored_df, *checks)
    return stored_df.select(*df.columns)


def publish_in_order(
    table: str, sorted_df: DataFrame, tiebreakers: list[str], *checks: Check
) -> DataFrame:
    """Like `publish`, but for rows sorted in record order. The result preserves that order and drops `row_num`.

    Spark scans a table's files in order of size. To preserve row order, the files are read individually and unioned
    when there are few of them; otherwise the rows are sorted again.
    """
    spark = sorted_df.sparkSession
    warehouse = create_warehouse(sorted_df.sparkSession)
    stored_df = publish(table, sorted_df, *checks, warehouse=warehouse)
    (folder,) = warehouse.folders(table)
    file_names = (
        name for name in files.list_names(spark, folder) if name.startswith("part-")
    )
    paths = [files.escape_glob(f"{folder}/{name}") for name in file_names]
    if not 0 < len(paths) <= _MAX_FILES_TO_UNION:
        return RecordRanges.of(stored_df).sort(stored_df, *tiebreakers).drop("row_num")
    return reduce(
        DataFrame.union,
        map(spark.read.schema(stored_df.drop("row_num").schema).parquet, paths),
    )


def create_landing_from_ledger(spark: SparkSession, data_dir: str) -> Landing:
    """Create a `Landing` in a new warehouse, populated with `load_ledger` and the records of the lists it names."""
    landing = Landing(create_warehouse(spark), restore_drop_folder(spark, data_dir))
    landing.rebuild(read_table(spark, data_dir, "load_ledger"))
    return landing


def round_trip_csv(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Write an input table to CSV and read it back."""
    folder = new_scratch_path(spark, table)
    write_csv(read_table(spark, data_dir, table), folder)
    return read_csv(spark, folder, TABLE_SCHEMAS[table])


def create_loader(landing: Landing, data_dir: str) -> Loader:
    """Create a loader that matches against the master and aliases in `data_dir`."""
    master_df, aliases_df = (
        read_table(landing.spark, data_dir, table)
        for table in ("crm_company", "company_name_aliases")
    )
    change_token = files.get_change_token(
        landing.spark, f"{data_dir}/crm_company.parquet"
    )
    return Loader(landing, master_df, aliases_df, master_stamp=change_token)


def create_built_warehouse(
    spark: SparkSession, data_dir: str, options: BuildOptions = BuildOptions()
) -> Warehouse:
    """Create a warehouse and run one build in it."""
    warehouse = create_warehouse(spark)
    run_build(warehouse, read_inputs(spark, data_dir), options)
    return warehouse


def read_dimension(warehouse: Warehouse) -> DataFrame:
    """Read the company dimension without its `run_timestamp` column."""
    return warehouse.read(catalog.DIMENSION).drop("run_timestamp")


def read_record_outcomes(warehouse: Warehouse) -> DataFrame:
    """Read each record's match status and the company id that it was imported under."""
    outcomes_df = deliverables.with_company_ids(
        warehouse.read(catalog.RECORD_STATUS), warehouse.read(catalog.INSERT_SET)
    )
    return outcomes_df.select(
        "record_key", "company_name", "status", "matched_id", "company_id"
    )

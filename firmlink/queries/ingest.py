"""CSV ingestion queries for the master export and the vendor drop folder."""

from pyspark.sql import DataFrame, SparkSession

from firmlink.queries.common import (
    create_landing_from_ledger,
    create_warehouse,
    restore_drop_folder,
    round_trip_csv,
)
from firmlink.sources import drop_folder
from firmlink.sources.tables import read_table
from firmlink.sources.vendor_csv import file_layouts, read_lists, read_next_list


def scan_master_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the master's CSV export into a typed table. Zip codes remain strings and empty cells become null."""
    return create_warehouse(spark).replace(
        "crm_company", round_trip_csv(spark, data_dir, "crm_company")
    )


def ingest_list_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all lists in the drop folder into a common schema, with each record's source file and row number."""
    folder = restore_drop_folder(spark, data_dir)
    return read_lists(spark, folder, drop_folder.list_lists(spark, folder))


def check_file_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema mismatches in each list's header or records that would cause data loss on ingestion."""
    folder = restore_drop_folder(spark, data_dir)
    return file_layouts(spark, folder, drop_folder.list_lists(spark, folder))


def pending_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lists in the drop folder that have not been loaded yet, with their queue positions."""
    return drop_folder.load_queue(
        restore_drop_folder(spark, data_dir), read_table(spark, data_dir, "load_ledger")
    )


def preview_next_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records of the next list in the load queue. Only that file is read, and nothing is persisted."""
    return read_next_list(
        restore_drop_folder(spark, data_dir), read_table(spark, data_dir, "load_ledger")
    )


def rebuild_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the landing table from the ledger twice and return it. The rebuild is idempotent."""
    landing = create_landing_from_ledger(spark, data_dir)
    landing.rebuild()
    return landing.records()


def reconcile_loaded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply file corrections without changing modification times, then diff each loaded file against its landed rows."""
    landing = create_landing_from_ledger(spark, data_dir)
    drop_folder.restore_files(
        read_table(spark, data_dir, "corrected_files"), landing.folder, keep_times=True
    )
    return landing.reconcile()

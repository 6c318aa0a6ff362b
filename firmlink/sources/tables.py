"""Input tables: one Parquet file or folder per table, read with an explicit schema."""

from pyspark.sql import DataFrame, SparkSession

from firmlink import schemas
from firmlink.operators.staging import Inputs

TABLE_SCHEMAS = {
    "crm_company": schemas.MASTER_SCHEMA,
    "purchased_company": schemas.LANDING_SCHEMA,
    "company_name_aliases": schemas.ALIAS_SCHEMA,
    "list_deliveries": schemas.DELIVERY_SCHEMA,
    "incoming_files": schemas.FILE_ARCHIVE_SCHEMA,
    "corrected_files": schemas.FILE_ARCHIVE_SCHEMA,
    "load_ledger": schemas.LEDGER_SCHEMA,
    "crm_updates": schemas.UPDATE_SCHEMA,
    "pair_reviews": schemas.REVIEW_SCHEMA,
    "build_audit": schemas.AUDIT_SCHEMA,
    "postal_directory": schemas.POSTAL_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read `<data_dir>/<table_name>.parquet`."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_inputs(spark: SparkSession, data_dir: str) -> Inputs:
    """Read the master, the landed lists and the aliases."""
    return Inputs(
        master=read_table(spark, data_dir, "crm_company"),
        records=read_table(spark, data_dir, "purchased_company"),
        aliases=read_table(spark, data_dir, "company_name_aliases"),
    )

"""Standardized values and match keys for the master and the purchased lists."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlink.functions import normalize
from firmlink.functions.display import format_phone
from firmlink.operators import staging
from firmlink.operators.checks import require
from firmlink.operators.postal import propose_addresses
from firmlink.plans.runs import side_jobs
from firmlink.plans.suite import MASTER_CHECKS, RECORD_CHECKS
from firmlink.queries.common import read_staged_keys
from firmlink.schemas import MATCH_KEYS
from firmlink.sources.tables import read_inputs, read_table


def normalize_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the case of company names and strip punctuation, leading articles and legal forms."""
    return _select_per_row(
        spark, data_dir, name_norm=normalize.name_key(F.col("company_name"))
    )


def normalize_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize street addresses with postal abbreviations and extract the street number."""
    address = normalize.address_key(
        F.concat_ws(" ", "address_1", "address_2", "address_3")
    )
    addresses_df = _select_per_row(spark, data_dir, address_norm=address)
    return addresses_df.withColumn(
        "street_num", normalize.street_number_key(F.col("address_norm"))
    )


def normalize_localities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize city, state and zip into geographic match keys."""
    return _select_per_row(
        spark,
        data_dir,
        city_norm=normalize.city_key(F.col("city")),
        state_norm=normalize.state_key(F.col("state")),
        zip5=normalize.zip_key(F.col("zip")),
    )


def normalize_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each phone number as a match key and in display format."""
    phone = F.col("primary_phone_number")
    return _select_per_row(
        spark,
        data_dir,
        phone10=normalize.phone_key(phone),
        phone_display=format_phone(phone),
    )


def normalize_websites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the domain of each website for use as a match key."""
    return _select_per_row(
        spark, data_dir, web_domain=normalize.domain_key(F.col("website"))
    )


def resolve_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each normalized name and the name used for matching after applying the data steward's aliases."""
    return staging.stage(read_inputs(spark, data_dir)).select(
        "row_id", "name_norm", "name_match"
    )


def stage_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the master, add its nine match keys and register it as the temp view `stage_master`."""
    master_df = staging.from_master(read_table(spark, data_dir, "crm_company"))
    with side_jobs(spark) as submit:
        submit(require, staging.as_master(master_df), *MASTER_CHECKS)
        keyed_df = staging.with_match_keys(
            master_df, read_table(spark, data_dir, "company_name_aliases")
        )
    return _register_temp_view(staging.as_master(keyed_df, *MATCH_KEYS), "stage_master")


def stage_incoming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the list records, add record and match keys, and register them as the temp view `stage_incoming`."""
    records_df = staging.from_lists(read_table(spark, data_dir, "purchased_company"))
    with side_jobs(spark) as submit:
        submit(require, staging.as_records(records_df), *RECORD_CHECKS)
        keyed_df = staging.with_match_keys(
            records_df, read_table(spark, data_dir, "company_name_aliases")
        )
    return _register_temp_view(staging.as_records(keyed_df), "stage_incoming")


def certified_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the postal directory's address, locality and validation verdict for each master row and record."""
    proposed_df = propose_addresses(
        read_staged_keys(spark, data_dir),
        read_table(spark, data_dir, "postal_directory"),
    )
    result_columns = ("verdict", "range_id", "certified_address")
    return proposed_df.select(
        "row_id", "address_norm", *result_columns, "zip5", "city_norm", "state_norm"
    )


def _select_per_row(spark: SparkSession, data_dir: str, **columns: Column) -> DataFrame:
    master_df = staging.from_master(read_table(spark, data_dir, "crm_company"))
    records_df = staging.from_lists(read_table(spark, data_dir, "purchased_company"))
    return (
        master_df.unionByName(records_df)
        .withColumns(columns)
        .select("row_id", *columns)
    )


def _register_temp_view(df: DataFrame, name: str) -> DataFrame:
    df.createOrReplaceTempView(name)
    return df

"""Map master rows and list records to a common staging schema and add their match keys.

A staged row has `row_id`, `source_file`, `row_num`, the list fields, `primary_contact` and the match
keys. For master rows, `source_file` is null and `row_num` is the company id. Sorting by `ROW_ORDER`
therefore puts master rows first, followed by the records grouped by source file.
"""

from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlink.functions import normalize
from firmlink.functions.display import record_key
from firmlink.functions.normalize import WordLists
from firmlink.operators.skew import lookup_join
from firmlink.schemas import LANDING_COLUMNS, MATCH_KEYS
from firmlink.scratch import estimate_size_bytes

ROW_ORDER = ("source_file", "row_num")
IS_MASTER = "source_file IS NULL"
IS_RECORD = "source_file IS NOT NULL"

# The name used for matching. Requires a prior join to the output of `resolve_canonical_names`.
MATCH_NAME = "coalesce(canonical_norm, name_norm)"

# Task size bounds, in bytes of compressed input.
_MIN_BYTES_PER_TASK = 256 * 1024
_MAX_BYTES_PER_TASK = 4 * 1024 * 1024


@dataclass(frozen=True)
class Inputs:
    """Build inputs: the company master, the landed list records and the steward-maintained aliases."""

    master: DataFrame
    records: DataFrame
    aliases: DataFrame


def from_master(master: DataFrame) -> DataFrame:
    """Map master rows to the staging schema, without match keys."""
    return master.selectExpr(
        "string(company_id) AS row_id",
        "string(NULL) AS source_file",
        "company_id AS row_num",
        "company_name",
        "address AS address_1",
        "string(NULL) AS address_2",
        "string(NULL) AS address_3",
        "city",
        "state",
        "zip",
        "website",
        "phone_number AS primary_phone_number",
        "primary_contact",
    )


def from_lists(records: DataFrame) -> DataFrame:
    """Map landed list records to the staging schema, without match keys."""
    row_id = record_key(F.col("source_file"), F.col("row_num")).alias("row_id")
    return records.select(
        row_id, *LANDING_COLUMNS, F.expr("string(NULL) AS primary_contact")
    )


def union_inputs(inputs: Inputs) -> DataFrame:
    """Union master rows and list records, without match keys."""
    return from_master(inputs.master).unionByName(from_lists(inputs.records))


def stage(inputs: Inputs) -> DataFrame:
    """Union master rows and list records and add their match keys."""
    return with_match_keys(union_inputs(inputs), inputs.aliases)


def with_match_keys(
    df: DataFrame, aliases: DataFrame, words: WordLists = WordLists()
) -> DataFrame:
    """Add the nine match keys to rows in the staging schema. No rows are dropped or duplicated."""
    base_keys_df = _ensure_parallelism(df).withColumns(_base_key_columns(words))
    all_keys_df = lookup_join(
        base_keys_df, resolve_canonical_names(aliases, words), ["name_norm"]
    ).withColumns(_derived_key_columns())
    return all_keys_df.selectExpr(*df.columns, *MATCH_KEYS)


def normalize_aliases(aliases: DataFrame, words: WordLists = WordLists()) -> DataFrame:
    """Normalize each alias row to `alias_norm` and `canonical_norm`. A blank `canonical_norm` becomes null."""
    return aliases.select(*_alias_key_columns(words.suffixes))


def resolve_canonical_names(aliases: DataFrame, words: WordLists) -> DataFrame:
    """Return one canonical name per normalized alias, resolving conflicts with the lexicographically smallest name."""
    if estimate_size_bytes(aliases) < _MIN_BYTES_PER_TASK:
        aliases = aliases.coalesce(1)
    by_alias = normalize_aliases(aliases, words).groupBy(
        F.col("alias_norm").alias("name_norm")
    )
    return by_alias.agg(F.min("canonical_norm").alias("canonical_norm"))


def as_master(staged_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the staged master rows and restore the master's column names."""
    return staged_df.filter(IS_MASTER).selectExpr(
        "row_num AS company_id",
        "company_name",
        "address_1 AS address",
        "city",
        "state",
        "zip",
        "primary_phone_number AS phone_number",
        "website",
        "primary_contact",
        *extra_columns,
    )


def as_records(staged_df: DataFrame) -> DataFrame:
    """Select the staged list records, renaming `row_id` to `record_key`."""
    return (
        staged_df.filter(IS_RECORD)
        .withColumnRenamed("row_id", "record_key")
        .drop("primary_contact")
    )


@cache
def _base_key_columns(words: WordLists) -> dict[str, Column]:
    """Build the base match key expressions. Cached, like those below, because each takes hundreds of JVM calls."""
    address = F.concat_ws(" ", "address_1", "address_2", "address_3")
    return {
        "name_norm": normalize.name_key(F.col("company_name"), words.suffixes),
        "address_norm": normalize.address_key(address, dict(words.abbreviations)),
        "city_norm": normalize.city_key(F.col("city")),
        "state_norm": normalize.state_key(F.col("state")),
        "zip5": normalize.zip_key(F.col("zip")),
        "phone10": normalize.phone_key(F.col("primary_phone_number")),
        "web_domain": normalize.domain_key(F.col("website")),
    }


@cache
def _derived_key_columns() -> dict[str, Column]:
    return {
        "name_match": F.expr(MATCH_NAME),
        "street_num": normalize.street_number_key(F.col("address_norm")),
    }


@cache
def _alias_key_columns(suffixes: tuple[str, ...]) -> tuple[Column, Column]:
    return (
        normalize.name_key(F.col("alias"), suffixes).alias("alias_norm"),
        normalize.blank_to_null(
            normalize.name_key(F.col("canonical_name"), suffixes)
        ).alias("canonical_norm"),
    )


def _ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition an input that Spark would read in only a few tasks, because normalization is CPU-intensive."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(df)
    if not _MIN_BYTES_PER_TASK < size_bytes < num_cores * _MAX_BYTES_PER_TASK:
        return df
    return df.repartition(
        min(num_cores, size_bytes // _MIN_BYTES_PER_TASK + 1), "row_id"
    )

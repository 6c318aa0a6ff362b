"""Review queues for a data steward."""

from pyspark.sql import DataFrame, SparkSession

from firmlink.operators import aliases, stewardship
from firmlink.operators.best_match import find_new_records
from firmlink.operators.lookalikes import find_similar_companies
from firmlink.operators.staging import IS_MASTER, from_lists, with_match_keys
from firmlink.queries.common import read_staged_keys, read_staged_master
from firmlink.sources.tables import read_table


def unmatchable_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that the match rule can never classify as duplicates, with the reason."""
    records_df = from_lists(read_table(spark, data_dir, "purchased_company"))
    keyed_df = with_match_keys(
        records_df, read_table(spark, data_dir, "company_name_aliases")
    )
    return stewardship.find_unmatchable_records(keyed_df)


def master_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the companies that are duplicated within the master."""
    return stewardship.find_master_duplicates(read_staged_master(spark, data_dir))


def ambiguous_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that match multiple master companies, with the best match and the runner-up."""
    return stewardship.find_ambiguous_matches(read_staged_keys(spark, data_dir))


def near_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the imported records that almost matched, with the closest candidate and the criterion that failed."""
    return stewardship.find_near_misses(read_staged_keys(spark, data_dir))


def new_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the imported records whose name exists in the master; these are likely new locations of a customer."""
    return stewardship.find_new_locations(read_staged_keys(spark, data_dir))


def duplicates_avoided(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per company name, the extra rows that an import without deduplication would have added."""
    return stewardship.count_duplicates_avoided(read_staged_keys(spark, data_dir))


def discarded_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zips, phones and domains present in rejected duplicates but missing from their master company."""
    return stewardship.find_discarded_values(read_staged_keys(spark, data_dir))


def alias_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the match verdicts that depend on the data steward's aliases."""
    return aliases.alias_impact(read_staged_keys(spark, data_dir))


def alias_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest aliases from records that share a company's street number and phone or domain but not its name."""
    return aliases.suggest_aliases(read_staged_keys(spark, data_dir))


def approx_missed_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return imported records similar to a master company but missed by the blocking keys or street number rule."""
    staged_df = read_staged_keys(spark, data_dir)
    return find_similar_companies(
        find_new_records(staged_df), staged_df.filter(IS_MASTER)
    )

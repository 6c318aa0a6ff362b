"""Profiling queries for match keys and blocking passes."""

from pyspark.sql import DataFrame, SparkSession

from firmlink.operators import profiling
from firmlink.operators.staging import stage
from firmlink.sources.tables import read_inputs


def match_key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each match key's fill rate and cardinality per source, to detect keys that are empty or constant."""
    return profiling.key_coverage(stage(read_inputs(spark, data_dir)))


def largest_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty zips, cities, phones and domains causing the most comparisons, e.g. chains and placeholders."""
    return profiling.find_largest_blocks(stage(read_inputs(spark, data_dir)))


def blocking_pass_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each blocking pass's candidate pair count with the number of duplicates that only that pass finds."""
    return profiling.compute_pass_yield(stage(read_inputs(spark, data_dir)))


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct names, phones and domains, per source and overall."""
    return profiling.estimate_distinct_keys(stage(read_inputs(spark, data_dir)))


def approx_frequent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the names, zips, phones and domains that occur in at least 0.1% of rows, with approximate counts."""
    return profiling.estimate_frequent_keys(stage(read_inputs(spark, data_dir)))


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate name and address score quantiles for the pairs whose outcome depends on the thresholds."""
    return profiling.score_quantiles(stage(read_inputs(spark, data_dir)))

"""Queries that resolve duplicates transitively."""

from pyspark.sql import DataFrame, SparkSession

from firmlink.operators import clusters
from firmlink.plans import catalog, suite
from firmlink.queries.common import publish, read_staged_keys, staged_rows


def duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every master row and record to a cluster: its connected component in the graph of duplicate pairs."""
    return clusters.with_clusters(read_staged_keys(spark, data_dir)).select(
        "row_id", "cluster_id", "cluster_size"
    )


def surviving_company_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every record to its surviving company in the dimension."""
    return clusters.resolve_surviving_companies(read_staged_keys(spark, data_dir))


def clustered_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish an insert set with one company per cluster, so that transitive duplicates are imported only once."""
    inserts_df = clusters.build_clustered_insert_set(staged_rows(spark, data_dir))
    return publish(catalog.INSERT_SET, inserts_df, *suite.INSERT_ID_CHECKS)


def cluster_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clusters that span multiple companies in the dimension, for a steward to merge or split."""
    return clusters.find_clusters_to_review(read_staged_keys(spark, data_dir))

"""Tuning settings, read from the Spark session. They affect how work is distributed, never the results."""

from pyspark.sql import SparkSession

BLOCK_LIMIT = "spark.firmlink.blockLimit"
BROADCAST_BYTES = "spark.firmlink.broadcastBytes"
BUCKET_ENTRIES = "spark.firmlink.bucketEntries"
GRAPH_REMAINDER = "spark.firmlink.graphRemainder"
NAMED_LISTS = "spark.firmlink.namedLists"
NAMED_RECORDS = "spark.firmlink.namedRecords"

_MIN_ROWS_PER_TASK = 2048


def block_limit(spark: SparkSession) -> int:
    """Return the maximum number of rows on either side of a block to compare in a single task."""
    return int(spark.conf.get(BLOCK_LIMIT, "256"))


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, of a lookup table to broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES, str(32 * 1024 * 1024)))


def bucket_entries(spark: SparkSession) -> int:
    """Return the approximate maximum number of entries per block index partition in a single write."""
    return int(spark.conf.get(BUCKET_ENTRIES, "65536"))


def max_collected_lists(spark: SparkSession) -> int:
    """Return the maximum number of list names to collect to the driver. Larger sets are handled as a DataFrame."""
    return int(spark.conf.get(NAMED_LISTS, "1000"))


def max_point_lookup_records(spark: SparkSession) -> int:
    """Return the maximum number of rows to look up or overwrite individually. Larger sets are handled as ranges."""
    return int(spark.conf.get(NAMED_RECORDS, "256"))


def min_split_bytes(spark: SparkSession) -> int:
    """Return the size in bytes up to which Spark never splits a file."""
    conf = spark._jsparkSession.sessionState().conf()
    return min(conf.filesMaxPartitionBytes(), conf.filesOpenCostInBytes())


def max_single_task_edges(spark: SparkSession) -> int:
    """Return the maximum number of remaining edges at which a contracted graph is finished in a single task."""
    return int(spark.conf.get(GRAPH_REMAINDER, "100000"))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions, which is how many tasks a hot key can be spread over."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def compute_num_tasks(
    spark: SparkSession, num_rows: int, max_rows_per_task: int = 250_000
) -> int:
    """Return enough tasks to keep the cluster busy with `num_rows`, or more if a partition would not fit in memory."""
    return max(
        min(shuffle_partitions(spark), num_rows // _MIN_ROWS_PER_TASK + 1),
        num_rows // max_rows_per_task,
    )

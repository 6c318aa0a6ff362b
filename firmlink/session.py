"""Spark session setup for the CLI. The library itself runs on any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Each load runs the same few hundred small query plans, so keep their generated code cached.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Recording the Python call site of every column expression takes longer than building it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_or_create_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Start or join a session. Master, memory and `spark.checkpoint.dir` come from the cluster."""
    spark = (
        SparkSession.builder.appName("firmlink")
        .config(map={**DEFAULTS, **(overrides or {})})
        .getOrCreate()
    )
    sc = spark.sparkContext
    if is_local(spark) and not sc.getConf().contains("spark.sql.shuffle.partitions"):
        spark.conf.set("spark.sql.shuffle.partitions", str(sc.defaultParallelism))
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return spark.sparkContext.master.split("[")[0] == "local"

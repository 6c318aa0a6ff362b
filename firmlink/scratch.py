"""Intermediate results, stored in the cluster's shared checkpoint directory so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BooleanType, NumericType, StructType

from firmlink.schemas import PARQUET_OPTIONS
from firmlink.session import is_local
from firmlink.sources.files import ManagedFolders

_BYTES_PER_CELL = 16

_working_copies: ContextVar[ManagedFolders] = ContextVar("working_copies")


@dataclass(frozen=True)
class Measured:
    """A materialized DataFrame with its row count and approximate in-memory size."""

    frame: DataFrame
    rows: int
    size_bytes: int

    def narrowed(self, condition: str, *columns: str) -> "Measured":
        """Filter rows and rename or drop columns. The row count and size carry over as upper bounds."""
        return replace(self, frame=self.frame.where(condition).selectExpr(*columns))


def get_checkpoint_folder(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`. Only a local session may leave that unset."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="firmlink-"))
    return sc.getCheckpointDir()


@contextmanager
def working_copies(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate results created in this context on exit. They must not be read afterwards."""
    folders = ManagedFolders(spark)
    token = _working_copies.set(folders)
    try:
        yield
    finally:
        _working_copies.reset(token)
        folders.remove()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared checkpoint folder."""
    return _working_copies.get(ManagedFolders(spark)).new(
        f"{get_checkpoint_folder(spark)}/{prefix}"
    )


def materialize(frame: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to truncate its lineage. Partitioning and row order within partitions are preserved."""
    get_checkpoint_folder(frame.sparkSession)
    return _working_copies.get(ManagedFolders(frame.sparkSession)).checkpoint(frame)


def store(frame: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch Parquet table and read it back. Intended for the state of iterative algorithms.

    A table has accurate size statistics. A checkpoint inherits the optimizer's estimate, which each join in a loop
    would square until query planning stalls.
    """
    path = new_scratch_path(frame.sparkSession, "table")
    frame.write.options(**PARQUET_OPTIONS).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def measure(
    frame: DataFrame, materialize_fn: Callable[[DataFrame], DataFrame] = materialize
) -> Measured:
    """Materialize or store a DataFrame, collecting its row count and size in the same pass."""
    length_exprs = [
        f"coalesce(octet_length(cast(`{field.name}` AS string)), 0)"
        for field in frame.schema
        if not isinstance(field.dataType, NumericType | BooleanType)
    ]
    row_bytes = " + ".join([f"{_BYTES_PER_CELL * len(frame.schema)}L", *length_exprs])
    observation = Observation()
    materialized_df = materialize_fn(
        frame.observe(
            observation,
            F.expr("count(*) AS rows"),
            F.expr(f"coalesce(sum({row_bytes}), 0) AS size_bytes"),
        )
    )
    return Measured(materialized_df, **observation.get)


def estimate_size_bytes(frame: DataFrame) -> int:
    """Return the optimizer's size estimate. It triggers no job, but is too imprecise for broadcast decisions."""
    return int(str(frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def create_small_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame of known size from a few driver-side values, such as file names or settings."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row)) for row in rows],
        to_arrow_schema(struct_type),
    )
    return spark.createDataFrame(table, struct_type)

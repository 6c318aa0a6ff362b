"""Run metadata recorded alongside the output tables: run timestamp, audit rows and run history."""

import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlink.plans.catalog import AUDIT, RUN_HISTORY
from firmlink.schemas import AUDIT_SCHEMA
from firmlink.scratch import create_small_df
from firmlink.sources.warehouse import Update, Warehouse

LOAD_NEXT = "load_next"
LOAD_ALL = "load_all"
RELOAD = "reload"
STREAM = "stream"
RESET = "reset"
WITHDRAW = "withdraw"

HISTORY_LENGTH = 12
HISTORY_SCHEMA = (
    "run_seq bigint, run_action string, loaded_file string, added bigint, companies_total bigint, "
    "checks_passed int, checks_failed int, run_timestamp timestamp"
)


@dataclass(frozen=True)
class Run:
    """A single job invocation. All rows that it publishes share the same timestamp."""

    invocation_id: str = field(default_factory=lambda: str(uuid.uuid4()))
    started_at: datetime = field(default_factory=lambda: datetime.now(UTC))

    def stamp(self, df: DataFrame) -> DataFrame:
        """Add a `run_timestamp` column holding the run's start time."""
        return df.withColumn("run_timestamp", F.lit(self.started_at))


def append_audit(update: Update, run: Run, row_counts: Mapping[str, int]) -> None:
    """Append one audit row per table with its row count."""
    loaded_at = datetime.now(UTC)
    entries = [
        (name, count, run.invocation_id, loaded_at)
        for name, count in row_counts.items()
    ]
    update.append(
        AUDIT,
        create_small_df(update.warehouse.spark, entries, AUDIT_SCHEMA).coalesce(1),
    )


def read_history(warehouse: Warehouse) -> DataFrame:
    """Return the retained run history, which is empty before the first run."""
    return warehouse.read(RUN_HISTORY, HISTORY_SCHEMA)


def append_history(
    update: Update, entries_df: DataFrame, start_over: bool = False
) -> DataFrame:
    """Append entries to the run history, then retain and return the latest `HISTORY_LENGTH` entries.

    Set `start_over` to discard the existing history, as after a reset.
    """
    existing_df = read_history(update.warehouse).filter(F.lit(not start_over))
    history_df = existing_df.unionByName(entries_df, allowMissingColumns=True)
    return update.replace(
        RUN_HISTORY, history_df.orderBy(F.desc("run_seq")).limit(HISTORY_LENGTH)
    )


@contextmanager
def side_jobs(spark: SparkSession) -> Iterator[Callable[..., Future]]:
    """Yield a function that runs Spark actions in background threads. On exit, wait for them and propagate errors."""
    futures: list[Future] = []
    with ThreadPoolExecutor() as pool:

        def submit(action: Callable, *args) -> Future:
            futures.append(
                pool.submit(
                    copy_context().run, inheritable_thread_target(spark)(action), *args
                )
            )
            return futures[-1]

        yield submit
    for future in futures:
        future.result()

"""Collect Spark job metrics for a block of code from the event log."""

import json
import tempfile
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path


@dataclass
class JobMetrics:
    events: list[dict] = field(default_factory=list)

    def total(self, group, metric):
        return sum(
            event["Task Metrics"][group][metric]
            for event in self.events
            if "Task Metrics" in event
        )

    @property
    def rows_read(self):
        return self.total("Input Metrics", "Records Read")

    @property
    def rows_written(self):
        return self.total("Output Metrics", "Records Written")

    @property
    def rows_shuffled(self):
        return self.total("Shuffle Write Metrics", "Shuffle Records Written")

    @property
    def plans(self):
        """The initial physical plan of each query."""
        return [
            event["physicalPlanDescription"]
            for event in self.events
            if event["Event"].endswith("ExecutionStart")
        ]


@contextmanager
def recorded(spark, tmp_path):
    """Record Spark events and yield a `JobMetrics` that is populated when the context exits."""
    jvm = spark._jvm
    context = spark._jsc.sc()
    log_dir = Path(tempfile.mkdtemp(dir=tmp_path))
    conf = (
        context.conf()
        .clone()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener_args = (
        "work",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(*listener_args, conf)
    metrics = JobMetrics()
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    try:
        yield metrics
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()
    with (log_dir / "work").open(encoding="utf-8") as log_file:
        metrics.events = list(map(json.loads, log_file))

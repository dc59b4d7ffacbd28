"""Collect Spark task input, shuffle and peak memory metrics from an event log."""

import json
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from pathlib import Path

from pyspark.sql import SparkSession


@dataclass
class WorkMetrics:
    rows_read: int = 0
    rows_shuffled: int = 0
    peak_task_bytes: int = 0


@contextmanager
def measured(spark: SparkSession) -> Iterator[WorkMetrics]:
    """Yield aggregate task metrics for all jobs run in the block. The values are populated on exit."""
    get_jvm_class = partial(getattr, spark._jvm)
    context = spark._jsc.sc()
    metrics = WorkMetrics()
    with tempfile.TemporaryDirectory() as log_dir:
        listener = get_jvm_class("org.apache.spark.scheduler.EventLoggingListener")(
            "events",
            get_jvm_class("scala.Option").empty(),
            get_jvm_class("java.net.URI")(Path(log_dir).as_uri()),
            context.getConf()
            .set("spark.eventLog.compress", "false")
            .set("spark.eventLog.rolling.enabled", "false"),
            context.hadoopConfiguration(),
        )
        context.listenerBus().waitUntilEmpty()
        listener.start()
        context.addSparkListener(listener)
        try:
            yield metrics
        finally:
            context.listenerBus().waitUntilEmpty()
            context.removeSparkListener(listener)
            listener.stop()
        for line in Path(log_dir, "events").read_text().splitlines():
            if task_metrics := json.loads(line).get("Task Metrics"):
                metrics.rows_read += task_metrics["Input Metrics"]["Records Read"]
                metrics.rows_shuffled += task_metrics["Shuffle Write Metrics"][
                    "Shuffle Records Written"
                ]
                metrics.peak_task_bytes = max(
                    metrics.peak_task_bytes, task_metrics["Peak Execution Memory"]
                )

"""Collect task I/O and shuffle metrics from the Spark event log."""

import json
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import SparkSession


@dataclass
class IOMetrics:
    """File rows read and written, shuffle bytes written, and per-task shuffle rows read by stage."""

    rows_read: int = 0
    rows_written: int = 0
    shuffle_bytes: int = 0
    shuffled: dict[int, list[int]] = field(default_factory=lambda: defaultdict(list))

    def fullest_task(self) -> int:
        return max(max(rows_per_task) for rows_per_task in self.shuffled.values())


@contextmanager
def measured(spark: SparkSession, folder: Path) -> Iterator[IOMetrics]:
    """Collect I/O metrics for the Spark jobs run inside the ``with`` block.

    The event log is written to ``folder``, which must not already exist. The yielded metrics
    are only populated once the block exits.
    """
    folder.mkdir()
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    io_metrics = IOMetrics()
    conf = context.getConf()
    for name in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{name}", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "work",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf,
        context.hadoopConfiguration(),
    )
    context.listenerBus().waitUntilEmpty()
    listener.start()
    context.addSparkListener(listener)
    try:
        yield io_metrics
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()
    for entry in map(json.loads, (folder / "work").read_text("utf-8").splitlines()):
        if task_metrics := entry.get("Task Metrics"):
            io_metrics.rows_read += task_metrics["Input Metrics"]["Records Read"]
            io_metrics.rows_written += task_metrics["Output Metrics"]["Records Written"]
            io_metrics.shuffle_bytes += task_metrics["Shuffle Write Metrics"][
                "Shuffle Bytes Written"
            ]
            shuffle_rows_read = task_metrics["Shuffle Read Metrics"][
                "Total Records Read"
            ]
            io_metrics.shuffled[entry["Stage ID"]].append(shuffle_rows_read)

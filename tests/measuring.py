"""Collect task input, shuffle and peak memory metrics for a code block from Spark's event log."""

import json
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import SparkSession


@dataclass
class ResourceUsage:
    read_rows: int = 0
    shuffled_bytes: int = 0
    shuffled_rows: int = 0
    task_memory: int = 0


@contextmanager
def measured(spark: SparkSession, parent: Path) -> Iterator[ResourceUsage]:
    """Yield a ResourceUsage that is populated with task metrics when the block exits."""
    log_dir = Path(tempfile.mkdtemp(dir=parent))
    usage = ResourceUsage()
    jvm, sc = spark._jvm, spark.sparkContext._jsc.sc()
    conf = sc.getConf()
    for name in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{name}", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        yield usage
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    for line in (log_dir / "events").read_bytes().splitlines():
        if metrics := json.loads(line).get("Task Metrics"):
            usage.read_rows += metrics["Input Metrics"]["Records Read"]
            usage.shuffled_bytes += metrics["Shuffle Write Metrics"][
                "Shuffle Bytes Written"
            ]
            usage.shuffled_rows += metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            usage.task_memory = max(usage.task_memory, metrics["Peak Execution Memory"])

"""Capture Spark execution metrics for a block of code from an event log scoped to that block."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path


@dataclass
class Stage:
    operators: list[str]
    records_read: int
    bytes_written: int


@dataclass
class ExecutionMetrics:
    stages: list[Stage] = field(default_factory=list)

    def records_read(self, operator: str = "Scan") -> int:
        """Return the total records read by stages with an operator name containing ``operator``."""
        return sum(
            stage.records_read
            for stage in self.stages
            if operator in " ".join(stage.operators)
        )

    def bytes_written(self) -> int:
        return sum(stage.bytes_written for stage in self.stages)

    def runs_of(self, operator: str) -> int:
        return sum(operator in stage.operators for stage in self.stages)


@contextmanager
def logged_work(spark, folder: Path) -> Iterator[ExecutionMetrics]:
    """Yield an ``ExecutionMetrics`` that is populated when the block exits. ``folder`` must not already exist."""
    folder.mkdir()
    jvm = spark._jvm
    context = spark._jsc.sc()
    metrics = ExecutionMetrics()
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf,
        context.hadoopConfiguration(),
    )
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    try:
        yield metrics
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()
    for event in map(json.loads, (folder / "events").read_text().splitlines()):
        if event["Event"] == "SparkListenerStageCompleted":
            stage_info = event["Stage Info"]
            accumulators = {
                accumulator["Name"]: accumulator["Value"]
                for accumulator in stage_info["Accumulables"]
            }
            operators = [
                json.loads(rdd["Scope"])["name"]
                for rdd in stage_info["RDD Info"]
                if "Scope" in rdd
            ]
            io_totals = (
                accumulators.get(f"internal.metrics.{name}", 0)
                for name in ("input.recordsRead", "output.bytesWritten")
            )
            metrics.stages.append(Stage(operators, *io_totals))

"""Inspect the shuffles and broadcasts of a test's Spark jobs using a temporary event log."""

import json
from collections.abc import Callable
from pathlib import Path
from tempfile import TemporaryDirectory


def measure_shuffle_write(
    spark, action: Callable[[], object], unit: str = "Bytes"
) -> int:
    """Run `action` and return the total shuffle write of all tasks, in "Bytes" or "Records"."""
    task_events = _capture_events(spark, action, "Task Metrics")
    write_metrics = (
        event["Task Metrics"]["Shuffle Write Metrics"] for event in task_events
    )
    return sum(metrics[f"Shuffle {unit} Written"] for metrics in write_metrics)


def collect_plan_nodes(spark, action: Callable[[], object]) -> set[str]:
    """Run `action` and return the node names of all physical plans, including AQE updates."""
    nodes = [
        event["sparkPlanInfo"]
        for event in _capture_events(spark, action, "sparkPlanInfo")
    ]
    for node in nodes:
        nodes.extend(node["children"])
    return {node["nodeName"] for node in nodes}


def _capture_events(spark, action: Callable[[], object], field: str) -> list[dict]:
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    conf = context.getConf()
    for option in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{option}", "false")
    with TemporaryDirectory() as log_dir:
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(Path(log_dir).as_uri()),
            conf,
        )
        listener.start()
        context.listenerBus().waitUntilEmpty()
        context.addSparkListener(listener)
        try:
            action()
        finally:
            context.listenerBus().waitUntilEmpty()
            context.removeSparkListener(listener)
            listener.stop()
        with Path(log_dir, "events").open() as log_file:
            return [json.loads(line) for line in log_file if f'"{field}"' in line]

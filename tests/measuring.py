"""Helpers for collecting metrics from the Spark jobs run in a block of code."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class Cost:
    """Totals across tasks, plus the maximum shuffle and scan rows per sort or aggregation task."""

    shuffled_bytes: int = 0
    shuffled_rows: int = 0
    written_rows: int = 0
    spilled_bytes: int = 0
    most_rows_held: int = 0
    most_scanned_rows_held: int = 0


@contextmanager
def measured(spark: SparkSession) -> Iterator[Cost]:
    """Yield a ``Cost`` that is populated with the block's job metrics on exit."""
    sc, metrics = spark.sparkContext._jsc.sc(), Cost()
    status_store = sc.statusStore()

    def iter_stages_newest_first():
        sc.listenerBus().waitUntilEmpty()
        defaults = (
            getattr(status_store, f"stageList$default${n}")() for n in range(2, 6)
        )
        stages = status_store.stageList(None, *defaults)
        return (stages.apply(n) for n in range(stages.size()))

    baseline_stage_id = next(
        (stage.stageId() for stage in iter_stages_newest_first()), -1
    )
    yield metrics
    for stage in iter_stages_newest_first():
        if stage.stageId() <= baseline_stage_id:
            break
        metrics.shuffled_bytes += stage.shuffleWriteBytes()
        metrics.shuffled_rows += stage.shuffleWriteRecords()
        metrics.written_rows += stage.outputRecords()
        metrics.spilled_bytes += stage.diskBytesSpilled()
        if stage.peakExecutionMemory():
            tasks = status_store.taskList(
                stage.stageId(), stage.attemptId(), stage.numTasks()
            )
            for n in range(tasks.size()):
                task_metrics = tasks.apply(n).taskMetrics().get()
                shuffle_read_rows = task_metrics.shuffleReadMetrics().recordsRead()
                metrics.most_rows_held = max(metrics.most_rows_held, shuffle_read_rows)
                scanned_rows = task_metrics.inputMetrics().recordsRead()
                metrics.most_scanned_rows_held = max(
                    metrics.most_scanned_rows_held, scanned_rows
                )


@contextmanager
def spilling_after(spark: SparkSession, rows: int) -> Iterator[None]:
    """Force every sort in a local session to spill to disk after buffering ``rows`` rows."""
    conf = spark._jvm.org.apache.spark.SparkEnv.get().conf()
    conf_key = "spark.shuffle.spill.numElementsForceSpillThreshold"
    conf.set(conf_key, str(rows))
    try:
        yield
    finally:
        conf.remove(conf_key)


@contextmanager
def one_split(spark: SparkSession) -> Iterator[None]:
    """Scan all files of a small table in one task, simulating a 128 MB split of a large table."""
    conf_keys = ("spark.sql.files.minPartitionNum", "spark.sql.files.openCostInBytes")
    for conf_key in conf_keys:
        spark.conf.set(conf_key, "1")
    try:
        yield
    finally:
        for conf_key in conf_keys:
            spark.conf.unset(conf_key)

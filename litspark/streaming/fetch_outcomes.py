"""Maintain each download task's outcome while the fetch log streams in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litspark.operators.download import judged_attempts
from litspark.sinks.versions import KeyedTable
from litspark.streaming.common import run_to_end


def task_outcomes(attempts: DataFrame) -> DataFrame:
    """The outcome of each ``task`` (paper_id, url) by all its attempts so far.

    Attempts count by their distinct IDs, so a redelivered row changes nothing.
    """
    first = F.min(F.when(F.col("accepted"), F.struct("requested_at", "attempt_id"))).alias("first")
    tasks = judged_attempts(attempts).groupBy(F.struct("paper_id", "url").alias("task")).agg(
        F.collect_set("attempt_id").alias("ids"), first, F.max("requested_at").alias("last_requested_at")
    )
    return tasks.select(
        "task",
        F.size("ids").cast("long").alias("attempts"),
        F.col("first").isNotNull().alias("accepted"),
        F.col("first.attempt_id").alias("accepted_attempt_id"),
        "last_requested_at",
    )


def run_fetch_outcomes(spark: SparkSession, attempts_stream: DataFrame, out_dir: str, checkpoint_dir: str) -> DataFrame:
    """Merge everything available into the keyed table in ``out_dir``, then return the current outcome per task.

    A micro-batch gives the new outcome of each task that it touches.  The attempts of a task only
    grow in number, so the outcome with the most is the newest.
    """
    table = KeyedTable(spark, out_dir, "task", "attempts")
    changed = task_outcomes(attempts_stream).writeStream.outputMode("update").foreachBatch(table.merge)
    run_to_end(changed.option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    return table.compacted().select("task.*", "attempts", "accepted", "accepted_attempt_id", "last_requested_at")

"""Consecutive numbering and running offsets without a single-partition window.

A plain ``row_number() over (order by ...)`` moves every row into one task.  Here
rows are range-partitioned on the ordering key, each partition numbers its own
rows, and a table of per-partition totals (one row per partition, so its size is
bounded by the partition count) supplies the offsets.

Range bounds come from a sample whose outcome depends on row order, so the
partition assignment is computed once and stored with a reliable checkpoint; the
totals and the per-row numbers are both read from that stored assignment and can
never disagree, even when a task is re-run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from litspark.session import ensure_checkpoint_dir, shuffle_partitions

_PID = "_ls_pid"
_LOCAL = "_ls_local"
_BASE = "_ls_base"


def _partition_bases(stored: DataFrame, weight: str | None) -> DataFrame:
    """Per partition: the total weight of all earlier partitions (one row per partition)."""
    total = F.count(F.lit(1)) if weight is None else F.sum(weight)
    totals = stored.groupBy(_PID).agg(total.alias("_ls_total"))
    earlier = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    return totals.select(_PID, F.coalesce(F.sum("_ls_total").over(earlier), F.lit(0)).alias(_BASE))


def running_offsets(
    df: DataFrame,
    order: Sequence[Column],
    weight: Column | None,
    out: str,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out``: the sum of ``weight`` over all rows that precede each row in ``order``.

    ``order`` must be a total order (append tie-breakers).  With ``weight`` None
    every row weighs 1, so ``out + 1`` is a 1-based row number.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or shuffle_partitions(spark)
    w = F.lit(1).cast("long") if weight is None else weight.cast("long")
    stored = (
        df.withColumn("_ls_w", w)
        .repartitionByRange(n, *order)
        .withColumn(_PID, F.spark_partition_id())
        .checkpoint(eager=True)
    )
    earlier = Window.partitionBy(_PID).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    numbered = stored.withColumn(_LOCAL, F.coalesce(F.sum("_ls_w").over(earlier), F.lit(0)))
    return (
        numbered.join(F.broadcast(_partition_bases(stored, "_ls_w")), _PID)
        .withColumn(out, F.col(_BASE) + F.col(_LOCAL))
        .drop(_PID, _LOCAL, _BASE, "_ls_w")
    )


def row_numbers(
    df: DataFrame, order: Sequence[Column], out: str, partitions: int | None = None
) -> DataFrame:
    """Add ``out``: the 1-based position of each row in ``order`` (1..N, no gaps).

    After range partitioning and a sort inside each partition, the lower 33 bits of
    ``monotonically_increasing_id`` are the row's position within its partition.
    Both are stored once, then the per-partition counts give the offsets.
    ``order`` must be a total order.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or shuffle_partitions(spark)
    stored = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(_LOCAL, F.monotonically_increasing_id() - F.shiftleft(F.col(_PID).cast("long"), 33))
        .checkpoint(eager=True)
    )
    return (
        stored.join(F.broadcast(_partition_bases(stored, None)), _PID)
        .withColumn(out, F.col(_BASE) + F.col(_LOCAL) + 1)
        .drop(_PID, _LOCAL, _BASE)
    )

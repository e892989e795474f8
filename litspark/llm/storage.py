"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litspark.session import work_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Later jobs then read finished files instead of repeating the work, also when an
    executor is lost.
    """
    path = work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Keys that every executor may hold; 8 bytes each.
SHARED_KEYS = 2_000_000


def with_keys(rows: DataFrame, keys: DataFrame, on: str, how: str) -> DataFrame:
    """Semi or anti join of wide rows with a stored column of long keys.

    Few keys are sent to every executor, so that the rows stay where they are; many are
    joined by a shuffle.
    """
    return rows.join(F.broadcast(keys) if keys.count() <= SHARED_KEYS else keys, on, how)

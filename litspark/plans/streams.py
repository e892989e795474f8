"""Streaming jobs over table folders, run to completion with an available-now trigger.

Each call works in a fresh folder under the session's ``spark.checkpoint.dir``;
pass ``work`` to resume an earlier run from its checkpoint instead.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from litspark.session import work_dir
from litspark.streaming import fetch_outcomes, paper_upsert, tei_text
from litspark.streaming.common import stream_table


# Files of a micro-batch.  Each batch opens and commits every partition of the state, however few its rows.
FILES_PER_BATCH = 1_000


def _dirs(spark: SparkSession, purpose: str, work: str | None) -> tuple[str, str]:
    base = work or work_dir(spark, purpose)
    return os.path.join(base, "table"), os.path.join(base, "checkpoint")


def stream_paper_upsert(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """The current paper table after streaming the lookup log through keyed upserts."""
    out, ck = _dirs(spark, "paper_upsert", work)
    return paper_upsert.run_paper_upsert(spark, stream_table(spark, tables_dir, "paper_responses", FILES_PER_BATCH), out, ck)


def stream_fetch_outcomes(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Each download task's outcome after streaming the fetch log (late and repeated rows included)."""
    out, ck = _dirs(spark, "fetch_outcomes", work)
    return fetch_outcomes.run_fetch_outcomes(spark, stream_table(spark, tables_dir, "fetch_attempts", FILES_PER_BATCH), out, ck)


def stream_tei_to_text(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Text of every TEI file after streaming the files, each path once."""
    out, ck = _dirs(spark, "tei_text", work)
    return tei_text.run_tei_text(spark, stream_table(spark, tables_dir, "tei_files", FILES_PER_BATCH), out, ck)

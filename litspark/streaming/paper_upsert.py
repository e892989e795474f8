"""Keep the current paper record per key while paper lookup responses stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litspark.functions import json_string, parse_object
from litspark.operators.enrich import PAPER_FIELDS
from litspark.sinks.versions import KeyedTable
from litspark.streaming.common import run_to_end


def usable_responses(responses: DataFrame) -> DataFrame:
    """Responses whose record is a JSON object with a paper key (``paperId``, else ``paper.paperId``)."""
    parsed = responses.select("seq", "fetched_at", "record", parse_object(F.col("record"), PAPER_FIELDS).alias("_v"))
    v = F.col("_v")
    key = F.coalesce(
        F.when(json_string(v, "$.paperId") != "", json_string(v, "$.paperId")),
        F.when(json_string(v, "$.paper.paperId") != "", json_string(v, "$.paper.paperId")),
    )
    return parsed.select(key.alias("paperId"), "seq", "fetched_at", "record").where(F.col("paperId").isNotNull())


def run_paper_upsert(spark: SparkSession, responses_stream: DataFrame, out_dir: str, checkpoint_dir: str) -> DataFrame:
    """Merge everything available into the keyed table in ``out_dir``, then return its rows, one per paper.

    Each micro-batch becomes a version numbered by its ID, so a batch that is delivered again
    after a stop changes nothing.
    """
    table = KeyedTable(spark, out_dir, "paperId", "seq")
    merged = usable_responses(responses_stream).writeStream.foreachBatch(table.merge)
    run_to_end(merged.option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    return table.compacted()

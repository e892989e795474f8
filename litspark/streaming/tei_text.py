"""Extract text from TEI files as they arrive, each path once, across restarts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litspark.operators import tei
from litspark.streaming.common import append_to_changelog, run_to_end


def text_stream(files: DataFrame) -> DataFrame:
    """XML paths, first arrival of each path only (state holds the seen paths), as text rows."""
    xml = files.where(F.lower(F.col("path")).endswith(".xml")).select("path", "content")
    first = xml.dropDuplicates(["path"])
    return tei.document_text(tei.extract(first))


def run_tei_text(spark: SparkSession, files_stream: DataFrame, out_dir: str, checkpoint_dir: str) -> DataFrame:
    """Process everything available, then return all texts written so far."""
    run_to_end(append_to_changelog(text_stream(files_stream), out_dir, checkpoint_dir))
    return spark.read.parquet(out_dir)

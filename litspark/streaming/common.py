"""Shared pieces of the streaming jobs: sources, sinks and running to completion."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def stream_table(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Read the Parquet table ``<tables_dir>/<name>.parquet`` as a stream.

    A table stored as one file is streamed from its folder with a file-name
    filter (the file source needs a folder); a table stored as a folder of files
    is streamed directly, one file per micro-batch by default.
    """
    path = os.path.join(tables_dir, f"{name}.parquet")
    static = spark.read.parquet(path)
    files = static.inputFiles()
    single_file = len(files) == 1 and files[0].rstrip("/").endswith(f"/{name}.parquet")
    reader = spark.readStream.schema(static.schema).option("maxFilesPerTrigger", max_files_per_trigger)
    if single_file:
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)
    return reader.parquet(path)


def append_to_changelog(df: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Append a stream to a Parquet changelog with the exactly-once file sink."""
    w = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint_dir)
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start(out_dir)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()

"""Web archive records in a content-addressed store.

The archive is two tables.  ``headers`` has each record's exact header; ``payloads`` has
every distinct payload once, under its SHA-256 digest.  A record is put together again by
joining the two, after each payload's bytes have been checked against its digest.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from litspark.llm.storage import stored

#: Payloads of fewer bytes are never replaced by a reference.
LEAST_REVISIT_BYTES = 1000


def _record_uri(page: str) -> Column:
    return F.concat(F.lit("<urn:x-page:"), F.coalesce(F.col(page).cast("string"), F.lit("")), F.lit(">"))


def _header(date: str) -> Column:
    """The record's header up to the empty line; line ends in an address are escaped."""
    uri = F.replace(F.replace(F.coalesce("url", F.lit("")), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    revisit = F.col("refers_to").isNotNull()
    lines = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), _record_uri("page_id")),
        F.concat(F.lit("WARC-Target-URI: "), uri),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("sha1")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), _record_uri("refers_to"))),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.lit("Content-Type: text/html; charset=utf-8"),
        F.concat(F.lit("Content-Length: "), F.when(revisit, F.lit(0)).otherwise(F.col("bytes")).cast("string")),
    ]
    return F.concat(F.concat_ws("\r\n", *lines), F.lit("\r\n\r\n"))


def write_archive(pages: DataFrame, folder: str, date: datetime | None = None) -> None:
    """Archive each row of ``pages`` (page_id, url, html) under ``folder``.

    Of equal payloads of at least LEAST_REVISIT_BYTES, the page with the largest identifier
    becomes the response, and the others revisit it.  Pages without an identifier, and
    repeated rows of that largest page, are responses of their own.  A null html is an
    empty payload.
    """
    date = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumn("address", F.sha2("payload", 256))
    rows.select("address", "payload").dropDuplicates(["address"]).write.option("compression", "zstd").parquet(f"{folder}/payloads")
    records = stored(
        rows.select("page_id", "url", "address", F.sha1("payload").alias("sha1"), F.octet_length("payload").alias("bytes")), "warc-records"
    )
    repeated = records.where(F.col("bytes") >= LEAST_REVISIT_BYTES).groupBy("address").agg(F.max("page_id").alias("response"), F.count("*").alias("n"))
    joined = records.join(stored(repeated.where("n > 1").drop("n"), "warc-repeated"), "address", "left")
    joined = joined.withColumn("refers_to", F.when(F.col("response") != F.col("page_id"), F.col("response")))
    joined.select("address", _header(date).alias("header")).write.option("compression", "zstd").parquet(f"{folder}/headers")


def _checked_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """The stored payloads; one whose bytes don't match its address ends the job."""
    payloads = spark.read.parquet(f"{folder}/payloads")
    wrong = F.raise_error(F.concat(F.lit("stored payload is damaged: "), F.col("address"))).cast("binary")
    return payloads.select("address", F.when(F.sha2("payload", 256) == F.col("address"), F.col("payload")).otherwise(wrong).alias("payload"))


def _field(name: str) -> Column:
    """A header field; only a line feed ends a line, not the other line ends of Unicode."""
    value = F.regexp_extract("header", rf"(?md)^{name}: (.*?)\r?$", 1)
    return F.when(value != "", value)


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every original record as bytes: its header, its block (none for a revisit) and the closing empty lines."""
    revisit = _field("WARC-Type") == "revisit"
    block = F.when(revisit, F.lit(b"")).otherwise(F.col("payload"))
    joined = spark.read.parquet(f"{folder}/headers").join(_checked_payloads(spark, folder), "address")
    return joined.select(F.concat(F.col("header").cast("binary"), block, F.lit(b"\r\n\r\n")).alias("record"))


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Per record, from its stored header and payload: page_id, payload_bytes, payload_digest, record_type, refers_to."""
    payloads = _checked_payloads(spark, folder).select(
        "address", F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha1("payload").alias("payload_digest")
    )
    page = lambda name: F.regexp_extract(_field(name), "<urn:x-page:(-?[0-9]+)>", 1)
    number = lambda name: F.when(page(name) != "", page(name)).cast("long")
    return (
        spark.read.parquet(f"{folder}/headers")
        .select("address", number("WARC-Record-ID").alias("page_id"), _field("WARC-Type").alias("record_type"), number("WARC-Refers-To").alias("refers_to"))
        .join(stored(payloads, "warc-payloads"), "address")
        .select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    )

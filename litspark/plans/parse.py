"""Parse stage: TEI XML files to text blocks, clean text and an error table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litspark.functions import text_file_name as _text_file_name
from litspark.operators import tei
from litspark.session import read_table


def _docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tei.require_documents(tei.scan_tei_files(read_table(spark, tables_dir, "tei_files")))


def _extracted(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    return tei.extract(_docs(spark, tables_dir), **options)


def scan_tei_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The XML documents to extract (each path once) with their sizes; fails when there are none."""
    return _docs(spark, tables_dir).select("path", "size")


def text_file_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The output text file name of each TEI document."""
    return _docs(spark, tables_dir).select("path", _text_file_name(F.col("path")).alias("file_name"))


def tei_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TEI documents that cannot be extracted (malformed or declaring entities)."""
    return tei.tei_errors(_extracted(spark, tables_dir))


def tei_front_matter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title and abstract candidates of each extractable TEI document."""
    return tei.tei_front_matter(_extracted(spark, tables_dir))


def tei_body_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Body paragraphs, headings and sentences of each document in document order."""
    return tei.tei_body_blocks(_extracted(spark, tables_dir))


def tei_fallback_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Body text outside paragraphs (whole sections) that is not already extracted."""
    return tei.tei_fallback_blocks(tei.assemble(_extracted(spark, tables_dir)))


def tei_text_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's ordered blocks: surviving front matter, body blocks, fallback blocks."""
    return tei.tei_text_blocks(tei.assemble(_extracted(spark, tables_dir)))


def tei_to_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean text of every TEI document (blocks joined by a blank line), errors kept."""
    return tei.document_text(_extracted(spark, tables_dir))


def tei_to_text_with_captions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean text with figure and table captions included."""
    return tei.document_text(_extracted(spark, tables_dir, include_captions=True)).select("path", "text")


def tei_to_text_no_citations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean text with numeric and author-year citation markers removed."""
    return tei.document_text(_extracted(spark, tables_dir), remove_citations=True).select("path", "text")


def tei_to_text_keep_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text of reports and annotated bibliographies, with the lists and cited works of their body; errors kept."""
    docs = tei.require_documents(tei.scan_tei_files(read_table(spark, tables_dir, "tei_list_files")))
    return tei.document_text(tei.extract(docs, keep_references=True))

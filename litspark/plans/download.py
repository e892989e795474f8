"""Download stage: manifest, fetch log and document store to outcomes, documents and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from litspark.operators import download
from litspark.session import read_table


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def clean_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manifest rows with an ID and a URL, both stripped; fails when nothing remains."""
    return download.require_rows(download.clean_manifest(_t(spark, tables_dir, "manifest_rows")))


def route_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cleaned manifest row: a download task or an immediate failure and its reason."""
    return download.route_manifest(clean_manifest(spark, tables_dir))


def target_file_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored-document name of every task: cleaned title, else paper ID, plus .pdf."""
    cleaned = clean_manifest(spark, tables_dir)
    return download.target_file_names(download.route_manifest(cleaned), cleaned)


def resolve_name_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct file names for different papers whose titles clean to the same name."""
    return download.resolve_name_collisions(target_file_name(spark, tables_dir))


def skip_existing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per task: whether a non-empty stored file already has its name (skipped on restart)."""
    return download.skip_existing(resolve_name_collisions(spark, tables_dir), _t(spark, tables_dir, "stored_pdfs"))


def validate_pdf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per logged attempt: plausible PDF, accepted PDF and suspiciously small PDF."""
    return download.validate_pdf(_t(spark, tables_dir, "fetch_attempts"))


def download_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cleaned manifest row: skipped, stored (with the accepted attempt) or failed with a reason."""
    manifest = _t(spark, tables_dir, "manifest_rows")
    download.require_rows(download.clean_manifest(manifest))
    out = download.download_outcomes(
        manifest, _t(spark, tables_dir, "fetch_attempts"), _t(spark, tables_dir, "stored_pdfs")
    )
    return out.select(*download.OUTCOME_COLUMNS)


def _outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return download.download_outcomes(
        _t(spark, tables_dir, "manifest_rows"),
        _t(spark, tables_dir, "fetch_attempts"),
        _t(spark, tables_dir, "stored_pdfs"),
    )


def failure_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The failure report: one row per failed manifest row with its reason."""
    return download.failure_records(_outcomes(spark, tables_dir))


def stored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The accepted PDF bytes a download run stores, one row per file name."""
    return download.stored_documents(_outcomes(spark, tables_dir), _t(spark, tables_dir, "fetch_attempts"))


def download_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of one download run: rows, drops, tasks, outcomes, failures and small PDFs."""
    return download.download_report(_t(spark, tables_dir, "manifest_rows"), _outcomes(spark, tables_dir))


def host_fetch_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per host: tasks, requests, accepted tasks, error rows and tasks needing a fallback."""
    return download.host_fetch_summary(_t(spark, tables_dir, "fetch_attempts"))

"""The four stages and the scoring job end to end, writing their outputs under one folder.

Each runner reads the tables of ``tables_dir``, writes its results under
``out_dir`` and returns the paths it wrote.  A second run into the same folder stores no
response and no document twice.  Outputs are Parquet unless a human
reads them (hit files, review table, failure report are CSV).
"""

from __future__ import annotations

import logging
import os
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litspark.functions import text_file_name
from litspark.operators import download, enrich, harvest, review, scoring, snowball, tei, works
from litspark.operators.rounds import Service, fetch_documents
from litspark.plans.select import SelectInputs
from litspark.session import ensure_checkpoint_dir, read_table, work_dir
from litspark.settings import ScoringSettings
from litspark.sinks import writers

log = logging.getLogger(__name__)


def run_collect(spark: SparkSession, tables_dir: str, out_dir: str, as_of: datetime | None = None) -> dict[str, str]:
    """Archive every captured page by run, write one hit file per mode and the ledgers beside them."""
    pages = read_table(spark, tables_dir, "search_pages")
    specs = read_table(spark, tables_dir, "search_specs")
    paths = {k: os.path.join(out_dir, k) for k in ("archive", "hits", "ledger", "mode_ledger")}
    writers.write_raw_archive(pages.withColumn("kind", F.lit("search_page")), paths["archive"], "page_id")
    writers.write_hit_files(harvest.collect_hits(pages, specs), paths["hits"])
    ledger = harvest.harvest_ledger(pages, specs)
    writers.write_table(ledger, paths["ledger"])
    writers.write_table(harvest.mode_ledger(ledger, as_of or datetime.now(timezone.utc)), paths["mode_ledger"])
    return paths


def run_select(spark: SparkSession, tables_dir: str, out_dir: str, as_of: datetime | None = None) -> dict[str, str]:
    """Write the enriched dataset, the review CSV, the enrichment summary and the raw lookups."""
    s = SelectInputs(spark, tables_dir)
    paths = {k: os.path.join(out_dir, k) for k in ("dataset", "review", "stats", "status", "lookups")}
    writers.write_table(s.dataset, paths["dataset"])
    dataset = spark.read.parquet(paths["dataset"])
    writers.write_review_csv(enrich.review_table(dataset), paths["review"])
    writers.write_table(
        enrich.enrichment_stats(s.candidates, dataset, s.fields, as_of or datetime.now(timezone.utc)), paths["stats"]
    )
    writers.write_table(enrich.enrichment_status(s.candidates, s.fields, s.table("paper_responses")), paths["status"])
    for name in ("paper_responses", "author_responses", "reference_responses"):
        writers.write_raw_archive(s.table(name).withColumn("kind", F.lit(name)), paths["lookups"], "seq")
    return paths


def run_download(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, str]:
    """Route the manifest, skip stored files, store accepted PDFs and write the failure report."""
    manifest = read_table(spark, tables_dir, "manifest_rows")
    attempts = read_table(spark, tables_dir, "fetch_attempts")
    download.require_rows(download.clean_manifest(manifest))
    log.info("manifest rows dropped for a missing ID or URL: %d", download.manifest_drop_count(manifest))
    paths = {k: os.path.join(out_dir, k) for k in ("outcomes", "documents", "failures_csv", "failures_ids", "report")}
    own = writers.written_before(spark, paths["documents"], "file_name string, size long")
    stored = read_table(spark, tables_dir, "stored_pdfs").select("file_name", "size").union(own)
    writers.write_table(download.download_outcomes(manifest, attempts, stored), paths["outcomes"])
    outcomes = spark.read.parquet(paths["outcomes"])
    writers.write_documents(download.stored_documents(outcomes, attempts), paths["documents"])
    writers.write_failures(download.failure_records(outcomes), paths["failures_csv"], paths["failures_ids"])
    writers.write_table(download.download_report(manifest, outcomes), paths["report"])
    return paths


def fetch_and_store(manifest: DataFrame, stored: DataFrame, hosts: Service, out_dir: str, earlier: DataFrame | None = None) -> dict[str, str]:
    """Fetch the documents of a manifest into a new log, store the accepted ones and report failures.

    ``hosts`` answers the document requests (see ``rounds.fetch_documents``).  A call that was
    stopped goes on from the log in ``out_dir``.
    """
    download.require_rows(download.clean_manifest(manifest))
    paths = {k: os.path.join(out_dir, k) for k in ("log", "outcomes", "documents", "failures_csv", "failures_ids")}
    own = writers.written_before(manifest.sparkSession, paths["documents"], "file_name string")
    planned = download.planned_downloads(manifest, stored)
    attempts = fetch_documents(download.documents_to_fetch(planned), hosts, paths["log"], earlier)
    writers.write_table(download.outcomes_of(planned, attempts), paths["outcomes"])
    outcomes = manifest.sparkSession.read.parquet(paths["outcomes"])
    documents = download.stored_documents(outcomes, attempts).join(own, "file_name", "left_anti")
    writers.write_documents(documents, paths["documents"])
    writers.write_failures(download.failure_records(outcomes), paths["failures_csv"], paths["failures_ids"])
    return paths


def run_parse(spark: SparkSession, tables_dir: str, out_dir: str, **options) -> dict[str, str]:
    """Write one text per TEI document and a table of the documents that failed."""
    docs = tei.require_documents(tei.scan_tei_files(read_table(spark, tables_dir, "tei_files")))
    paths = {k: os.path.join(out_dir, k) for k in ("extracted", "texts", "errors")}
    writers.write_table(tei.extract(docs, **options), paths["extracted"])
    ex = spark.read.parquet(paths["extracted"])
    writers.write_texts(tei.document_text(ex), paths["texts"])
    writers.write_table(tei.tei_errors(ex), paths["errors"])
    return paths


def run_review(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, str]:
    """From candidates to clean text: a manifest of all papers, their stored documents and their texts.

    ``corpus`` has one row per paper: its first candidate row and title, the address and outcome
    of its document (``no_url`` without an address), and its text when there is one.  A second
    run into the same folder stores no document twice.
    """
    tables = {n: read_table(spark, tables_dir, n) for n in ("fetch_attempts", "stored_pdfs", "tei_files")}
    paths = {k: os.path.join(out_dir, k) for k in ("manifest", "outcomes", "documents", "failures_csv", "failures_ids", "texts", "corpus")}
    papers = works.first_rows(SelectInputs(spark, tables_dir).dataset)
    writers.write_table(papers.select("paperId", "open_access_pdf_url", "title", F.col("_prov_csv_row").alias("row_idx")), paths["manifest"])
    manifest = spark.read.parquet(paths["manifest"])

    with_url = manifest.where("open_access_pdf_url is not null")
    writers.write_table(download.download_outcomes(with_url, tables["fetch_attempts"], tables["stored_pdfs"]), paths["outcomes"])
    outcomes = spark.read.parquet(paths["outcomes"])
    own = writers.written_before(spark, paths["documents"], "file_name string")
    documents = download.stored_documents(outcomes, tables["fetch_attempts"]).join(own, "file_name", "left_anti")
    writers.write_documents(documents, paths["documents"])
    writers.write_failures(download.failure_records(outcomes), paths["failures_csv"], paths["failures_ids"])

    # Only the documents that are there are parsed; of several files of one name the first that has no error counts.
    there = outcomes.where("outcome in ('stored', 'skipped')").select(F.regexp_replace("file_name", r"\.pdf$", ".txt").alias("name")).distinct()
    files = tei.scan_tei_files(tables["tei_files"]).withColumn("name", text_file_name(F.col("path"))).join(there, "name", "left_semi")
    texts = tei.document_text(tei.extract(files.select("path", "content"))).where("error is null")
    writers.write_texts(texts.groupBy("file_name").agg(F.min_by("text", "path").alias("text")), paths["texts"])

    found = spark.read.parquet(paths["texts"]).withColumn("file_name", F.regexp_replace("file_name", r"\.txt$", ".pdf"))
    judged = outcomes.select("row_idx", "file_name", "outcome").join(found, "file_name", "left")
    judged = judged.withColumn("text", F.when(F.col("outcome") != "failed", F.col("text")))
    corpus = manifest.join(judged, "row_idx", "left").select(
        "paperId", F.col("row_idx").alias("first_row"), "title", F.col("open_access_pdf_url").alias("url"),
        "file_name", F.coalesce("outcome", F.lit("no_url")).alias("outcome"), "text",
    )
    writers.write_table(corpus, paths["corpus"])
    return paths


def review_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per candidate paper with the outcome of its download and its text, in a new folder."""
    return spark.read.parquet(run_review(spark, tables_dir, work_dir(spark, "review"))["corpus"])


def review_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records found, duplicates, works screened, documents sought and retrieved, texts obtained."""
    s = SelectInputs(spark, tables_dir)
    return review.review_flow(s.candidates, works.unique_works(s.candidates, s.fields), review_corpus(spark, tables_dir))


def run_snowball(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, str]:
    """Write the works that the texts cite, those the searches missed (most cited first), and the documents that failed."""
    paths = {k: os.path.join(out_dir, k) for k in ("cited", "works", "missed", "errors")}
    files = [read_table(spark, tables_dir, n).select("path", "content") for n in ("tei_files", "tei_list_files")]
    writers.write_table(snowball.cited_works(tei.scan_tei_files(files[0].union(files[1]))), paths["cited"])
    cited = spark.read.parquet(paths["cited"])
    writers.write_table(cited.where("kind is not null").select("path", "kind", "error"), paths["errors"])
    candidates = SelectInputs(spark, tables_dir, materialize=False).candidates
    writers.write_table(snowball.snowball_works(cited, candidates), paths["works"])
    missed = spark.read.parquet(paths["works"]).where("not found")
    writers.write_table(missed.drop("found").orderBy(F.desc("cited_by"), "title_key"), paths["missed"])
    return paths


def snowball_works(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every work that the texts cite, with the number of citing documents and whether the searches found it."""
    return spark.read.parquet(run_snowball(spark, tables_dir, work_dir(spark, "snowball"))["works"])


def run_scoring(spark: SparkSession, tables_dir: str, out_dir: str, settings: ScoringSettings = ScoringSettings()) -> dict[str, str]:
    """Write the ranked top of the list and the stability of all ranks, with the weights used."""
    from litspark.plans.scoring import METRICS_AS_OF

    ensure_checkpoint_dir(spark)
    s = SelectInputs(spark, tables_dir)
    metrics = scoring.paper_metrics(s.dataset, METRICS_AS_OF).checkpoint(eager=True)
    clipped = scoring.clip_normalize(metrics, lo_q=settings.clip_low, hi_q=settings.clip_high).checkpoint()
    paths = {k: os.path.join(out_dir, k) for k in ("ranked", "stability")}
    writers.write_ranked(scoring.rank_papers(clipped, s.candidates, settings.top_k, settings.weights), settings.weights, paths["ranked"])
    writers.write_ranked(scoring.rank_stability(clipped, settings.weights, settings.top_k), settings.weights, paths["stability"])
    return paths

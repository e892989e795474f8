"""Download: manifest rows to download tasks, fetch outcomes, stored documents and failures.

The fetch log (``fetch_attempts``) holds every document request with its response
bytes.  Bytes are reduced to three flags (plausible, accepted, small) at the scan,
so no shuffle carries PDF content except the final pick of accepted documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from litspark.functions import host_of, strip_ws, target_file_name
from litspark.session import ensure_checkpoint_dir

# First bytes of every PDF file.
PDF_MAGIC = "X'255044462D'"  # b"%PDF-"
# Documents shorter than this many bytes are accepted but flagged as small.
SMALL_PDF_BYTES = 1024
# URL spellings that mean "no URL", compared without case.
MISSING_URLS = ("nan", "none")

REASON_EMPTY_ID = "empty paperId"
REASON_BAD_URL = "missing/invalid URL"
REASON_FETCH = "download failed (all retries) for "


class EmptyManifestError(ValueError):
    """Raised when no manifest row survives cleaning."""


def require_manifest_columns(df: DataFrame) -> DataFrame:
    """Trim header names and require the ``paperId`` and ``open_access_pdf_url`` columns."""
    renamed = df.toDF(*[c.strip() for c in df.columns])
    missing = {"paperId", "open_access_pdf_url"} - set(renamed.columns)
    if missing:
        raise ValueError(f"manifest lacks required columns: {sorted(missing)}")
    return renamed


def clean_manifest(manifest: DataFrame) -> DataFrame:
    """Drop rows with a NULL ID or URL; strip white space from ID and URL; title unchanged."""
    m = require_manifest_columns(manifest)
    title = F.col("title") if "title" in m.columns else F.lit(None).cast("string")
    return m.where(F.col("paperId").isNotNull() & F.col("open_access_pdf_url").isNotNull()).select(
        "row_idx",
        strip_ws(F.col("paperId")).alias("paperId"),
        strip_ws(F.col("open_access_pdf_url")).alias("url"),
        title.alias("title"),
    )


def manifest_drop_count(manifest: DataFrame) -> int:
    """Number of manifest rows that cleaning drops (NULL ID or NULL URL)."""
    m = require_manifest_columns(manifest)
    return m.where(F.col("paperId").isNull() | F.col("open_access_pdf_url").isNull()).count()


def require_rows(cleaned: DataFrame) -> DataFrame:
    """Fail when the cleaned manifest is empty (one cheap ``limit 1`` probe)."""
    if cleaned.isEmpty():
        raise EmptyManifestError("no manifest row has both a paperId and a URL")
    return cleaned


def route_manifest(cleaned: DataFrame) -> DataFrame:
    """Per cleaned row: a download task, or an immediate failure and its reason."""
    empty_id = F.col("paperId") == ""
    bad_url = (F.col("url") == "") | F.lower(F.col("url")).isin(*MISSING_URLS)
    return cleaned.select(
        "row_idx",
        F.when(empty_id, F.concat(F.lit("<row-"), F.col("row_idx").cast("string"), F.lit(">")))
        .otherwise(F.col("paperId"))
        .alias("identifier"),
        "url",
        F.when(empty_id | bad_url, "failed").otherwise("task").alias("route"),
        F.when(empty_id, REASON_EMPTY_ID).when(bad_url, REASON_BAD_URL).alias("reason"),
    )


def target_file_names(routed: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Base file name of every task: cleaned title, else the paper ID, plus '.pdf'."""
    tasks = routed.where(F.col("route") == "task").select("row_idx")
    t = cleaned.join(tasks, "row_idx", "left_semi")
    return t.select("row_idx", "paperId", target_file_name(F.col("title"), F.col("paperId")).alias("base_name"))


def resolve_name_collisions(named: DataFrame) -> DataFrame:
    """Distinct names for different papers whose titles clean to the same file name.

    The lowest row of a name keeps it; later rows of another paper get the paper ID
    appended.  Later rows of the same paper keep the name and are duplicates.
    Group winners come from partial ``min_by`` aggregates joined back, so a name
    shared by many rows never lands in a single window partition.
    """
    first = named.groupBy("base_name").agg(F.min_by("paperId", "row_idx").alias("_first"))
    stem = F.expr("substring(base_name, 1, length(base_name) - 4)")
    renamed = named.join(first, "base_name").withColumn(
        "file_name",
        F.when(F.col("paperId") == F.col("_first"), F.col("base_name")).otherwise(
            F.concat(stem, F.lit("_"), F.col("paperId"), F.lit(".pdf"))
        ),
    )
    earliest = renamed.groupBy("file_name", "paperId").agg(F.min("row_idx").alias("_min_row"))
    return renamed.join(earliest, ["file_name", "paperId"]).select(
        "row_idx", "paperId", "file_name", (F.col("row_idx") != F.col("_min_row")).alias("duplicate")
    )


def skip_existing(resolved: DataFrame, stored: DataFrame) -> DataFrame:
    """Mark tasks whose file is already stored with non-zero size as done (skipped)."""
    done = stored.where(F.col("size") > 0).select("file_name").distinct().withColumn("_done", F.lit(True))
    return resolved.join(done, "file_name", "left").select(
        "row_idx", "file_name", F.coalesce(F.col("_done"), F.lit(False)).alias("skipped")
    )


def starts_pdf(content: Column) -> Column:
    """True when the bytes start as a PDF file does."""
    return F.coalesce(F.substring(content, 1, 5) == F.expr(PDF_MAGIC), F.lit(False))


def judged_attempts(attempts: DataFrame) -> DataFrame:
    """The fetch log with its bytes reduced to flags; ``content`` is not carried on."""
    starts = starts_pdf(F.col("content"))
    accepted = F.coalesce(F.col("status_code") == 200, F.lit(False)) & starts
    probe = F.coalesce(F.lower(F.col("content_type")).contains("pdf"), F.lit(False)) | starts
    return attempts.select(
        "attempt_id",
        "paper_id",
        "url",
        "strategy",
        "attempt",
        "requested_at",
        "status_code",
        probe.alias("probe_ok"),
        accepted.alias("accepted"),
        (accepted & (F.length("content") < SMALL_PDF_BYTES)).alias("small"),
    )


def validate_pdf(attempts: DataFrame) -> DataFrame:
    """Per logged attempt (exact repeats once): plausible, accepted and small PDF flags."""
    j = judged_attempts(attempts)
    return j.groupBy("attempt_id").agg(
        F.max("probe_ok").alias("probe_ok"), F.max("accepted").alias("accepted"), F.max("small").alias("small")
    )


def attempt_summary(judged: DataFrame) -> DataFrame:
    """Per (paper_id, url): distinct attempts and the earliest accepted one (ties: lowest id)."""
    order = F.when(F.col("accepted"), F.struct("requested_at", "attempt_id"))
    pick = F.struct("attempt_id", "strategy", "attempt", "small", "requested_at")
    return judged.groupBy("paper_id", "url").agg(
        F.count_distinct("attempt_id").alias("attempts"),
        F.min_by(F.when(F.col("accepted"), pick), order).alias("chosen"),
        F.max("requested_at").alias("last_requested_at"),
    )


OUTCOME_COLUMNS = [
    "row_idx", "paperId", "url", "file_name", "outcome", "reason", "strategy", "attempt",
    "attempts", "small_pdf",
]


def routed_manifest(manifest: DataFrame) -> DataFrame:
    """Cleaned rows with their route, reason, identifier and base file name, in one projection."""
    cleaned = clean_manifest(manifest)
    routed = route_manifest(cleaned).drop("url")
    base = F.when(F.col("route") == "task", target_file_name(F.col("title"), F.col("paperId")))
    return cleaned.join(routed, "row_idx").withColumn("base_name", base)


def planned_downloads(manifest: DataFrame, stored: DataFrame) -> DataFrame:
    """Cleaned manifest rows with their route and, for tasks, ``file_name`` and whether it is stored (``skipped``).

    The routed manifest (one narrow row per manifest row) is stored once with a reliable
    checkpoint, since the collision rules join it with itself.
    """
    ensure_checkpoint_dir(manifest.sparkSession)
    routed = routed_manifest(manifest).checkpoint(eager=True)
    named = resolve_name_collisions(routed.where(F.col("route") == "task").select("row_idx", "paperId", "base_name"))
    return routed.join(skip_existing(named, stored), "row_idx", "left")


def documents_to_fetch(planned: DataFrame) -> DataFrame:
    """Each (paperId, url) of the tasks whose document is not stored yet, once."""
    return planned.where((F.col("route") == "task") & ~F.col("skipped")).select("paperId", "url").distinct()


def download_outcomes(manifest: DataFrame, attempts: DataFrame, stored: DataFrame) -> DataFrame:
    """One outcome per cleaned manifest row: skipped, stored or failed (with its reason)."""
    return outcomes_of(planned_downloads(manifest, stored), attempts)


def outcomes_of(planned: DataFrame, attempts: DataFrame) -> DataFrame:
    """The outcome of each planned download by the fetch log.

    The log is reduced to one summary row per task before it meets the manifest.
    Keeps ``_attempt_id``, the accepted attempt of stored rows, for ``stored_documents``.
    """
    summary = attempt_summary(judged_attempts(attempts)).withColumnRenamed("url", "_aurl")
    tasks = planned.where(F.col("route") == "task").join(
        summary, (F.col("paperId") == F.col("paper_id")) & (F.col("url") == F.col("_aurl")), "left"
    )
    chosen = F.col("chosen")
    outcome = F.when(F.col("skipped"), "skipped").when(chosen.isNotNull(), "stored").otherwise("failed")
    stored_ok = outcome == "stored"
    task_rows = tasks.select(
        "row_idx",
        "paperId",
        "url",
        "file_name",
        outcome.alias("outcome"),
        F.when(outcome == "failed", F.concat(F.lit(REASON_FETCH), F.col("url"))).alias("reason"),
        F.when(stored_ok, chosen["strategy"]).alias("strategy"),
        F.when(stored_ok, chosen["attempt"]).cast("int").alias("attempt"),
        F.when(F.col("skipped"), 0).otherwise(F.coalesce(F.col("attempts"), F.lit(0))).cast("int").alias("attempts"),
        F.when(stored_ok, chosen["small"]).alias("small_pdf"),
        F.when(stored_ok, chosen["attempt_id"]).alias("_attempt_id"),
    )
    failed_rows = planned.where(F.col("route") == "failed").select(
        "row_idx",
        F.col("identifier").alias("paperId"),
        "url",
        F.lit(None).cast("string").alias("file_name"),
        F.lit("failed").alias("outcome"),
        "reason",
        F.lit(None).cast("string").alias("strategy"),
        F.lit(None).cast("int").alias("attempt"),
        F.lit(0).alias("attempts"),
        F.lit(None).cast("boolean").alias("small_pdf"),
        F.lit(None).cast("long").alias("_attempt_id"),
    )
    return task_rows.unionByName(failed_rows)


def failure_records(outcomes: DataFrame) -> DataFrame:
    """The failure report: (row_idx, paperId, url, reason) of every failed row."""
    return outcomes.where(F.col("outcome") == "failed").select("row_idx", "paperId", "url", "reason")


def stored_documents(outcomes: DataFrame, attempts: DataFrame) -> DataFrame:
    """Accepted PDF bytes under their file names, one row per distinct stored name.

    The chosen attempt IDs (one per stored name) are joined to the accepted part of
    the log, which adaptive execution broadcasts-joins when the picks are small, so
    only chosen documents move; copies of a logged attempt are then dropped by name.
    """
    picks = (
        outcomes.where(F.col("outcome") == "stored")
        .groupBy("file_name")
        .agg(F.min_by(F.struct("paperId", "_attempt_id"), F.col("row_idx")).alias("p"))
        .select("file_name", F.col("p.paperId").alias("paperId"), F.col("p._attempt_id").alias("attempt_id"))
    )
    accepted = attempts.where(
        (F.col("status_code") == 200) & starts_pdf(F.col("content"))
    ).select("attempt_id", "content")
    return (
        picks.join(accepted, "attempt_id")
        .dropDuplicates(["file_name"])
        .select("file_name", "paperId", F.length("content").cast("long").alias("size"), "content")
    )


def download_report(manifest: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Counts of one download run: rows in and dropped, tasks, outcomes and small PDFs."""
    m = require_manifest_columns(manifest)
    rows_in = m.select(F.count(F.lit(1))).scalar()
    rows_dropped = m.select(
        F.count_if(F.col("paperId").isNull() | F.col("open_access_pdf_url").isNull())
    ).scalar()
    o = outcomes.agg(
        F.count_if(F.col("file_name").isNotNull()).alias("tasks"),
        F.count_if(F.col("outcome") == "skipped").alias("skipped"),
        F.count_if(F.col("outcome") == "stored").alias("stored"),
        F.count_if(F.col("reason").isin(REASON_EMPTY_ID, REASON_BAD_URL)).alias("failed_routing"),
        F.count_if((F.col("outcome") == "failed") & F.col("file_name").isNotNull()).alias("failed_fetch"),
        F.count_if(F.coalesce(F.col("small_pdf"), F.lit(False))).alias("small_pdfs"),
    )
    # The manifest counts join the single outcome row as scalar subqueries.
    return o.select(
        rows_in.alias("rows_in"),
        rows_dropped.alias("rows_dropped"),
        "tasks",
        "skipped",
        "stored",
        "failed_routing",
        "failed_fetch",
        (F.col("failed_routing") + F.col("failed_fetch")).alias("failed_total"),
        "small_pdfs",
    )


def host_fetch_summary(attempts: DataFrame) -> DataFrame:
    """Per host: tasks, requests, accepted tasks, error rows and tasks that needed a fallback.

    Attempts are first reduced per task (a handful of rows each), then summed per
    host, so the busiest host only ever receives partial sums.
    """
    j = judged_attempts(attempts)
    err = F.col("status_code").isNull() | (F.col("status_code") != 200)
    per_attempt = j.groupBy("paper_id", "url", "attempt_id").agg(
        F.max("accepted").alias("accepted"),
        F.max(err).alias("error"),
        F.max(F.col("strategy") != "primary").alias("fallback"),
    )
    per_task = per_attempt.groupBy("paper_id", "url").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max("accepted").alias("accepted"),
        F.count_if("error").alias("errors"),
        F.max("fallback").alias("fallback"),
    )
    return (
        per_task.withColumn("host", host_of(F.col("url")))
        .groupBy("host")
        .agg(
            F.count(F.lit(1)).alias("tasks"),
            F.sum("attempts").cast("long").alias("attempts"),
            F.count_if("accepted").alias("accepted_tasks"),
            F.sum("errors").cast("long").alias("error_rows"),
            F.count_if("fallback").alias("fallback_tasks"),
        )
    )

"""Requests to remote services in rounds, with every answer stored before the next round.

A round joins the requests that are still open with what is stored, sends them to a service
and appends its answers.  A job that stops at any point goes on from the stored answers.

A service is a function from a table of requests to a table of answers.  It may send the
requests over HTTP (``litspark.operators.fetch``) or join them with answers kept earlier.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from litspark.operators.download import starts_pdf
from litspark.session import ensure_checkpoint_dir
from litspark.sinks.writers import written_before

Service = Callable[[DataFrame], DataFrame]

# The page archive, with the continuation token of each page beside its body.
ARCHIVE_COLUMNS = "page_id long, run_id long, spec_id long, page_no int, http_status int, fetched_at timestamp, body string"

# Lookups of one round; a stop loses at most these.
LOOKUPS_AT_ONCE = 100_000

# How a document is asked for, in this order, until it is accepted.
FETCH_STEPS = (("primary", 1), ("primary", 2), ("primary", 3), ("primary", 4), ("http2", 1), ("browser", 1))

# The fetch log, without the two columns that its folders are named by.
LOG_COLUMNS = (
    "attempt_id long, paper_id string, url string, requested_at timestamp, status_code int, "
    "content_type string, content binary, error string"
)


def _names(schema: str) -> list[str]:
    return [c.split()[0] for c in schema.split(", ")]


def open_runs(runs: DataFrame, archive: DataFrame) -> DataFrame:
    """Runs that go on, with their ``next_page_no`` and ``token``.

    A run starts at page 0 and goes on after a page with status 200 and a token.
    """
    last = F.max_by(F.struct("page_no", "http_status", "token"), F.struct("page_no", "fetched_at")).alias("last")
    state = runs.join(archive.groupBy("run_id").agg(last), "run_id", "left")
    goes_on = F.col("last").isNull() | ((F.col("last.http_status") == 200) & F.col("last.token").isNotNull())
    following = F.coalesce(F.col("last.page_no") + 1, F.lit(0)).cast("int")
    return state.where(goes_on).withColumns({"next_page_no": following, "token": F.col("last.token")}).drop("last")


def collect_pages(runs: DataFrame, service: Service, path: str) -> None:
    """Archive the pages of every run (``run_id`` and the columns of its spec) in ``path``.

    The service gets the open runs and answers each with one or more of its next pages.
    """
    spark = runs.sparkSession
    ensure_checkpoint_dir(spark)
    before = None
    while True:
        archive = written_before(spark, path, "run_id long, page_no int, http_status int, fetched_at timestamp, token string")
        still_open = open_runs(runs, archive).checkpoint()
        state = still_open.agg(F.count("*"), F.sum("next_page_no")).first()
        if not state[0]:
            return
        if state == before:
            raise RuntimeError(f"the search service left {state[0]} open runs without a page")
        before = state
        pages = service(still_open).select(*_names(ARCHIVE_COLUMNS))
        pages.withColumn("token", F.from_json("body", "token string")["token"]).write.mode("append").parquet(path)


def place(key: str) -> Column:
    """Where a key comes in the order of rounds: its hash, from 0 to 2**32 - 1."""
    return F.shiftrightunsigned(F.xxhash64(key), 32)


def look_up(ids: DataFrame, service: Service, path: str, key: str, at_once: int = LOOKUPS_AT_ONCE) -> None:
    """Store the service's answers to the distinct ``id`` values that ``path`` has none for.

    ``key`` is the column of an answer that repeats the requested ID.  Every round asks for the
    IDs of one range of ``place``, so a service that keeps answers in that order reads each once.
    """
    ensure_checkpoint_dir(ids.sparkSession)
    answered = written_before(ids.sparkSession, path, f"{key} string").withColumnRenamed(key, "id")
    missing = ids.select("id").distinct().join(answered, "id", "left_anti").checkpoint()
    rounds = -(-missing.count() // at_once)
    for k in range(rounds):
        service(missing.where(F.shiftright(place("id") * rounds, 32) == k)).write.mode("append").parquet(path)
    if not rounds and answered.isEmpty():  # an empty table is a result too
        service(missing).write.mode("append").parquet(path)


def fetch_documents(tasks: DataFrame, service: Service, path: str, earlier: DataFrame | None = None) -> DataFrame:
    """Ask for the document of every distinct (paperId, url) step by step; return the fetch log in ``path``.

    The service gets ``paper_id``, ``url``, ``strategy`` and ``attempt`` and gives one answer for
    each row.  A status of 200 and content that starts as a PDF ends the task; every request is
    one row of the log.  Attempt IDs are higher than those of the ``earlier`` log.
    """
    spark = tasks.sparkSession
    ensure_checkpoint_dir(spark)
    last_id = earlier.agg(F.max("attempt_id")).first()[0] if earlier is not None else None
    key = ["paper_id", "url"]
    still_open = tasks.select(F.col("paperId").alias("paper_id"), "url").distinct().checkpoint()
    for strategy, attempt in FETCH_STEPS:
        folder = f"{path}/strategy={strategy}/attempt={attempt}"
        asked = written_before(spark, folder, "attempt_id long, paper_id string, url string")
        last_id = max(last_id or 0, asked.agg(F.max("attempt_id")).first()[0] or 0)
        requests = still_open.join(asked, key, "left_anti").withColumns({"strategy": F.lit(strategy), "attempt": F.lit(attempt)})
        answers = service(requests).withColumn("attempt_id", F.monotonically_increasing_id() + last_id + 1)
        answers.select(*_names(LOG_COLUMNS)).write.mode("append").parquet(folder)
        log = written_before(spark, folder, LOG_COLUMNS)
        last_id = max(last_id, log.agg(F.max("attempt_id")).first()[0] or 0)
        accepted = log.where((F.col("status_code") == 200) & starts_pdf(F.col("content"))).select(key)
        still_open = still_open.join(accepted, key, "left_anti").checkpoint()
    return spark.read.schema(f"{LOG_COLUMNS}, strategy string, attempt int").parquet(path)

"""Streaming jobs end with the same tables as their batch counterparts, also after a restart."""

import os

from litspark.operators import download, enrich
from litspark.plans import parse, streams
from litspark.session import read_table, work_dir


def as_set(df, cols):
    return {tuple(r[c] for c in cols) for r in df.select(*cols).collect()}


def test_paper_upsert_equals_latest_record(spark, data_dir):
    tables = os.path.join(data_dir, "odd")
    cols = ["paperId", "seq", "fetched_at", "record"]
    got = streams.stream_paper_upsert(spark, tables)
    want = enrich.latest_paper_record(read_table(spark, tables, "paper_responses"))
    assert as_set(got, cols) == as_set(want, cols)


def test_fetch_outcomes_equal_batch_summary_after_restart(spark, data_dir):
    tables = os.path.join(data_dir, "odd")
    work = work_dir(spark, "test-fetch")
    first = as_set(streams.stream_fetch_outcomes(spark, tables, work=work), ["paper_id", "url", "attempts"])
    # A second run on the same checkpoint finds nothing new and must not change the table.
    again = streams.stream_fetch_outcomes(spark, tables, work=work)
    cols = ["paper_id", "url", "attempts", "accepted", "accepted_attempt_id", "last_requested_at"]
    s = download.attempt_summary(download.judged_attempts(read_table(spark, tables, "fetch_attempts")))
    want = {
        (r["paper_id"], r["url"], r["attempts"], r["chosen"] is not None,
         None if r["chosen"] is None else r["chosen"]["attempt_id"], r["last_requested_at"])
        for r in s.collect()
    }
    assert as_set(again, cols) == want
    assert first == {w[:3] for w in want}


def test_tei_stream_equals_batch(spark, data_dir):
    tables = os.path.join(data_dir, "odd")
    cols = ["path", "file_name", "text", "error"]
    got = streams.stream_tei_to_text(spark, tables)
    assert got.count() == got.select("path").distinct().count()
    assert as_set(got, cols) == as_set(parse.tei_to_text(spark, tables), cols)


def batches(work):
    return [f for f in os.listdir(os.path.join(work, "checkpoint", "commits")) if f.isdigit()]


def test_files_that_wait_share_a_batch(spark, tmp_path):
    # Made up for the test: attempts of two tasks, the first one delivered in two files.
    rows = [
        (1, "p", "http://a/1", "primary", 1, 200, "text/html", b"<html>"), (2, "p", "http://a/1", "primary", 2, 200, "application/pdf", b"%PDF-1"),
        (3, "q", "http://a/2", "primary", 1, 404, None, None), (1, "p", "http://a/1", "primary", 1, 200, "text/html", b"<html>"),
    ]
    log = spark.createDataFrame(rows, "attempt_id long, paper_id string, url string, strategy string, attempt int, status_code int, content_type string, content binary")
    log = log.selectExpr("*", "timestamp_seconds(attempt_id) as requested_at")
    texts = spark.range(4).selectExpr("concat(id, '.xml') as path", "cast('<TEI/>' as binary) as content")
    for k in range(4):
        log.where(f"attempt_id = {k % 3 + 1}").limit(1).coalesce(1).write.mode("append").parquet(f"{tmp_path}/fetch_attempts.parquet")
        texts.where(f"id = {k}").coalesce(1).write.mode("append").parquet(f"{tmp_path}/tei_files.parquet")
    got = streams.stream_fetch_outcomes(spark, str(tmp_path), work=f"{tmp_path}/outcomes")
    assert as_set(got, ["paper_id", "attempts", "accepted", "accepted_attempt_id"]) == {("p", 2, True, 2), ("q", 1, False, None)}
    assert streams.stream_tei_to_text(spark, str(tmp_path), work=f"{tmp_path}/texts").count() == 4
    assert len(batches(f"{tmp_path}/outcomes")) == len(batches(f"{tmp_path}/texts")) == 1

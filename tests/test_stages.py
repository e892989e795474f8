"""Stage runners write complete, re-readable outputs."""

import os
import tempfile

from litspark.plans import stages


def test_stages_write_their_outputs(spark, data_dir):
    tables = os.path.join(data_dir, "odd")
    out = tempfile.mkdtemp(prefix="stages-")
    c = stages.run_collect(spark, tables, os.path.join(out, "collect"))
    s = stages.run_select(spark, tables, os.path.join(out, "select"))
    d = stages.run_download(spark, tables, os.path.join(out, "download"))
    p = stages.run_parse(spark, tables, os.path.join(out, "parse"))
    r = stages.run_scoring(spark, tables, os.path.join(out, "scoring"))
    assert spark.read.parquet(s["dataset"]).count() == spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(s["review"]).count()
    report = spark.read.parquet(d["report"]).first()
    assert report["failed_total"] == spark.read.option("header", True).csv(d["failures_csv"]).count()
    docs = spark.read.parquet(d["documents"]).collect()
    assert all(bytes(x["content"][:5]) == b"%PDF-" for x in docs)
    assert spark.read.parquet(r["ranked"]).count() == 50
    assert spark.read.parquet(p["errors"]).count() > 0
    assert spark.read.parquet(c["ledger"]).count() > 0


def test_a_second_run_stores_nothing_twice(spark, data_dir):
    tables = os.path.join(data_dir, "odd")
    out = tempfile.mkdtemp(prefix="stages-")
    counts = []
    for _ in range(2):
        c = stages.run_collect(spark, tables, os.path.join(out, "collect"))
        d = stages.run_download(spark, tables, os.path.join(out, "download"))
        counts.append((spark.read.json(c["archive"]).count(), spark.read.parquet(d["documents"]).count()))
    assert counts[0] == counts[1] and min(counts[0]) > 0

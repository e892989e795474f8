"""Works, bibliography, hit files and the review corpus against plain versions."""

import os
import re

import bruteforce as bf
import pytest
from pyspark.sql import functions as F

from litspark.functions import title_key
from litspark.plans import download, parse, select, stages
from litspark.session import work_dir


@pytest.fixture(params=["odd", "sf0.001"])
def tables(request, data_dir):
    return os.path.join(data_dir, request.param)


def key_of(title):
    folded = (title or "").casefold()
    return " ".join("".join(c if c.isalpha() or c.isnumeric() else " " for c in folded).split()) or None


def test_title_keys(spark):
    titles = ["Straße & STRASSE", "ẞ", "  Das   é-Problem: Teil 2 ", "ΟΔΟΣ οδος", "ısı Isı İstanbul", "ﬁne", "…", "", None, "ab"]
    found = spark.createDataFrame([(t,) for t in titles], "t string").select(title_key(F.col("t"))).collect()
    groups = lambda keys: [[i for i, other in enumerate(keys) if other == k] for k in keys]
    assert groups([r[0] for r in found]) == groups([key_of(t) for t in titles])


def test_unique_works(spark, tables):
    rows = [r for r in bf.candidate_table(tables) if (r["paperId"] or "").strip()]
    doi = {r["paperId"]: r["doi"] for r in select.paper_fields(spark, tables).collect()}
    first, root, keys = {}, {}, {}

    def find(p):
        while root[p] != p:
            p = root[p]
        return p

    for r in sorted(rows, key=lambda r: r["_prov_csv_row"]):
        p = r["paperId"]
        first.setdefault(p, r["_prov_csv_row"])
        root.setdefault(p, p)
        for key in ((r["year"], key_of(r["title"])), ("doi", doi.get(p))):
            if None not in key:
                root[find(p)] = find(keys.setdefault(key, p))
    groups = {}
    for p in root:
        groups.setdefault(find(p), []).append(p)
    expected = {(p, min(g, key=first.get), len(g)) for g in groups.values() for p in g}
    assert {tuple(r) for r in select.unique_works(spark, tables).collect()} == expected


def test_review_corpus(spark, tables):
    out = work_dir(spark, "review")
    counts = []
    for _ in range(2):
        paths = stages.run_review(spark, tables, out)
        counts.append(spark.read.parquet(paths["documents"]).count())
    assert counts[0] == counts[1] > 0
    texts = {}
    for r in sorted(parse.tei_to_text(spark, tables).collect(), key=lambda r: r["path"]):
        if r["text"] is not None:
            texts.setdefault(re.sub(r"\.txt$", "", r["file_name"]), r["text"])
    rows = {r["paperId"]: r for r in spark.read.parquet(paths["corpus"]).collect()}
    urls = {}
    for r in sorted(bf.enriched_dataset(tables), key=lambda r: r["_prov_csv_row"]):
        if (r["paperId"] or "").strip():
            urls.setdefault(r["paperId"], (r["_prov_csv_row"], r["title"], r.get("open_access_pdf_url")))
    assert {p: (r["first_row"], r["title"], r["url"]) for p, r in rows.items()} == urls
    for r in rows.values():
        there = r["outcome"] in ("stored", "skipped")
        assert (r["outcome"] == "no_url") == (r["url"] is None)
        assert r["text"] == (texts.get(r["file_name"].removesuffix(".pdf")) if there else None)
    assert any(r["text"] for r in rows.values())

"""Operators on small rows built here, including odd rows."""

import json
import random
import re

import pytest
from pyspark.sql import functions as F

from litspark.operators import download, enrich, search
from litspark.operators.ordering import row_numbers

# Made-up TEI document for the test.
TEI_DOC = b"""<TEI xmlns="http://www.tei-c.org/ns/1.0">
  <teiHeader>
    <fileDesc><titleStmt><title>Deep Nets</title></titleStmt></fileDesc>
    <profileDesc><abstract><p>We survey.</p></abstract></profileDesc>
  </teiHeader>
  <text>
    <body>
      <div><head>Intro</head><p>Seen<ref>[1]</ref>before.</p></div>
      <div><p>On deep nets.</p></div>
      <figure><figDesc>A plot.</figDesc></figure>
    </body>
    <back><listBibl><bibl>Old work.</bibl></listBibl></back>
  </text>
</TEI>"""


def docs(spark, items):
    return spark.createDataFrame([(p, bytearray(c)) for p, c in items], "path string, content binary")


def refs_body(years):
    return json.dumps({"offset": 0, "data": [{"citedPaper": {"year": y}} for y in years]})


@pytest.mark.parametrize(
    "citing,cited,expected",
    [(2022, [2019, 2021, 2024], 2021), (2022, [2024, 2025], 2022), (None, [2019, 2024], 2024), (2022, [], None)],
)
def test_max_cited_year(spark, citing, cited, expected):
    cands = spark.createDataFrame([(1, "p", citing)], "_prov_csv_row long, paperId string, year int")
    refs = spark.createDataFrame([(0, "p", 200, refs_body(cited))], "seq long, paper_id string, http_status int, body string")
    latest = spark.createDataFrame([("p",)], "paperId string")
    joined = enrich.join_reference_years(enrich.reference_years(refs), enrich.first_year_per_paper(cands))
    got = enrich.max_cited_year(joined, latest).collect()
    assert (got[0]["max_cited_year"] if got else None) == expected


def test_first_row_year_even_when_blank(spark):
    cands = spark.createDataFrame([(1, "p", None), (2, "p", 2022)], "_prov_csv_row long, paperId string, year int")
    refs = spark.createDataFrame([(0, "p", 200, refs_body([2024]))], "seq long, paper_id string, http_status int, body string")
    latest = spark.createDataFrame([("p",)], "paperId string")
    joined = enrich.join_reference_years(enrich.reference_years(refs), enrich.first_year_per_paper(cands))
    assert enrich.max_cited_year(joined, latest).first()["max_cited_year"] == 2024


def test_reference_years_typing(spark):
    bodies = [
        (0, "a", 200, json.dumps({"data": [], "references": [{"year": 2001}, {"year": "2002"}, {"year": 2003.0}]})),
        (1, "b", 200, json.dumps({"data": [{"citedPaper": {}, "year": 1999}, {"citedPaper": {"year": None}, "year": 1998}, {"citedPaper": {"year": "1997"}, "year": 1996}]})),
        (2, "b", 500, None),
        (3, "c", 200, "<html>"),
    ]
    df = spark.createDataFrame(bodies, "seq long, paper_id string, http_status int, body string")
    got = sorted((r["paper_id"], r["pos"], r["cited_year"]) for r in enrich.reference_years(df).collect())
    assert got == [("a", 0, 2001), ("b", 0, 1999), ("b", 1, 1998)]


def test_latest_records_and_hindex(spark):
    papers = [
        (0, "p", 200, '{"paperId": "p", "citationCount": 1, "authors": [{"authorId": " a1 "}, {"author": {"authorId": "a2"}}, {"authorId": null, "name": "x"}, {"authorId": "a3"}, {"authorId": "a1"}]}'),
        (1, "p", 200, None),
        (2, "q", 200, '{"paper": {"paperId": "q"}, "citationCount": 2.0}'),
        (3, "r", 200, "[1, 2]"),
    ]
    authors = [(0, "a1", 200, '{"authorId": "a1", "hIndex": 10}'), (1, "a2", 200, '{"authorId": "a2", "hIndex": "7"}'),
               (2, "a3", 200, '{"authorId": " a3", "hIndex": 0}'), (3, "a3", 200, '{"authorId": "a3", "hIndex": 5}')]
    pr = spark.createDataFrame(papers, "seq long, requested_id string, http_status int, record string")
    pr = pr.withColumn("fetched_at", F.current_timestamp())
    ar = spark.createDataFrame(authors, "seq long, requested_id string, http_status int, record string")
    latest = enrich.latest_paper_records(pr)
    assert {r["paperId"]: r["seq"] for r in latest.collect()} == {"p": 0, "q": 2}
    fields = {r["paperId"]: r["citation_count"] for r in enrich.paper_fields(latest).collect()}
    assert fields == {"p": 1, "q": None}
    h = enrich.author_hindex(enrich.author_slots(latest, enrich.latest_author_record(ar))).collect()
    assert [(r["paperId"], r["authors_hindex_list"], r["mean_author_hindex"]) for r in h] == [("p", "10; 5; 10", 25 / 3)]


def test_row_numbers_independent_of_partitioning(spark):
    rnd = random.Random(7)
    rows = [(rnd.choice(["b", "a", "c", None]), rnd.randint(0, 50), i) for i in range(500)]
    df = spark.createDataFrame(rows, "k string, v int, i int")
    want = sorted(rows, key=lambda r: (r[0] is not None, r[0] or "", r[1], r[2]))
    for n in (1, 3, 16):
        got = row_numbers(df.repartition(5), [F.col("k"), F.col("v"), F.col("i")], "r", partitions=n).collect()
        order = [(r["k"], r["v"], r["i"]) for r in sorted(got, key=lambda r: r["r"])]
        assert [r["r"] for r in sorted(got, key=lambda r: r["r"])] == list(range(1, 501))
        assert order == want


def brute_match(query, text):
    toks = re.findall(r"[^\W_]+", text.lower())

    def word(w, t):
        return t.startswith(w[:-1]) if w.endswith("*") else t == w

    def phrase(ws, slop):
        def chain(i, j):
            if j == len(ws):
                return True
            return any(word(ws[j], toks[k]) and chain(k, j + 1) for k in range(i + 1, min(i + slop + 2, len(toks))))

        return any(word(ws[0], toks[i]) and chain(i, 1) for i in range(len(toks)))

    def ev(node):
        if isinstance(node, search.Phrase):
            return phrase([w.lower() for w in node.words], node.slop)
        vals = [ev(a) for a in node.args]
        return all(vals) if node.kind == "and" else any(vals)

    return ev(search.parse_query(query))


def test_search_matches_brute_force(spark):
    rnd = random.Random(3)
    vocab = ["graph", "graphs", "neural", "network", "networks", "message", "passing", "learning", "anomaly", "fault", "detection", "the"]
    texts = [" ".join(rnd.choice(vocab) for _ in range(rnd.randint(0, 12))) + rnd.choice(["", ".", " Graph-Neural"]) for _ in range(300)]
    queries = [
        '("graph neural network*" | "message passing" | "graph learning"~2)',
        '"graph neural network" + (anomal* | "fault detection")',
        "neural + network | the",
        '"graph network"~1',
    ]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").withColumn("tokens", search.token_text(F.col("t")))
    for q in queries:
        got = {r["i"] for r in df.where(search.compile_query(q, F.col("tokens"))).collect()}
        assert got == {i for i, t in enumerate(texts) if brute_match(q, t)}, q


def test_routing_names_and_collisions(spark):
    rows = [
        (0, " p1 ", "http://h/1.pdf", "Same Title"),
        (1, "p2", " http://h/2.pdf\t", "Same Title"),
        (2, "p1", "http://h/1.pdf", "Same  Title!"),
        (3, "p1", "http://h/1.pdf", "Same Title"),
        (4, "\t", "http://h/x.pdf", None),
        (5, "p5", "NaN", None),
        (6, None, "http://h/6.pdf", None),
        (7, "p7", None, None),
    ]
    m = spark.createDataFrame(rows, "row_idx long, paperId string, open_access_pdf_url string, title string")
    cleaned = download.clean_manifest(m)
    routed = {r["row_idx"]: (r["identifier"], r["route"], r["reason"]) for r in download.route_manifest(cleaned).collect()}
    assert routed[4] == ("<row-4>", "failed", "empty paperId")
    assert routed[5] == ("p5", "failed", "missing/invalid URL")
    assert 6 not in routed and 7 not in routed
    named = download.target_file_names(download.route_manifest(cleaned), cleaned)
    res = {r["row_idx"]: (r["file_name"], r["duplicate"]) for r in download.resolve_name_collisions(named).collect()}
    assert res == {
        0: ("Same_Title.pdf", False),
        1: ("Same_Title_p2.pdf", False),
        2: ("Same__Title_.pdf", False),
        3: ("Same_Title.pdf", True),
    }


def test_row_numbers_on_sampled_shuffled_input(spark):
    # Large enough that range bounds come from a sample, on an input that comes out of a shuffle.
    df = spark.range(200000).select((F.col("id") * 7919 % 200003).alias("k")).repartition(7).distinct()
    got = row_numbers(df, [F.col("k")], "r", partitions=16).agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("r").alias("d"), F.min("r").alias("lo"), F.max("r").alias("hi"),
    ).first()
    assert (got["n"], got["d"], got["lo"], got["hi"]) == (200000, 200000, 1, 200000)

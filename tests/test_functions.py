"""Scalar functions against worked examples."""

import pytest
from pyspark.sql import functions as F

from litspark.functions import (
    canonical_json,
    canonical_list_text,
    collapse_ws,
    doi_from_url,
    json_object,
    normalize_doi,
    page_count,
    parse_object,
    parse_year,
    strip_citations,
    target_file_name,
    text_file_name,
)


def one(spark, col, value, schema="x string"):
    return spark.createDataFrame([(value,)], schema).select(col.alias("y")).first()["y"]


@pytest.mark.parametrize(
    "value,expected", [("2023-05-01", 2023), ("20235", 2023), ("May 2023", None), (None, None)]
)
def test_parse_year(spark, value, expected):
    assert one(spark, parse_year(F.col("x")), value) == expected


@pytest.mark.parametrize(
    "value,expected",
    [
        ("Review; JournalArticle,Review", "JournalArticle; Review"),
        ("b|B| a", "a; B; b"),
        ('["x, y", " a "]', "a; x, y"),
        ("[a, b]", "[a, b]"),
        (" ; ", None),
    ],
)
def test_canonical_list_text(spark, value, expected):
    assert one(spark, canonical_list_text(F.col("x")), value) == expected


def test_canonical_json(spark):
    v = parse_object(F.col("x"), "DOI variant")
    text = canonical_json(json_object(v, "$"), F.from_json("x", "map<string,string>"))
    assert one(spark, text, '{"DOI":"10.1/É","CorpusId":7}') == '{"CorpusId": 7, "DOI": "10.1/É"}'
    assert one(spark, text, "{}") is None
    assert one(spark, text, '{"doi":"a","DOI":"b"}') == '{"DOI": "b", "doi": "a"}'
    assert one(spark, text, '{"b":1e2,"a":7.0,"c":"7.0"}') == '{"a": 7.0, "b": 100.0, "c": "7.0"}'


@pytest.mark.parametrize(
    "value,expected",
    [
        (" HTTPS://dx.doi.org/10.1000/ABC/ ", "10.1000/abc"),
        ("doi:10.1/x", "doi:10.1/x"),
        ("10.1000", None),
        ("10.1/a b", None),
        (" 10.1/A\t", "10.1/a"),
    ],
)
def test_normalize_doi(spark, value, expected):
    assert one(spark, normalize_doi(F.col("x")), value) == expected


@pytest.mark.parametrize(
    "value,expected",
    [("https://doi.org/10.1/AB?x=1", "10.1/ab?x=1"), ("https://example.com/10.1/ab", None)],
)
def test_doi_from_url(spark, value, expected):
    assert one(spark, doi_from_url(F.col("x")), value) == expected


@pytest.mark.parametrize(
    "value,expected",
    [(" 10 - 19 ", 10), ("7-7", 1), ("123-45", None), ("10–19", None), ("42", None), ("e123", None)],
)
def test_page_count(spark, value, expected):
    assert one(spark, page_count(F.col("x")), value) == expected


@pytest.mark.parametrize(
    "title,pid,expected",
    [
        ("IDS: A Survey (2024)", "p1", "IDS__A_Survey__2024_.pdf"),
        ("Étude à 2", "p1", "Étude_à_2.pdf"),
        ("  \t", "p9", "p9.pdf"),
        (None, "p9", "p9.pdf"),
    ],
)
def test_target_file_name(spark, title, pid, expected):
    df = spark.createDataFrame([(title, pid)], "t string, p string")
    assert df.select(target_file_name(F.col("t"), F.col("p"))).first()[0] == expected


def test_collapse_ws(spark):
    assert one(spark, collapse_ws(F.col("x")), " a\t\n b c ") == "a b c"


@pytest.mark.parametrize(
    "value,expected",
    [
        ("A [1, 3–5] b (Smith et al., 2020a).\n\nC", "A b . C"),
        ("(Smith & Lee, 2020) (Müller, 2020) [a]", "(Smith & Lee, 2020) (Müller, 2020) [a]"),
    ],
)
def test_strip_citations(spark, value, expected):
    assert one(spark, strip_citations(F.col("x")), value) == expected


@pytest.mark.parametrize(
    "value,expected",
    [
        ("Paper.GROBID.tei.xml", "Paper.txt"),
        ("a.b.dat", "a.b.txt"),
        ("/x/_tmp/Doc.XML", "Doc.txt"),
        ("/x/y/Doc.Tei.Xml", "Doc.txt"),
        ("noext", "noext.txt"),
    ],
)
def test_text_file_name(spark, value, expected):
    assert one(spark, text_file_name(F.col("x")), value) == expected

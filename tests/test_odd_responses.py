"""Responses that are large, repeat a key, or were fetched again after an error."""

from datetime import datetime

from litspark.operators import enrich, harvest

PAGES = "page_id long, run_id long, spec_id long, page_no int, http_status int, fetched_at timestamp, body string"
SPECS = "spec_id long, mode string, query string, year string"


def page(i, number, status, body, run=1):
    return (i, run, 1, number, status, datetime(2024, 1, 1, 0, i), body)


def test_large_pages_and_repeated_keys_give_their_hits(spark):
    large = '{"data": [{"paperId": "a", "title": "' + "x" * (17 << 20) + '"}]}'
    repeated = '{"data": [{"paperId": "b", "paperId": "b"}], "total": 1}'
    pages = spark.createDataFrame([page(1, 0, 200, large), page(2, 1, 200, repeated), page(3, 2, 200, '{"data": [')], PAGES)
    assert {r["paperId"] for r in harvest.read_raw_pages(pages).collect()} == {"a", "b"}


def test_a_run_resumed_after_an_error_page_is_complete(spark):
    rows = [page(1, 0, 200, '{"token": "t", "data": [{"paperId": "a"}]}'), page(2, 1, 429, "busy"), page(3, 1, 200, '{"data": [{"paperId": "b"}]}')]
    specs = spark.createDataFrame([(1, "BROAD", "q", "2020-2021")], SPECS)
    row = harvest.harvest_ledger(spark.createDataFrame(rows, PAGES), specs).first()
    assert (row["pages"], row["error_status"], row["hits_retrieved"], row["completed"]) == (2, None, 2, True)


def test_a_cited_year_out_of_range_is_left_out(spark):
    body = '{"data": [{"citedPaper": {"year": 20230101000}}, {"citedPaper": {"year": 2001}}]}'
    rows = spark.createDataFrame([(1, "p", 200, body)], "seq long, paper_id string, http_status int, body string")
    assert [r["cited_year"] for r in enrich.reference_years(rows).collect()] == [2001]


def test_records_that_are_large_or_repeat_a_key_count(spark):
    large = '{"paperId": "a", "abstract": "short", "tldr": "' + "x" * (17 << 20) + '", "externalIds": {"DOI": "10.1/a", "x": 7.0}}'
    repeated = '{"paperId": "b", "citationCount": 1, "citationCount": 2, "authors": [{"authorId": " 5 "}]}'
    rows = spark.createDataFrame(
        [(1, datetime(2024, 1, 1), large), (2, datetime(2024, 1, 1), repeated), (3, datetime(2024, 1, 1), '{"paperId": "b"')],
        "seq long, fetched_at timestamp, record string",
    )
    got = {r["paperId"]: r for r in enrich.paper_fields(enrich.latest_paper_records(rows)).collect()}
    assert got["a"]["external_ids"] == '{"DOI": "10.1/a", "x": 7.0}' and got["a"]["doi"] == "10.1/a"
    assert set(got) == {"a", "b"} and got["b"]["citation_count"] == 2 and got["b"]["_author_ids"] == ["5"]


def test_references_that_repeat_a_key_count(spark):
    body = '{"offset": 0, "offset": 0, "data": [{"citedPaper": {"year": 1999}}, {"citedPaper": {}, "year": 2001}, {"year": "x"}]}'
    rows = spark.createDataFrame([(1, "p", 200, body)], "seq long, paper_id string, http_status int, body string")
    assert sorted(r["cited_year"] for r in enrich.reference_years(rows).collect()) == [1999, 2001]


def test_search_finds_records_that_repeat_a_key(spark):
    from litspark.operators import enrich, search

    record = '{"paperId": "p", "title": "graph search", "year": 2020, "venue": "a", "venue": "b"}'
    responses = spark.createDataFrame([(1, "2026-01-01", record)], "seq bigint, fetched_at string, record string")
    hits = spark.createDataFrame([("p", ["Biology"], None)], "paperId string, fieldsOfStudy array<string>, publicationTypes array<string>")
    spec = {"spec_id": 1, "mode": "broad", "query": "graph", "year": "2019-2021", "fieldsOfStudy": "Biology"}
    corpus = search.paper_corpus(enrich.latest_paper_records(responses))
    assert [tuple(r) for r in search.search_by_spec(corpus, hits, [spec]).collect()] == [(1, "broad", "p")]


def test_nested_repeated_keys_keep_the_field(spark):
    record = '{"paperId": "p", "authors": [{"name": "A", "name": "B", "authorId": "7"}], "externalIds": {"DOI": "10.1/a", "DOI": "10.1/b"}}'
    rows = spark.createDataFrame([(1, "2024-01-01", record)], "seq long, fetched_at string, record string")
    got = enrich.paper_fields(enrich.latest_paper_records(rows)).first()
    assert (got["_author_ids"], got["external_ids"], got["doi"]) == (["7"], '{"DOI": "10.1/b"}', "10.1/b")


def test_a_run_without_an_answer_is_resumed_and_failed(spark):
    specs = spark.createDataFrame([(1, "BROAD", "q", "2020-2021")], SPECS)
    pages = spark.createDataFrame([page(1, 0, None, '{"error": "closed"}')], PAGES)
    assert [(r["run_id"], r["next_page_no"]) for r in harvest.resume_harvest_runs(pages, specs).collect()] == [(1, 0)]
    ledger = harvest.harvest_ledger(pages, specs)
    assert (ledger.first()["error_status"], ledger.first()["completed"]) == (0, False)
    assert harvest.mode_ledger(ledger, datetime(2024, 1, 1)).first()["failed_runs"] == 1

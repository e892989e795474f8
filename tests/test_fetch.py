"""Remote-service jobs on fake transports with a no-op sleep."""

import email.message
import io
import json
import urllib.request
import urllib.response

import pytest

from litspark.operators import download, enrich, fetch, harvest
from litspark.plans import harvest as harvest_job
from litspark.session import work_dir

HOST = "https://library.example.net/files/"

# What each client answers for each file: statuses in the order of its requests; 200 brings a document.
ANSWERS = {
    "atlas": {"primary": [200]},
    "birds": {"primary": [500, 429, 200]},
    "coast": {"primary": [500] * 4, "http2": [403], "browser": [200]},
    "dunes": {"primary": [500] * 4, "http2": [403], "browser": [None]},
}


def client(strategy):
    """A client that plays back ANSWERS and fails the test on a request beyond them."""

    def connect():
        left = {name: list(a.get(strategy, [])) for name, a in ANSWERS.items()}

        def send(req):
            status = left[req.url.removeprefix(HOST)].pop(0)
            if status is None:
                return fetch.Response(None, None, {}, "connection closed")
            body = b"%PDF-1.4 " + b"." * 2000 if status == 200 else b"try later"
            return fetch.Response(status, body, {})

        return send

    return connect


def test_mixed_outcomes_of_one_host(spark):
    rows = [(i, name, HOST + name, f"The {name}") for i, name in enumerate(ANSWERS)]
    manifest = spark.createDataFrame(rows, "row_idx long, paperId string, open_access_pdf_url string, title string")
    stored = spark.createDataFrame([], "file_name string, paper_id string, size long, stored_at timestamp")
    clients = {s: client(s) for s in ("primary", "http2", "browser")}
    log = fetch.fetch_documents(download.clean_manifest(manifest).coalesce(1), clients, sleep=lambda s: None).cache()
    got = {r["paperId"]: r for r in download.download_outcomes(manifest, log, stored).collect()}
    assert {k: (r["outcome"], r["strategy"], r["attempts"]) for k, r in got.items()} == {
        "atlas": ("stored", "primary", 1),
        "birds": ("stored", "primary", 3),
        "coast": ("stored", "browser", 6),
        "dunes": ("failed", None, 6),
    }
    assert got["atlas"]["file_name"] == "The_atlas.pdf" and HOST + "dunes" in got["dunes"]["reason"]


def test_a_repeated_token_ends_the_search(spark):
    specs = spark.createDataFrame(
        [(1, "BROAD", "http://s/x", "q", "2020-2021", "CS", None, "paperId", 2, {})],
        "spec_id long, mode string, endpoint string, query string, year string, fieldsOfStudy string, "
        "publicationTypes string, fields string, limit int, headers map<string,string>",
    )
    endless = lambda: lambda req: fetch.Response(200, b'{"token": "same", "data": []}')
    pages = fetch.harvest_search(specs, endless, sleep=lambda s: None).orderBy("page_no").collect()
    assert [p["http_status"] for p in pages] == [200, 200, None] and "repeated token" in pages[-1]["body"]


def test_harvest_follows_tokens_and_keeps_the_error_page(spark):
    specs = spark.createDataFrame(
        [(1, "BROAD", "http://s/x", "q", "2020-2021", "CS", None, "paperId", 2, {})],
        "spec_id long, mode string, endpoint string, query string, year string, fieldsOfStudy string, "
        "publicationTypes string, fields string, limit int, headers map<string,string>",
    )

    def service():
        def send(req):
            tok = req.params.get("token")
            if tok is None:
                return fetch.Response(200, json.dumps({"token": "t1", "data": [{"paperId": "a"}]}).encode())
            if tok == "t1":
                return fetch.Response(200, json.dumps({"token": "t2", "data": [{"paperId": "b"}]}).encode())
            return fetch.Response(429, b'{"error": "Too Many Requests"}', {"Retry-After": "0"})

        return send

    pages = fetch.harvest_search(specs, service, sleep=lambda s: None).orderBy("page_no").collect()
    assert [(p["page_no"], p["http_status"]) for p in pages] == [(0, 200), (1, 200), (2, 429)]


def test_lookup_batches_split_into_hundreds(spark):
    ids = spark.createDataFrame([(f"id{i:03d}",) for i in range(250)] + [(" ",), ("id001",)], "id string")

    def service():
        def send(req):
            batch = req.json_body["ids"]
            return fetch.Response(200, json.dumps([{"paperId": i} if i != "id005" else None for i in batch]).encode())

        return send

    out = fetch.lookup_batches(ids, service, "http://s/batch", "paperId", partitions=1, sleep=lambda s: None)
    rows = out.collect()
    assert len(rows) == 250
    sizes = sorted(sum(1 for r in rows if r["batch_no"] == b) for b in {r["batch_no"] for r in rows})
    assert sizes == [50, 100, 100]
    assert [r for r in rows if r["requested_id"] == "id005"][0]["record"] is None


def test_kept_answers_go_with_their_batch(spark):
    ids = spark.range(250).selectExpr("concat('id', id) as id", "if(id % 3 = 0, null, concat('{\"n\": ', id, '}')) as given")

    def service():
        return lambda req: fetch.Response(200, json.dumps([g and json.loads(g) for g in req.given]).encode())

    out = fetch.lookup_batches(ids, service, "http://s/batch", "n", partitions=2, sleep=lambda s: None)
    got = {r["requested_id"]: r["record"] for r in out.collect()}
    assert got == {f"id{k}": f'{{"n": {k}}}' if k % 3 else None for k in range(250)}


def test_lookup_retries_are_bounded(spark):
    ids = spark.createDataFrame([("a",)], "id string")

    def service():
        return lambda req: fetch.Response(500, b"")

    rows = fetch.lookup_batches(ids, service, "http://s/batch", "paperId", sleep=lambda s: None).collect()
    assert (rows[0]["http_status"], rows[0]["record"]) == (500, None)


SPECS = (
    "spec_id long, mode string, endpoint string, query string, year string, fieldsOfStudy string, "
    "publicationTypes string, fields string, limit int, headers map<string,string>"
)


def library(fails_at=None):
    """A made-up service with three result pages, paper records, references and authors."""

    def connect():
        def send(req):
            if "search" in req.url:
                at = int(req.params.get("token", 0))
                if at == fails_at:
                    return fetch.Response(400, b"closed")
                page = {"data": [{"paperId": f"p{at}", "publicationDate": "2020-01-01"}]}
                return fetch.Response(200, json.dumps(page | ({"token": str(at + 1)} if at < 2 else {})).encode())
            if "references" in req.url:
                return fetch.Response(200, b'{"data": [{"citedPaper": {"year": 2011}}]}')
            if "authors" in req.url:
                return fetch.Response(200, json.dumps([{"authorId": i, "hIndex": 7} for i in req.json_body["ids"]]).encode())
            records = [{"paperId": i, "citationCount": 3, "authors": [{"authorId": "a" + i}]} for i in req.json_body["ids"]]
            return fetch.Response(200, json.dumps(records).encode())

        return send

    return connect


def dataset(pages, specs):
    """The enriched dataset from fetched pages, with all lookups sent to the service."""
    candidates = harvest.candidate_table(pages, specs).cache()
    ids = candidates.select(candidates["paperId"].alias("id"))
    papers = fetch.lookup_batches(ids, library(), "http://s/papers", "paperId", partitions=1, sleep=lambda s: None).cache()
    references = fetch.lookup_references(ids, library(), "http://s/{paper_id}/references", partitions=1, sleep=lambda s: None).cache()
    fields = enrich.paper_fields(enrich.latest_paper_records(papers)).cache()
    author_ids = enrich.author_key_slots(fields).selectExpr("author_id AS id")
    authors = fetch.lookup_batches(author_ids, library(), "http://s/authors", "hIndex", partitions=1, sleep=lambda s: None).cache()
    hindex = enrich.author_hindex(enrich.author_slots(fields, enrich.latest_author_record(authors)))
    years = enrich.join_reference_years(enrich.reference_years(references), enrich.first_year_per_paper(candidates))
    found = enrich.enriched_dataset(candidates, enrich.per_paper_enrichment(fields, enrich.max_cited_year(years, fields), hindex))
    return sorted(map(tuple, found.collect()), key=str)


def test_fetched_pages_and_lookups_give_the_dataset_also_after_a_stop(spark):
    specs = spark.createDataFrame([(1, "BROAD", "http://s/search", "q", "2020-2021", "CS", None, "paperId", 1, {})], SPECS)
    whole = fetch.harvest_search(specs, library(), sleep=lambda s: None).cache()
    stopped = fetch.harvest_search(specs, library(fails_at=1), sleep=lambda s: None).cache()
    assert stopped.count() == 2
    runs = harvest.resume_harvest_runs(stopped.drop("mode"), specs).select("spec_id", "run_id", "next_page_no", "token")
    rest = fetch.harvest_search(specs.join(runs, "spec_id"), library(), sleep=lambda s: None).cache()
    resumed = stopped.union(rest)
    assert resumed.select("run_id").distinct().count() == 1 and resumed.select("page_id").distinct().count() == 4
    expected = dataset(whole.drop("mode"), specs)
    assert [(r[1], r[8], r[18], r[20]) for r in expected] == [(f"p{i}", 3, 2011, 7.0) for i in range(3)]
    assert dataset(resumed.drop("mode"), specs) == expected


def test_http_client_sends_requests_and_returns_error_answers():
    class Host(urllib.request.HTTPHandler):
        def http_open(self, req):
            headers = email.message.Message()
            headers["retry-after"] = "3"
            body = f"{req.get_method()} {req.selector} {(req.data or b'').decode()}".encode()
            answer = urllib.response.addinfourl(io.BytesIO(body), headers, req.full_url, 429 if "busy" in req.full_url else 200)
            answer.msg = "answer"
            return answer

    client = fetch.HttpClient(urllib.request.build_opener(Host))
    got = client(fetch.Request("http://s/a?x=1", {"q": "b c"}))
    assert (got.status, got.body) == (200, b"GET /a?x=1&q=b+c ")
    got = client(fetch.Request("http://s/busy", json_body={"ids": ["a"]}, method="POST"))
    assert (got.status, got.body, got.headers["Retry-After"]) == (429, b'POST /busy {"ids": ["a"]}', "3")


def test_harvest_job_over_clients_goes_on_after_a_stop(spark):
    specs = spark.createDataFrame([(1, "BROAD", "http://s/search", "q", "2020-2021", "CS", None, "paperId", 1, {})], SPECS)
    runs = spark.createDataFrame([(7, 1)], "run_id long, spec_id long")

    def services(papers_url):
        def papers(ids):
            if papers_url is None:
                raise ConnectionError("stopped")
            return fetch.lookup_batches(ids, library(), papers_url, "paperId", sleep=lambda s: None)

        return harvest_job.Services(
            search=lambda open_runs: fetch.harvest_search(open_runs, library(), sleep=lambda s: None),
            papers=papers,
            authors=lambda ids: fetch.lookup_batches(ids, library(), "http://s/authors", "hIndex", sleep=lambda s: None),
            references=lambda ids: fetch.lookup_references(ids, library(), "http://s/{paper_id}/references", sleep=lambda s: None),
        )

    out = work_dir(spark, "harvest-job")
    with pytest.raises(ConnectionError):
        harvest_job.harvest_to_dataset(spark, runs, specs, services(None), out)
    paths = harvest_job.harvest_to_dataset(spark, runs, specs, services("http://s/papers"), out)
    rows = spark.read.parquet(paths["dataset"]).orderBy("_prov_csv_row").collect()
    assert [(r["paperId"], r["citation_count"], r["_max_cited_year"], r["mean_author_hindex"]) for r in rows] == [(f"p{i}", 3, 2011, 7.0) for i in range(3)]
    assert spark.read.parquet(paths["ledger"]).first()["completed"]

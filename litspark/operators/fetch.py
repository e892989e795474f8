"""Remote-service jobs: paged search, batch lookups, reference lookups and document fetches.

Each job is a Spark job over a table of requests.  Work is spread over tasks with
``mapInPandas``; every task opens its own client by calling ``transport_factory()``
(one connection pool per task, never shared across executors) and writes its
responses as rows.  The number of partitions is the number of concurrent
clients, so it is also the rate limit.  Responses are data: downstream jobs read
them as tables, so a re-run task only repeats requests and never corrupts state.

A transport is a callable ``transport(Request) -> Response``; ``HttpClient`` is one.
Retries are bounded and waits go through an injectable ``sleep``.
"""

from __future__ import annotations

import itertools
import json
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from datetime import datetime, timezone

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litspark.functions import host_of, non_blank


@dataclass
class Request:
    """One HTTP request: method, URL, query parameters or a JSON body, and a timeout.

    ``given`` is what the requested row brought for the transport, such as an answer kept earlier
    (in a batch a list, one value for each ID); ``attempt`` counts the tries of one client for one document.
    """

    url: str
    params: dict = field(default_factory=dict)
    json_body: object = None
    method: str = "GET"
    timeout: float = 60.0
    headers: dict = field(default_factory=dict)
    given: object = None
    attempt: int = 1


@dataclass
class Response:
    """One HTTP response; ``status`` is None when the request raised (``error`` says why)."""

    status: int | None
    body: bytes | None = None
    headers: dict = field(default_factory=dict)
    error: str | None = None

    def text(self) -> str | None:
        return None if self.body is None else self.body.decode("utf-8", errors="replace")


class HttpClient:
    """Sends requests over HTTP.  The class itself serves as ``transport_factory``."""

    def __init__(self, opener: urllib.request.OpenerDirector | None = None):
        self.opener = opener or urllib.request.build_opener()

    def __call__(self, req: Request) -> Response:
        url, headers, data = req.url, dict(req.headers), None
        if req.params:
            url += ("&" if "?" in url else "?") + urllib.parse.urlencode(req.params, doseq=True)
        if req.json_body is not None:
            data, headers["Content-Type"] = json.dumps(req.json_body).encode(), "application/json"
        try:
            answer = self.opener.open(urllib.request.Request(url, data, headers, method=req.method), timeout=req.timeout)
        except urllib.error.HTTPError as e:  # an error status is an answer like any other
            answer = e
        with answer:
            return Response(answer.status, answer.read(), {k.title(): v for k, v in answer.headers.items()})


Transport = Callable[[Request], Response]
TransportFactory = Callable[[], Transport]


@dataclass
class RetryPolicy:
    """Which statuses are retried, how often and how long to wait before the next try."""

    retry_statuses: tuple[int, ...] = (429, 500, 502, 503, 504)
    max_attempts: int = 5
    wait_seconds: float = 1.0
    wait_429_seconds: float = 2.0
    retry_errors: bool = True


# Paged search: 429 honours Retry-After, server errors wait 1 s, exceptions 1.5 s.
SEARCH_RETRY = RetryPolicy((429, 500, 502, 503, 504), 8, 1.0, 2.0, True)
# Batch lookups: 429 and 500 wait 3.5 s; 502, 503 and exceptions are retried too; 504 is final.
LOOKUP_RETRY = RetryPolicy((429, 500, 502, 503), 3, 3.5, 3.5, True)


class ArrivalNumbers:
    """Numbers for the rows that a task fetches: later ones are higher, and no two tasks or runs share one.

    The upper bits count time in units of 10 microseconds, the lower 14 hold the partition.
    """

    START_NS = 1_704_067_200 * 10**9  # 2024-01-01

    def __init__(self) -> None:
        context = TaskContext.get()
        self.partition = context.partitionId() % (1 << 14) if context else 0
        self.last = 0

    def next(self) -> int:
        self.last = max(self.last + 1, (time.time_ns() - self.START_NS) // 10_000)
        return self.last << 14 | self.partition


#: Fetched rows are passed on when there are so many, or when they hold so many bytes.
ROWS_AT_ONCE, BYTES_AT_ONCE = 1_000, 8 << 20


def _frames(rows: Iterator[tuple], schema: str) -> Iterator[pd.DataFrame]:
    """Fetched rows as frames of bounded size with the columns of ``schema``."""
    types = dict(c.split() for c in schema.split(", "))
    whole = {name: "Int32" for name, kind in types.items() if kind == "int"}
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += sum(len(v) for v in row if isinstance(v, (str, bytes)))
        if len(held) >= ROWS_AT_ONCE or size >= BYTES_AT_ONCE:
            yield pd.DataFrame(held, columns=list(types)).astype(whole)
            held, size = [], 0
    if held:
        yield pd.DataFrame(held, columns=list(types)).astype(whole)


def _now() -> datetime:
    return datetime.now(timezone.utc)


def call_with_retries(transport: Transport, req: Request, policy: RetryPolicy, sleep: Callable[[float], None]) -> tuple[Response, int]:
    """Send ``req`` until it succeeds or the policy gives up; returns the last response and attempts."""
    attempt = 0
    while True:
        attempt += 1
        try:
            resp = transport(req)
        except Exception as e:  # a transport failure is data, not a task failure
            resp = Response(None, error=f"{type(e).__name__}: {e}")
        retryable = (resp.status is None and policy.retry_errors) or resp.status in policy.retry_statuses
        if not retryable or attempt >= policy.max_attempts:
            return resp, attempt
        wait = policy.wait_seconds
        if resp.status == 429:
            after = (resp.headers or {}).get("Retry-After")
            wait = float(after) if after and str(after).replace(".", "", 1).isdigit() else policy.wait_429_seconds
        sleep(wait)


# ---------------------------------------------------------------- paged search

PAGES_SCHEMA = (
    "page_id long, run_id long, spec_id long, mode string, page_no int, http_status int, fetched_at timestamp, body string"
)


def harvest_search(
    specs: DataFrame,
    transport_factory: TransportFactory,
    partitions: int | None = None,
    policy: RetryPolicy = SEARCH_RETRY,
    sleep: Callable[[float], None] = time.sleep,
) -> DataFrame:
    """Run every search spec, following continuation tokens until none is returned.

    One row per page in the archive layout; a final non-200 response is kept as an
    error page and ends that spec, and so is a page that returns a token seen before,
    which would never end (status null).  A token chain is sequential, so specs run in
    parallel and a large search is split into several specs (e.g. by year).

    Specs joined with the rows of ``resume_harvest_runs`` (``run_id``, ``next_page_no`` and
    ``token``) go on with those runs; others start a new run at page 0.
    """
    cols = ["spec_id", "mode", "endpoint", "query", "year", "fieldsOfStudy", "publicationTypes", "fields", "limit", "headers"]
    resumed = {"run_id": "long", "next_page_no": "int", "token": "string"}
    specs = specs.select(*cols, *((F.col(c) if c in specs.columns else F.lit(None)).cast(t).cast("string").alias(c) for c, t in resumed.items()))
    n = partitions or max(1, specs.sparkSession.sparkContext.defaultParallelism)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[tuple]:
        transport, numbers = transport_factory(), ArrivalNumbers()

        def page(run_id: int, s: dict, page_no: int, status: int | None, body: str) -> tuple:
            return numbers.next(), run_id, s["spec_id"], s["mode"], page_no, status, _now(), body

        for pdf in frames:
            for s in pdf.to_dict("records"):
                params = {k: s[k] for k in ("query", "year", "fieldsOfStudy", "fields", "limit") if s[k] is not None}
                if s["publicationTypes"] is not None:
                    params["publicationTypes"] = s["publicationTypes"]
                run_id = numbers.next() if s["run_id"] is None else int(s["run_id"])
                token, seen = s["token"], set()
                for page_no in itertools.count(int(s["next_page_no"] or 0)):
                    p = dict(params, **({"token": token} if token else {}))
                    headers = dict(s["headers"]) if s["headers"] is not None else {}
                    resp, _ = call_with_retries(transport, Request(s["endpoint"], p, headers=headers), policy, sleep)
                    body = resp.text() if resp.body is not None else json.dumps({"error": resp.error})
                    yield page(run_id, s, page_no, resp.status, body)
                    if resp.status != 200:
                        break
                    try:
                        token = (json.loads(body) or {}).get("token")
                    except (ValueError, AttributeError):
                        token = None
                    if not token:
                        break
                    if token in seen:
                        yield page(run_id, s, page_no + 1, None, json.dumps({"error": f"repeated token {token}"}))
                        break
                    seen.add(token)

    return specs.repartition(n, "spec_id").mapInPandas(lambda frames: _frames(run(frames), PAGES_SCHEMA), PAGES_SCHEMA)


# ---------------------------------------------------------------- batch lookups

LOOKUP_SCHEMA = "seq long, batch_no long, requested_id string, http_status int, fetched_at timestamp, record string"


def lookup_batches(
    ids: DataFrame,
    transport_factory: TransportFactory,
    endpoint: str,
    fields: str,
    batch_size: int = 100,
    partitions: int | None = None,
    policy: RetryPolicy = LOOKUP_RETRY,
    sleep: Callable[[float], None] = time.sleep,
) -> DataFrame:
    """Look up records for the distinct non-blank IDs in column ``id``, as given, ``batch_size`` per request.

    The service answers a POST of ``{"ids": [...]}`` with a JSON array aligned to the
    request (null for unknown IDs).  One output row per requested ID; a failed
    batch gives its status and a NULL record for each of its IDs.  ``seq`` grows with
    the time of arrival.  A column ``given`` of ``ids`` (one value for each ID) goes to the
    transport with the request.
    """
    n = partitions or max(1, ids.sparkSession.sparkContext.defaultParallelism)
    given = F.col("given") if "given" in ids.columns else F.lit(None).cast("string").alias("given")
    distinct = ids.select("id", given).where(non_blank(F.col("id")).isNotNull()).dropDuplicates(["id"])

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[tuple]:
        transport, numbers = transport_factory(), ArrivalNumbers()
        pending: list[tuple] = []

        def send(batch: list[tuple]) -> Iterator[tuple]:
            chunk, own = [k for k, _ in batch], [g for _, g in batch]
            req = Request(endpoint, {"fields": fields}, json_body={"ids": chunk}, method="POST", timeout=30.0, given=own)
            resp, _ = call_with_retries(transport, req, policy, sleep)
            records = [None] * len(chunk)
            if resp.status == 200:
                try:
                    arr = json.loads(resp.text())
                    records = [None if r is None else json.dumps(r, ensure_ascii=False) for r in arr][: len(chunk)]
                    records += [None] * (len(chunk) - len(records))
                except (ValueError, TypeError):
                    pass
            t, batch_no = _now(), numbers.next()
            for k, r in zip(chunk, records):
                yield numbers.next(), batch_no, k, resp.status, t, r

        for pdf in frames:
            pending.extend(zip(pdf["id"], pdf["given"]))
            while len(pending) >= batch_size:
                yield from send(pending[:batch_size])
                pending = pending[batch_size:]
        if pending:
            yield from send(pending)

    return distinct.repartition(n, "id").mapInPandas(lambda frames: _frames(run(frames), LOOKUP_SCHEMA), LOOKUP_SCHEMA)


REFERENCES_SCHEMA = "seq long, paper_id string, http_status int, fetched_at timestamp, body string"


def lookup_references(
    paper_ids: DataFrame,
    transport_factory: TransportFactory,
    endpoint_template: str,
    fields: str = "citedPaper.year",
    partitions: int | None = None,
    policy: RetryPolicy = LOOKUP_RETRY,
    sleep: Callable[[float], None] = time.sleep,
) -> DataFrame:
    """One reference lookup per distinct non-blank paper ID, as given; a failure only blanks that paper's body.

    A column ``given`` of ``paper_ids`` (one value for each ID) goes to the transport with the request.
    """
    n = partitions or max(1, paper_ids.sparkSession.sparkContext.defaultParallelism)
    given = F.col("given") if "given" in paper_ids.columns else F.lit(None).cast("string").alias("given")
    distinct = paper_ids.select("id", given).where(non_blank(F.col("id")).isNotNull()).dropDuplicates(["id"])

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[tuple]:
        transport, numbers = transport_factory(), ArrivalNumbers()
        for pdf in frames:
            for pid, own in zip(pdf["id"], pdf["given"]):
                url = endpoint_template.format(paper_id=urllib.parse.quote(pid, safe=":"))
                resp, _ = call_with_retries(transport, Request(url, {"fields": fields}, timeout=30.0, given=own), policy, sleep)
                yield numbers.next(), pid, resp.status, _now(), resp.text() if resp.status == 200 else None

    return distinct.repartition(n, "id").mapInPandas(lambda frames: _frames(run(frames), REFERENCES_SCHEMA), REFERENCES_SCHEMA)


# ---------------------------------------------------------------- document fetches

ATTEMPTS_SCHEMA = (
    "attempt_id long, paper_id string, url string, strategy string, attempt int, requested_at timestamp, "
    "status_code int, content_type string, content binary, error string"
)
PDF_MAGIC = b"%PDF-"


def is_pdf_response(resp: Response) -> bool:
    """Accepted only when the status is 200 and the body starts with the PDF magic bytes."""
    return resp.status == 200 and resp.body is not None and resp.body[:5] == PDF_MAGIC


def fetch_documents(
    tasks: DataFrame,
    transports: dict[str, TransportFactory],
    primary_attempts: int = 4,
    wait_seconds: float = 2.0,
    partitions: int | None = None,
    host_salt: int = 8,
    sleep: Callable[[float], None] = time.sleep,
) -> DataFrame:
    """Fetch each task's URL and log every attempt in the fetch-log layout.

    ``transports`` maps strategy names to factories in the order they are tried:
    the first gets ``primary_attempts`` tries (``wait_seconds`` apart; a non-PDF body
    counts as a failed try), each fallback one try, and the first accepted response
    ends the task.  Tasks are spread by host plus a salt of the URL, so one large
    host is split over ``host_salt`` tasks instead of landing in one.  A column ``given`` of
    ``tasks`` goes to the transport with each request.
    """
    n = partitions or max(1, tasks.sparkSession.sparkContext.defaultParallelism)
    order = list(transports)
    salt = F.pmod(F.xxhash64("url"), F.lit(host_salt))
    given = F.col("given") if "given" in tasks.columns else F.lit(None).cast("string").alias("given")
    spread = tasks.select("paperId", "url", given).repartition(n, host_of(F.col("url")), salt)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[tuple]:
        clients, numbers = {name: transports[name]() for name in order}, ArrivalNumbers()
        for pdf in frames:
            for pid, url, own in zip(pdf["paperId"], pdf["url"], pdf["given"]):
                done = False
                for i, name in enumerate(order):
                    tries = primary_attempts if i == 0 else 1
                    for attempt in range(1, tries + 1):
                        t = _now()
                        try:
                            resp = clients[name](Request(url, timeout=30.0, given=own, attempt=attempt))
                        except Exception as e:
                            resp = Response(None, error=f"{type(e).__name__}: {e}")
                        ctype = (resp.headers or {}).get("Content-Type")
                        yield numbers.next(), pid, url, name, attempt, t, resp.status, ctype, resp.body, resp.error
                        if is_pdf_response(resp):
                            done = True
                            break
                        if attempt < tries:
                            sleep(wait_seconds)
                    if done:
                        break

    return spread.mapInPandas(lambda frames: _frames(run(frames), ATTEMPTS_SCHEMA), ATTEMPTS_SCHEMA)

"""Operators on pages, addresses and vectors, on small rows with odd ones among them."""

import hashlib
import random

import pytest

from litspark.llm import neighbours, url_filter, warc
from litspark.llm.main_text import main_text
from litspark.session import work_dir

LONG = "A long enough sentence about something that happened in the town last week, told in full."


@pytest.mark.parametrize(
    "page, expected",
    [
        ("", ""),
        ("just &amp; text", "just & text"),
        (f"<nav>Home</nav><article><h1>T&eacute;</h1><p>a <b>b</b>c<br>d<div class=ad>Buy</div><p>{LONG}</article><footer>f</footer>", f"Té\na bc d\n{LONG}"),
        (f"<body class='has-sidebar'><div id=menu>x</div><h2>N</h2><p>{LONG}</p><form>q</form><p>End.</p><section id=comments><p>{LONG}</p></section>", f"N\n{LONG}\nEnd."),
        ("<script>if (a < b) '</p>'</script><style>p{}</style><p>Hi", "Hi"),
        ("<p " + "a='" * 2000 + ">x</p>", "x"),
        (f"<div><p>{LONG}<p>{LONG}</div><nav>n</nav><nav>n</nav><nav>n</nav><article class=card>More</article>", f"{LONG}\n{LONG}"),
        (f"<p>{LONG}</p><section id=comments>{f'<p>{LONG}' * 300}</section>", LONG),
        (f"<div id=comments>{'<b>' * 300}{LONG}</div><ul><li class=ad>Buy<li>{LONG}</ul>", LONG),
        (f"<article class='post share-enabled'><p>{LONG}</article><ol class=comment-list><li>{LONG}</ol>", LONG),
        (f"<div class='post comments-open'><p>{LONG}</div><div class='comments hidden'>{LONG}</div>", LONG),
        (f"<div class='story overflow-hidden'><p>{LONG}</div><nav>n</nav><nav>n</nav><nav>n</nav><p>End.", LONG),
        (f"<div class=sharing-economy><p>{LONG}</div><div class=related-stories>{LONG[:40]}</div>", LONG),
        (f"<p>{LONG} <math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x=2</annotation></math>", f"{LONG} x=2"),
        (f"<article>{LONG}</article><div class=menu>x</div>" * 3000, "\n".join([LONG] * 3000)),
    ],
)
def test_main_text(page, expected):
    assert main_text(page) == expected


def test_archive_round_trip(spark):
    body = "<p>é</p>" * 200
    pages = [(1, "http://a/", body), (2, "http://b/\r\nX: y", body), (3, None, "short"), (4, "http://d/", "short"), (5, "http://e/", None), (9, "http://f/", body)]
    folder = work_dir(spark, "test-archive")
    warc.write_archive(spark.createDataFrame(pages, "page_id bigint, url string, html string"), folder)
    got = {r["page_id"]: r for r in warc.read_index(spark, folder).collect()}
    for page, _, html in pages:
        data = (html or "").encode()
        assert (got[page]["payload_bytes"], got[page]["payload_digest"]) == (len(data), hashlib.sha1(data).hexdigest())
    assert {k: r["refers_to"] for k, r in got.items()} == {1: 9, 2: 9, 3: None, 4: None, 5: None, 9: None}
    records = [bytes(r["record"]) for r in warc.read_records(spark, folder).collect()]
    assert sum(r.endswith(b"\r\n\r\n" + body.encode() + b"\r\n\r\n") for r in records) == 1
    assert len(records) == 6 and all(r.startswith(b"WARC/1.1\r\n") for r in records)
    assert spark.read.parquet(f"{folder}/payloads").count() == 3


def test_rules_and_templates(spark):
    urls = ["http://Shop.Example.com/en/1?q", "x://www.example.com/en/", "http://example.com", None, "no scheme", "http://a.net/es/3#t", "http://notexample.com/en/1"]
    rules = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block"}
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    got = [tuple(r)[1:5] for r in url_filter.judge(pages, rules).orderBy("page_id").collect()]
    assert got == [
        ("shop.example.com", "/en/1", "example.com/en/", "block"),
        ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        ("example.com", "", None, "allow"),
        ("", "", None, "allow"),
        ("", "", None, "allow"),
        ("a.net", "/es/3", "net/es/", "block"),
        ("notexample.com", "/en/1", "com/", "allow"),
    ]


def test_a_template_of_mostly_blocked_pages_is_rejected(spark):
    rows = [(i, f"http://h.org/{'bad' if i < 40 else 'good'}/{i}") for i in range(80)]
    rules = {f"h.org/bad/{i}": "block" for i in range(10, 40)}
    got = {r["page_id"]: r["verdict"] for r in url_filter.judge(spark.createDataFrame(rows, "page_id bigint, url string"), rules).collect()}
    assert {got[i] for i in range(40)} == {"block"} and {got[i] for i in range(40, 80)} == {"allow"}


def test_deep_path_segments_are_told_apart(spark):
    """Only the sixth segment tells the blocked pages; one path is very deep."""
    rows = [(i, f"http://h.org/a/b/c/d/e/{'bad' if i < 40 else 'good'}/{i}") for i in range(80)] + [(99, "http://deep.org" + "/x" * 300)]
    rules = {f"h.org/a/b/c/d/e/bad/{i}": "block" for i in range(10, 40)}
    got = {r["page_id"]: r["verdict"] for r in url_filter.judge(spark.createDataFrame(rows, "page_id bigint, url string"), rules).collect()}
    assert {i for i, verdict in got.items() if verdict == "block"} == set(range(40)) and len(got) == 81


def test_near_duplicate_vectors_match_all_pairs(spark):
    rng = random.Random(5)
    centres = [[rng.gauss(0, 1) for _ in range(16)] for _ in range(6)]
    vectors = [[x + rng.gauss(0, 0.06) for x in centres[k % 6]] for k in range(90)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, [1.0] * 3, [2.0] * 3, [1e300] * 16]
    rows = list(enumerate(vectors + odd))

    def cosine(a, b):
        return sum(x * y for x, y in zip(a, b)) / (sum(x * x for x in a) * sum(y * y for y in b)) ** 0.5

    links = {i: {j for j in range(90) if j != i and cosine(vectors[i], vectors[j]) >= 0.95} for i in range(90)}
    got = {r["vec_id"]: r for r in neighbours.near_duplicates(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")).collect()}
    assert {i: got[i]["n_links"] for i in range(90)} == {i: len(x) for i, x in links.items()}
    assert [got[90 + i]["n_links"] for i in range(8)] == [0, 0, 0, 0, 0, 1, 1, 0]
    assert all(r["kept"] == (r["component_id"] == r["vec_id"]) for r in got.values())
    assert {got[i]["component_id"] for i in range(90)} <= set(range(90)) and got[96]["component_id"] == 95


def test_links_between_groups_of_copies_and_of_near_copies(spark):
    """Two groups are linked although each vector has more near duplicates in its own group than a list holds."""
    rng = random.Random(3)
    a, b = [1.0] + [0.0] * 15, [0.96, 0.28] + [0.0] * 14
    near = lambda v: [-x + rng.gauss(0, 1e-4) for x in v]
    vectors = [a] * 20 + [b] * 20 + [near(a) for _ in range(20)] + [near(b) for _ in range(20)]
    got = {tuple(r) for r in neighbours.near_duplicates(spark.createDataFrame(list(enumerate(vectors)), "vec_id bigint, embedding array<double>")).collect()}
    assert got == {(i, 39, i // 40 * 40, i % 40 == 0) for i in range(80)}


def test_lone_pairs_among_many_vectors_are_found(spark, monkeypatch):
    """Small cells make many planes, so that one partition of space separates most pairs."""
    monkeypatch.setattr(neighbours, "CELL", 2)
    rng = random.Random(4)
    vectors = []
    for _ in range(600):
        a, b = ([rng.gauss(0, 1) for _ in range(24)] for _ in range(2))
        dot, size = sum(x * y for x, y in zip(a, b)), sum(x * x for x in a)
        b = [y - dot / size * x for x, y in zip(a, b)]
        scale = 0.32 * (size / sum(y * y for y in b)) ** 0.5
        vectors += [a, [x + scale * y for x, y in zip(a, b)]]
    rows = neighbours.near_duplicates(spark.createDataFrame(list(enumerate(vectors)), "vec_id bigint, embedding array<double>"))
    assert rows.where("n_links = 1 and component_id = vec_id - vec_id % 2").count() >= 0.995 * len(vectors)


def test_line_separators_in_an_address_are_no_header_lines(spark):
    folder = work_dir(spark, "warc-test")
    rows = [(1, "http://a/ WARC-Refers-To: <urn:x-page:5>", "x"), (2, "http://a/\x85WARC-Type: revisit\n", None)]
    warc.write_archive(spark.createDataFrame(rows, "page_id bigint, url string, html string"), folder)
    assert {(r["page_id"], r["record_type"], r["refers_to"]) for r in warc.read_index(spark, folder).collect()} == {(1, "response", None), (2, "response", None)}


def test_unlabelled_pages_of_a_blocked_template_are_blocked(spark):
    blocked = [(i, f"http://a.example/ads/{i}x/buy") for i in range(40)]
    unknown = [(100 + i, f"http://a.example/ads/{i}y/sell") for i in range(3)] + [(200, "http://b.example/news/1"), (201, None), (202, "")]
    pages = spark.createDataFrame(blocked + unknown, "page_id bigint, url string")
    rules = {f"a.example/ads/{i}x/": "block" for i in range(40)}
    got = {r["page_id"]: r["verdict"] for r in url_filter.judge(pages, rules).collect()}
    assert all(got[i] == "block" for i, _ in blocked) and got[200] == got[201] == got[202] == "allow"
    assert url_filter.judge(pages.limit(0), rules).count() == 0

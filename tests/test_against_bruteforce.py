"""The Spark jobs give the same rows as plain-Python versions on small tables (odd rows included)."""

import os

import pytest

import bruteforce as bf
from litspark.plans import parse, select

FOLDERS = os.environ.get("LITSPARK_TEST_FOLDERS", "odd,sf0.001").split(",")


def rows(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.select(*cols).collect()), key=repr)


def expected(dicts, cols):
    return sorted((tuple(d.get(c) for c in cols) for d in dicts), key=repr)


def close(a, b):
    if isinstance(a, float) or isinstance(b, float):
        return a is not None and b is not None and abs(a - b) <= 1e-9 * max(1.0, abs(a), abs(b))
    return a == b


@pytest.fixture(params=FOLDERS)
def tables(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_enriched_dataset(spark, tables):
    got = {r["_prov_csv_row"]: r.asDict() for r in select.enriched_dataset(spark, tables).collect()}
    want = {r["_prov_csv_row"]: r for r in bf.enriched_dataset(tables)}
    assert set(got) == set(want)
    cols = list(next(iter(got.values())).keys())
    for k, w in want.items():
        for c in cols:
            assert close(got[k][c], w.get(c)), (k, c, got[k][c], w.get(c))


def test_tei_to_text(spark, tables):
    got = {r["path"]: r["text"] for r in parse.tei_to_text(spark, tables).collect()}
    assert got == bf.tei_texts(tables)


def test_download_documents(spark, tables):
    from litspark.plans import download

    cols = ["row_idx", "paperId", "url", "file_name", "outcome", "reason", "strategy", "attempt", "attempts", "small_pdf"]
    assert rows(download.download_documents(spark, tables), cols) == expected(bf.download_documents(tables), cols)


def test_stored_documents(spark, tables):
    from litspark.plans import download

    got = {r["file_name"]: (r["paperId"], r["size"], bytes(r["content"])) for r in download.stored_documents(spark, tables).collect()}
    assert got == bf.stored_documents(tables)


def test_enrichment_status(spark, tables):
    cols = ["_prov_csv_row", "paperId", "status"]
    assert rows(select.enrichment_status(spark, tables), cols) == expected(bf.enrichment_status(tables), cols)


def test_distinct_author_ids(spark, tables):
    cols = ["author_id", "ord", "batch_no"]
    assert rows(select.distinct_author_ids(spark, tables), cols) == expected(bf.distinct_author_ids(tables), cols)


def test_download_report(spark, tables):
    from litspark.plans import download

    assert download.download_report(spark, tables).first().asDict() == bf.download_report(tables)


def test_tei_front_matter_and_errors(spark, tables):
    front, errors = bf.tei_front_and_errors(tables)
    got_front = {r["path"]: (r["title"], r["abstract"]) for r in parse.tei_front_matter(spark, tables).collect()}
    got_err = {r["path"]: r["kind"] for r in parse.tei_errors(spark, tables).collect()}
    assert got_front == front
    assert got_err == errors


def test_search_text_and_by_spec(spark, tables):
    from litspark.operators import search as search_ops
    from litspark.plans import search

    specs = bf.load(tables, "search_specs")
    docs = bf.corpus(tables)
    q1 = next(s["query"] for s in specs if s["spec_id"] == 1)
    tree = search_ops.parse_query(q1)
    want = {pid for pid, (toks, _y) in docs.items() if bf.token_match(tree, toks, search_ops.Phrase)}
    assert {r["paperId"] for r in search.search_text(spark, tables).collect()} == want

    fields, types = bf.hit_facets(tables)
    expect = set()
    for s in specs:
        lo, hi = (int(x) for x in s["year"].split("-"))
        t = search_ops.parse_query(s["query"])
        for pid, (toks, y) in docs.items():
            if y is None or not lo <= y <= hi or s["fieldsOfStudy"] not in fields.get(pid, ()):
                continue
            if s["publicationTypes"] is not None and s["publicationTypes"] not in types.get(pid, ()):
                continue
            if bf.token_match(t, toks, search_ops.Phrase):
                expect.add((s["spec_id"], s["mode"], pid))
    got = {(r["spec_id"], r["mode"], r["paperId"]) for r in search.search_by_spec(spark, tables).collect()}
    assert got == expect


def test_filter_facets(spark, tables):
    from litspark.plans import search

    want = set()
    for p in bf.unique_pages(bf.load(tables, "search_pages")):
        body = bf.jobj(p["body"]) if p["http_status"] == 200 else None
        if body is None or not isinstance(body.get("data"), list):
            continue
        for pos, h in enumerate(body["data"]):
            y = bf.year_of(bf.jstr(h.get("publicationDate")))
            f = [x.strip() for x in bf.str_list(h.get("fieldsOfStudy")) or []] if h.get("fieldsOfStudy") is not None else None
            t = [x.strip() for x in bf.str_list(h.get("publicationTypes")) or []] if h.get("publicationTypes") is not None else None
            if y is not None and 2020 <= y <= 2026 and f and "Computer Science" in f and t and "Review" in t:
                want.add((p["run_id"], p["page_no"], pos, h.get("paperId"), y))
    got = {(r["run_id"], r["page_no"], r["pos"], r["paperId"], r["year"]) for r in search.filter_facets(spark, tables).collect()}
    assert got == want


def test_tei_no_citations(spark, tables):
    got = {r["path"]: r["text"] for r in parse.tei_to_text_no_citations(spark, tables).collect()}
    assert got == {p: bf.without_citations(t) for p, t in bf.tei_texts(tables).items()}


def test_tei_text_blocks_rebuild_the_text(spark, tables):
    blocks = {}
    for r in parse.tei_text_blocks(spark, tables).collect():
        blocks.setdefault(r["path"], []).append((r["pos"], r["kind"], r["text"]))
    texts = {p: t for p, t in bf.tei_texts(tables).items() if t is not None}
    for path, text in texts.items():
        got = sorted(blocks.get(path, []))
        assert [p for p, _k, _t in got] == list(range(len(got)))
        assert "\n\n".join(t for _p, _k, t in got) == text
    body = {(r["path"], r["pos"]): r["text"] for r in parse.tei_body_blocks(spark, tables).collect()}
    fallback = {(r["path"], r["pos"]): r["text"] for r in parse.tei_fallback_blocks(spark, tables).collect()}
    for path, items in blocks.items():
        kinds = [k for _p, k, _t in sorted(items)]
        assert kinds == sorted(kinds, key=["title", "abstract", "body", "fallback"].index)
        assert [t for _p, k, t in sorted(items) if k == "body"] == [body[(path, i)] for i in range(kinds.count("body"))]
        assert [t for _p, k, t in sorted(items) if k == "fallback"] == [fallback[(path, i)] for i in range(kinds.count("fallback"))]


def test_review_sheet_text(spark, tables):
    want = {}
    for r in bf.enriched_dataset(tables):
        m = r.get("mean_author_hindex")
        oa = r.get("is_open_access")
        want[r["_prov_csv_row"]] = (
            "" if m is None else repr(m),
            "" if oa is None else ("TRUE" if oa else "FALSE"),
            "" if r.get("year") is None else str(r["year"]),
            "" if r.get("citation_count") is None else str(r["citation_count"]),
        )
    got = {r["_prov_csv_row"]: (r["mean_author_hindex"], r["is_open_access"], r["year"], r["citation_count"])
           for r in select.review_sheet(spark, tables).collect()}
    assert got == want


def test_enrichment_stats(spark, tables):
    cands = bf.candidate_table(tables)
    papers = bf.latest_papers(tables)
    ids = [c["paperId"] for c in cands if c["paperId"] is not None and c["paperId"].strip()]
    matched = {c["paperId"] for c in cands if c["paperId"] in papers}
    authors = set()
    for pid in matched:
        rec = papers[pid][1]
        for a in rec.get("authors") if isinstance(rec.get("authors"), list) else []:
            k = bf.slot_key(a)
            if k is not None:
                authors.add(k)
    r = select.enrichment_stats(spark, tables).first()
    assert (r["records_in"], r["records_out"], r["paper_ids_requested"], r["paper_ids_unique"], r["rows_matched"], r["authors_unique"]) == (
        len(cands), len(cands), len(ids), len(set(ids)), sum(c["paperId"] in papers for c in cands), len(authors))
    assert r["weights"] == {"pages_minus_refs": 0.30, "references_count": 0.25, "recency_delay_years": 0.20,
                            "cites_per_day": 0.15, "mean_author_hindex": 0.10}

"""Plain-Python versions of the jobs, written straight from their definitions.

They load whole tables into memory and loop over rows, so they only serve as a
check of the Spark jobs on small tables.
"""

from __future__ import annotations

import json
import math
import os
import re
import xml.etree.ElementTree as ET
from collections import defaultdict
from datetime import date

import pyarrow.parquet as pq


def load(tables_dir, name):
    return pq.read_table(os.path.join(tables_dir, f"{name}.parquet")).to_pylist()


def jobj(text):
    if text is None:
        return None
    try:
        v = json.loads(text)
    except ValueError:
        return None
    return v if isinstance(v, dict) else None


def is_int(v):
    return isinstance(v, int) and not isinstance(v, bool)


def jint(v):
    return v if is_int(v) else None


def jstr(v):
    return v if isinstance(v, str) else None


def get(d, *path):
    for p in path:
        if not isinstance(d, dict) or p not in d:
            return None
        d = d[p]
    return d


# ------------------------------------------------------------------ collect


def unique_pages(pages):
    best = {}
    for p in pages:
        k = (p["run_id"], p["page_no"])
        if k not in best or (p["fetched_at"], p["page_id"]) > (best[k]["fetched_at"], best[k]["page_id"]):
            best[k] = p
    return list(best.values())


def year_of(date_text):
    if isinstance(date_text, str) and re.match(r"^[0-9]{4}", date_text):
        return int(date_text[:4])
    return None


def str_list(v):
    if not isinstance(v, list):
        return None
    return [x if isinstance(x, str) else json.dumps(x) for x in v if x is not None]


def collect_hits(tables_dir):
    specs = {s["spec_id"]: s for s in load(tables_dir, "search_specs")}
    out = []
    for p in unique_pages(load(tables_dir, "search_pages")):
        if p["http_status"] != 200 or p["spec_id"] not in specs:
            continue
        body = jobj(p["body"])
        if body is None or not isinstance(body.get("data"), list):
            continue
        for pos, h in enumerate(body["data"]):
            h = h if isinstance(h, dict) else {}
            types, fields = str_list(h.get("publicationTypes")), str_list(h.get("fieldsOfStudy"))
            out.append(
                dict(
                    run_id=p["run_id"], spec_id=p["spec_id"], mode=specs[p["spec_id"]]["mode"],
                    page_no=p["page_no"], pos=pos, paperId=jstr(h.get("paperId")), title=jstr(h.get("title")),
                    publicationDate=jstr(h.get("publicationDate")), year=year_of(jstr(h.get("publicationDate"))),
                    publicationTypes=None if types is None else "; ".join(types),
                    fieldsOfStudy=None if fields is None else "; ".join(fields),
                    influentialCitationCount=jint(h.get("influentialCitationCount")),
                    _types=types, _fields=fields,
                )
            )
    return out


def canonical(items):
    if items is None:
        return None
    seen = []
    for x in items:
        x = x.strip()
        if x and x not in seen:
            seen.append(x)
    seen.sort(key=lambda s: (s.lower(), s))
    return "; ".join(seen) or None


def candidate_table(tables_dir):
    hits = collect_hits(tables_dir)
    rank = {"PRECISE": 1, "BROAD": 2}
    hits.sort(key=lambda h: (rank.get(h["mode"], 3), h["spec_id"], h["page_no"], h["run_id"], h["pos"]))
    out = []
    for i, h in enumerate(hits, 1):
        out.append(
            dict(
                _prov_csv_row=i, mode=h["mode"], paperId=h["paperId"], title=h["title"],
                publication_date=h["publicationDate"], year=h["year"],
                publication_types=canonical(h["_types"]), fields_of_study=canonical(h["_fields"]),
                influential_citation_count=h["influentialCitationCount"], _mode_display=h["mode"],
            )
        )
    return out


# ------------------------------------------------------------------ select


def latest_papers(tables_dir):
    best = {}
    for r in load(tables_dir, "paper_responses"):
        rec = jobj(r["record"])
        if rec is None:
            continue
        key = jstr(rec.get("paperId")) or jstr(get(rec, "paper", "paperId")) or None
        if not key:
            continue
        if key not in best or r["seq"] > best[key][0]["seq"]:
            best[key] = (r, rec)
    return best


def latest_authors(tables_dir):
    best = {}
    for r in load(tables_dir, "author_responses"):
        rec = jobj(r["record"])
        if rec is None or not isinstance(rec.get("authorId"), str) or not rec["authorId"].strip():
            continue
        key = rec["authorId"].strip()
        if key not in best or r["seq"] > best[key][0]:
            best[key] = (r["seq"], rec.get("name"), jint(rec.get("hIndex")))
    return best


_PREFIX = re.compile(r"^https?://(dx\.)?doi\.org/", re.I)


def norm_doi(s):
    s = _PREFIX.sub("", s.strip()).strip().strip("/").lower()
    return s if ("/" in s and not re.search(r"\s", s)) else None


def doi_url(u):
    m = re.search(r"https?://(?:dx\.)?doi\.org/(\S+)", u or "", re.I)
    return norm_doi(m.group(1)) if m else None


def pages_of(s):
    m = re.match(r"^\s*([0-9]+)\s*-\s*([0-9]+)\s*$", s) if s is not None else None
    if not m:
        return None
    a, b = int(m.group(1)), int(m.group(2))
    return b - a + 1 if b >= a else None


def nonempty(s):
    return s if isinstance(s, str) and s != "" else None


def paper_fields(rec):
    ext = rec.get("externalIds")
    ext_ok = isinstance(ext, dict) and len(ext) > 0
    raw = (nonempty(ext.get("DOI")) or nonempty(ext.get("doi"))) if ext_ok else None
    url = nonempty(get(rec, "openAccessPdf", "url"))
    jp = nonempty(get(rec, "journal", "pages"))
    doi = norm_doi(raw) if raw is not None else None
    if doi is None and url is not None:
        doi = doi_url(url)
    return dict(
        abstract=nonempty(rec.get("abstract")),
        external_ids=json.dumps(dict(sorted(ext.items())), ensure_ascii=False) if ext_ok else None,
        doi=doi,
        is_open_access=rec.get("isOpenAccess") if isinstance(rec.get("isOpenAccess"), bool) else None,
        open_access_pdf_url=url,
        journal_pages_range=jp,
        pages_total=pages_of(jp),
        references_count=jint(rec.get("referenceCount")),
        citation_count=jint(rec.get("citationCount")),
    )


def slot_key(a):
    if not isinstance(a, dict):
        return None
    for v in (a.get("authorId"), get(a, "author", "authorId")):
        if isinstance(v, str) and v.strip():
            return v.strip()
    return None


def author_stats(papers, authors):
    out = {}
    for pid, (_r, rec) in papers.items():
        hs = []
        for a in rec.get("authors") if isinstance(rec.get("authors"), list) else []:
            k = slot_key(a)
            if k is not None and k in authors and authors[k][2] is not None:
                hs.append(authors[k][2])
        if hs:
            out[pid] = ("; ".join(str(h) for h in hs), sum(hs) / len(hs))
    return out


def reference_years(tables_dir):
    best = {}
    for r in load(tables_dir, "reference_responses"):
        if r["http_status"] != 200:
            continue
        b = jobj(r["body"])
        if b is None:
            continue
        if r["paper_id"] not in best or r["seq"] > best[r["paper_id"]][0]:
            best[r["paper_id"]] = (r["seq"], b)
    edges = defaultdict(list)
    for pid, (_s, b) in best.items():
        data = b.get("data")
        items = data if isinstance(data, list) and data else b.get("references")
        if not isinstance(items, list):
            continue
        for pos, it in enumerate(items):
            cp = get(it, "citedPaper", "year") if isinstance(it, dict) else None
            y = cp if cp is not None else (it.get("year") if isinstance(it, dict) else None)
            if is_int(y):
                edges[pid].append((pos, y))
    return edges


def enriched_dataset(tables_dir):
    cands = candidate_table(tables_dir)
    papers = latest_papers(tables_dir)
    authors = latest_authors(tables_dir)
    stats = author_stats(papers, authors)
    edges = reference_years(tables_dir)
    first = {}
    for c in cands:
        if c["paperId"] is not None and c["paperId"] not in first:
            first[c["paperId"]] = c["year"]
    out = []
    for c in cands:
        row = dict(c)
        pid = c["paperId"]
        if pid in papers:
            row.update(paper_fields(papers[pid][1]))
            cy = first[pid]
            ys = [y for _p, y in edges.get(pid, [])]
            mcy = None
            if ys:
                if cy is None:
                    mcy = max(ys)
                else:
                    le = [y for y in ys if y <= cy]
                    mcy = max(le) if le else cy
            row["_max_cited_year"] = mcy
            if pid in stats:
                row["authors_hindex_list"], row["mean_author_hindex"] = stats[pid]
        out.append(row)
    return out


# ------------------------------------------------------------------ scoring


def quantile(vals, q):
    v = sorted(vals)
    p = q * (len(v) - 1)
    lo, hi = v[math.floor(p)], v[math.ceil(p)]
    return lo + (p - math.floor(p)) * (hi - lo)


def weighted_scores(tables_dir, as_of=date(2026, 7, 1)):
    rows = enriched_dataset(tables_dir)
    mets = []
    for r in rows:
        pt = r.get("pages_total")
        pub = None
        if isinstance(r["publication_date"], str) and re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", r["publication_date"]):
            try:
                pub = date.fromisoformat(r["publication_date"])
            except ValueError:
                pub = None
        cc = r.get("citation_count")
        m = dict(
            pages_minus_refs=None if pt is None else pt - (r.get("references_pages") or 0),
            references_count=r.get("references_count"),
            recency_delay_years=None if r["year"] is None or r.get("_max_cited_year") is None else r["year"] - r["_max_cited_year"],
            cites_per_day=None if cc is None or pub is None else cc / max((as_of - pub).days, 1),
            mean_author_hindex=r.get("mean_author_hindex"),
        )
        mets.append((r["_prov_csv_row"], m))
    weights = [("pages_minus_refs", 0.30), ("references_count", 0.25), ("recency_delay_years", 0.20), ("cites_per_day", 0.15), ("mean_author_hindex", 0.10)]
    bounds = {}
    for k, _w in weights:
        vals = [m[k] for _r, m in mets if m[k] is not None]
        bounds[k] = (quantile(vals, 0.05), quantile(vals, 0.95)) if vals else None
    scores = {}
    for row, m in mets:
        total = 0.0
        for k, w in weights:
            v = m[k]
            if v is None:
                continue
            lo, hi = bounds[k]
            n = 0.5 if hi == lo else (min(max(v, lo), hi) - lo) / (hi - lo)
            total += w * ((1 - n) if k == "recency_delay_years" else n)
        scores[row] = total
    return scores


# ------------------------------------------------------------------ tei

_SKIP = {"figure", "table", "formula", "ref", "note", "graphic", "biblStruct", "ptr", "listBibl", "list", "label", "figDesc", "figureDesc", "back", "bibl"}
_ALLOWED = {"p", "head", "s", "title", "abstract"}


def _ln(tag):
    return tag.rsplit("}", 1)[-1] if isinstance(tag, str) else None


def _pieces(el, skip):
    out = []
    if el.text:
        out.append(el.text)
    for ch in el:
        if _ln(ch.tag) not in skip:
            out.extend(_pieces(ch, skip))
        if ch.tail:
            out.append(ch.tail)
    return out


def _text(el, skip):
    return re.sub(r"\s+", " ", " ".join(_pieces(el, skip))).strip()


def tei_text(content: bytes, skip=_SKIP):
    if re.search(rb"<!ENTITY", content):
        return None
    try:
        root = ET.fromstring(content)
    except ET.ParseError:
        return None
    parent = {}
    order = []

    def walk(el, par):
        if _ln(el.tag) in skip:
            return
        parent[el] = par
        order.append(el)
        for ch in el:
            walk(ch, el)

    walk(root, None)

    def allowed_anc(el):
        a = parent[el]
        while a is not None:
            if _ln(a.tag) in _ALLOWED:
                return True
            a = parent[a]
        return False

    def first(name):
        for el in order:
            if _ln(el.tag) == name:
                t = _text(el, skip)
                if t:
                    return t
        return None

    title, abstract = first("title"), first("abstract")
    body = next((el for el in order if _ln(el.tag) == "body" and parent[el] is not None and _ln(parent[el].tag) == "text"), None)
    blocks, kept = [], []
    if body is not None:
        below = []
        stack = list(body)[::-1]
        while stack:
            el = stack.pop()
            if _ln(el.tag) in skip:
                continue
            below.append(el)
            stack.extend(list(el)[::-1])
        for el in below:
            if _ln(el.tag) in {"p", "head", "s"} and not allowed_anc(el):
                t = _text(el, skip)
                if t:
                    blocks.append(t)
        cands = [t for t in (_text(el, skip) for el in below if not allowed_anc(el)) if t]
        bf = [b.casefold() for b in blocks]
        for i, c in enumerate(cands):
            cf = c.casefold()
            if any(cf in b for b in bf) or any(cf in e.casefold() for e in cands[:i]):
                continue
            kept.append(c)
    later = [b.casefold() for b in blocks + kept]
    front = [t for t in (title, abstract) if t is not None and not any(t.casefold() in b for b in later)]
    return "\n\n".join(front + blocks + kept)


def tei_texts(tables_dir, skip=_SKIP):
    out = {}
    for r in load(tables_dir, "tei_files"):
        if r["path"].lower().endswith(".xml"):
            out[r["path"]] = tei_text(r["content"], skip)
    return out


# ------------------------------------------------------------------ download


def _strip(s):
    return s.strip() if isinstance(s, str) else s


def _name(title, pid):
    """File name of a document: every character of the title that is no letter or digit becomes a low line."""
    stem = _strip(title) if title is not None else ""
    return (re.sub(r"[\W_]", "_", stem) or pid) + ".pdf"


def download_documents(tables_dir):
    manifest = [m for m in load(tables_dir, "manifest_rows") if m["paperId"] is not None and m["open_access_pdf_url"] is not None]
    stored = {s["file_name"] for s in load(tables_dir, "stored_pdfs") if s["size"] > 0}
    attempts = defaultdict(dict)
    for a in load(tables_dir, "fetch_attempts"):
        attempts[(a["paper_id"], a["url"])][a["attempt_id"]] = a
    out, tasks = [], []
    for m in sorted(manifest, key=lambda m: m["row_idx"]):
        pid, url = _strip(m["paperId"]), _strip(m["open_access_pdf_url"])
        row = dict(row_idx=m["row_idx"], paperId=pid, url=url, file_name=None, outcome="failed", reason=None,
                   strategy=None, attempt=None, attempts=0, small_pdf=None)
        if pid == "":
            row.update(paperId=f"<row-{m['row_idx']}>", reason="empty paperId")
        elif url == "" or url.lower() in ("nan", "none"):
            row["reason"] = "missing/invalid URL"
        else:
            row["_base"] = _name(m["title"], pid)
            tasks.append(row)
        out.append(row)
    first = {}
    for t in tasks:
        first.setdefault(t["_base"], t["paperId"])
    for t in tasks:
        b = t["_base"]
        t["file_name"] = b if t["paperId"] == first[b] else b[:-4] + "_" + t["paperId"] + ".pdf"
        if t["file_name"] in stored:
            t["outcome"] = "skipped"
            continue
        log = attempts.get((t["paperId"], t["url"]), {})
        t["attempts"] = len(log)
        ok = [a for a in log.values() if a["status_code"] == 200 and a["content"] is not None and a["content"][:5] == b"%PDF-"]
        if ok:
            a = min(ok, key=lambda a: (a["requested_at"], a["attempt_id"]))
            t.update(outcome="stored", strategy=a["strategy"], attempt=a["attempt"], small_pdf=len(a["content"]) < 1024)
        else:
            t["reason"] = "download failed (all retries) for " + t["url"]
    return out


def stored_documents(tables_dir):
    log = defaultdict(dict)
    for a in load(tables_dir, "fetch_attempts"):
        log[(a["paper_id"], a["url"])][a["attempt_id"]] = a
    out = {}
    for row in sorted(download_documents(tables_dir), key=lambda r: r["row_idx"]):
        if row["outcome"] != "stored" or row["file_name"] in out:
            continue
        ok = [a for a in log[(row["paperId"], row["url"])].values()
              if a["status_code"] == 200 and a["content"] is not None and a["content"][:5] == b"%PDF-"]
        a = min(ok, key=lambda a: (a["requested_at"], a["attempt_id"]))
        out[row["file_name"]] = (row["paperId"], len(a["content"]), a["content"])
    return out


def enrichment_status(tables_dir):
    papers = latest_papers(tables_dir)
    answered = {r["requested_id"] for r in load(tables_dir, "paper_responses") if r["http_status"] == 200}
    out = []
    for c in candidate_table(tables_dir):
        pid = c["paperId"]
        if pid is None or not pid.strip():
            s = "blank_id"
        elif pid in papers:
            s = "matched"
        elif pid in answered:
            s = "not_found"
        else:
            s = "lookup_failed"
        out.append(dict(_prov_csv_row=c["_prov_csv_row"], paperId=pid, status=s))
    return out


def distinct_author_ids(tables_dir):
    keys = set()
    for _r, rec in latest_papers(tables_dir).values():
        for a in rec.get("authors") if isinstance(rec.get("authors"), list) else []:
            k = slot_key(a)
            if k is not None:
                keys.add(k)
    return [dict(author_id=k, ord=i, batch_no=(i - 1) // 100) for i, k in enumerate(sorted(keys), 1)]


def resume_harvest_runs(tables_dir):
    specs = {s["spec_id"]: s for s in load(tables_dir, "search_specs")}
    runs = defaultdict(list)
    for p in load(tables_dir, "search_pages"):
        runs[p["run_id"]].append(p)
    out = []
    for run, pages in runs.items():
        def tok(p):
            b = jobj(p["body"]) if p["http_status"] == 200 else None
            return (b is not None), (b.get("token") if b is not None else None)

        if any(ok and t is None for ok, t in map(tok, pages)):
            continue
        good = [p for p in pages if tok(p) == (True, tok(p)[1]) and tok(p)[1] is not None]
        last = max(good, key=lambda p: (p["page_no"], p["fetched_at"], p["page_id"])) if good else None
        errs = [p for p in pages if p["http_status"] != 200]
        err = max(errs, key=lambda p: (p["page_no"], p["fetched_at"], p["page_id"])) if errs else None
        sid = pages[0]["spec_id"]
        out.append(dict(
            run_id=run, spec_id=sid, mode=specs.get(sid, {}).get("mode"),
            last_good_page=None if last is None else last["page_no"],
            next_page_no=0 if last is None else last["page_no"] + 1,
            token=None if last is None else tok(last)[1],
            error_status=None if err is None else err["http_status"],
        ))
    return out


def mode_overlap(tables_dir):
    agg = {}
    for h in collect_hits(tables_dir):
        if h["paperId"] is None:
            continue
        a = agg.setdefault(h["paperId"], dict(paperId=h["paperId"], in_broad=False, in_precise=False, hits=0, runs=set()))
        a["in_broad"] |= h["mode"] == "BROAD"
        a["in_precise"] |= h["mode"] == "PRECISE"
        a["hits"] += 1
        a["runs"].add(h["run_id"])
    return [dict(a, runs=len(a["runs"])) for a in agg.values()]


def download_report(tables_dir):
    rows = download_documents(tables_dir)
    m = load(tables_dir, "manifest_rows")
    routing = sum(r["reason"] in ("empty paperId", "missing/invalid URL") for r in rows)
    fetch_failed = sum(r["outcome"] == "failed" and r["file_name"] is not None for r in rows)
    return dict(
        rows_in=len(m), rows_dropped=sum(x["paperId"] is None or x["open_access_pdf_url"] is None for x in m),
        tasks=sum(r["file_name"] is not None for r in rows), skipped=sum(r["outcome"] == "skipped" for r in rows),
        stored=sum(r["outcome"] == "stored" for r in rows), failed_routing=routing, failed_fetch=fetch_failed,
        failed_total=routing + fetch_failed, small_pdfs=sum(bool(r["small_pdf"]) for r in rows),
    )


def tei_front_and_errors(tables_dir):
    front, errors = {}, {}
    for r in load(tables_dir, "tei_files"):
        if not r["path"].lower().endswith(".xml"):
            continue
        c = r["content"]
        if re.search(rb"<!ENTITY", c):
            errors[r["path"]] = "entity_declaration"
            continue
        try:
            root = ET.fromstring(c)
        except ET.ParseError:
            errors[r["path"]] = "malformed"
            continue
        order = []

        def walk(el):
            if _ln(el.tag) in _SKIP:
                return
            order.append(el)
            for ch in el:
                walk(ch)

        walk(root)

        def first(name):
            for el in order:
                if _ln(el.tag) == name:
                    t = _text(el, _SKIP)
                    if t:
                        return t
            return None

        front[r["path"]] = (first("title"), first("abstract"))
    return front, errors


# ------------------------------------------------------------------ search and text variants


def corpus(tables_dir):
    out = {}
    for pid, (_r, rec) in latest_papers(tables_dir).items():
        text = (jstr(rec.get("title")) or "") + " " + (jstr(rec.get("abstract")) or "")
        out[pid] = (re.findall(r"[^\W_]+", text.lower()), jint(rec.get("year")))
    return out


def token_match(query_tree, toks, phrase_cls):
    def word(w, t):
        return t.startswith(w[:-1].lower()) if w.endswith("*") else t == w.lower()

    def phrase(ws, slop):
        def chain(i, j):
            if j == len(ws):
                return True
            return any(word(ws[j], toks[k]) and chain(k, j + 1) for k in range(i + 1, min(i + slop + 2, len(toks))))

        return any(word(ws[0], toks[i]) and chain(i, 1) for i in range(len(toks)))

    def ev(node):
        if isinstance(node, phrase_cls):
            return phrase(node.words, node.slop)
        vals = [ev(a) for a in node.args]
        return all(vals) if node.kind == "and" else any(vals)

    return ev(query_tree)


def hit_facets(tables_dir):
    fields, types = defaultdict(set), defaultdict(set)
    for p in unique_pages(load(tables_dir, "search_pages")):
        body = jobj(p["body"]) if p["http_status"] == 200 else None
        if body is None or not isinstance(body.get("data"), list):
            continue
        for h in body["data"]:
            if isinstance(h, dict) and isinstance(h.get("paperId"), str):
                fields[h["paperId"]].update(x.strip() for x in str_list(h.get("fieldsOfStudy")) or [])
                types[h["paperId"]].update(x.strip() for x in str_list(h.get("publicationTypes")) or [])
    return fields, types


_CITE_NUM = re.compile(r"\[\s*\d+(?:\s*[,\-–]\s*\d+)*\s*\]")
_CITE_AUTHOR = re.compile(r"\(\s*[A-Z][A-Za-z\-\s\.]{1,60}?,\s*\d{4}[a-z]?\s*\)")


def without_citations(text):
    if text is None:
        return None
    return re.sub(r"\s+", " ", _CITE_AUTHOR.sub(" ", _CITE_NUM.sub(" ", text))).strip()

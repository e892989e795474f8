"""Search over a harvested corpus: facet filters and boolean search strings.

A search string is compiled once, on the driver, into a Spark boolean Column.
Text is reduced to its tokens (maximal runs of Unicode letters and digits,
lower-cased) joined by single spaces, and each phrase becomes one regular
expression over that string, so matching runs inside generated code.

Syntax: ``"w1 w2"`` is a phrase of consecutive tokens, ``w*`` a prefix,
``"w1 w2"~N`` allows at most N tokens between consecutive words, a bare word is a
one-word phrase, ``+`` is AND, ``|`` is OR (``+`` binds tighter) and parentheses
group.  There is no stemming and no relevance order.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from litspark.functions import parse_year, strip_ws

_TOKEN_BREAK = r"[^\p{L}\p{Nd}]+"
_QUERY_WORD = re.compile(r"[^\W_]+\*?")


def token_text(text: Column) -> Column:
    """The lower-cased tokens of a text joined by single spaces."""
    return F.trim(F.lower(F.regexp_replace(text, _TOKEN_BREAK, " ")))


@dataclass
class Phrase:
    words: list[str]
    slop: int = 0

    def pattern(self) -> str:
        parts = []
        for w in self.words:
            prefix = w.endswith("*")
            core = re.escape(w.rstrip("*").lower())
            parts.append(core + (r"\S*" if prefix else ""))
        gap = " " if self.slop == 0 else rf"(?: \S+){{0,{self.slop}}} "
        return "(?:^| )" + gap.join(parts) + "(?: |$)"


@dataclass
class Op:
    kind: str  # "and" or "or"
    args: list


class QuerySyntaxError(ValueError):
    pass


def parse_query(q: str):
    """Parse a search string into Phrase / Op nodes."""
    toks = re.findall(r'"[^"]*"(?:~\d+)?|[()+|]|[^\s()+|"]+', q)
    pos = 0

    def peek():
        return toks[pos] if pos < len(toks) else None

    def take():
        nonlocal pos
        pos += 1
        return toks[pos - 1]

    def expr():
        args = [term()]
        while peek() == "|":
            take()
            args.append(term())
        return args[0] if len(args) == 1 else Op("or", args)

    def term():
        args = [factor()]
        while peek() not in (None, "|", ")"):
            if peek() == "+":
                take()
            args.append(factor())
        return args[0] if len(args) == 1 else Op("and", args)

    def factor():
        t = peek()
        if t is None:
            raise QuerySyntaxError(f"unexpected end of query: {q!r}")
        if t == "(":
            take()
            e = expr()
            if peek() != ")":
                raise QuerySyntaxError(f"missing ')' in query: {q!r}")
            take()
            return e
        if t in (")", "+", "|"):
            raise QuerySyntaxError(f"unexpected {t!r} in query: {q!r}")
        take()
        slop = 0
        m = re.fullmatch(r'"([^"]*)"(?:~(\d+))?', t)
        body = m.group(1) if m else t
        if m and m.group(2):
            slop = int(m.group(2))
        words = _QUERY_WORD.findall(body)
        if not words:
            raise QuerySyntaxError(f"empty phrase in query: {q!r}")
        return Phrase(words, slop)

    node = expr()
    if peek() is not None:
        raise QuerySyntaxError(f"trailing input in query: {q!r}")
    return node


def compile_query(q: str, tokens: Column) -> Column:
    """Boolean Column: does the token string match the search string?"""

    def build(node) -> Column:
        if isinstance(node, Phrase):
            return tokens.rlike(node.pattern())
        cols = [build(a) for a in node.args]
        out = cols[0]
        for c in cols[1:]:
            out = (out & c) if node.kind == "and" else (out | c)
        return out

    return F.coalesce(build(parse_query(q)), F.lit(False))


def _lists(arr: Column, value: str) -> Column:
    return F.coalesce(F.exists(arr, lambda x: strip_ws(x) == value), F.lit(False))


def filter_facets(raw_hits: DataFrame, year_from: int, year_to: int, field: str, pub_type: str | None) -> DataFrame:
    """Hits inside an inclusive year range that list the field (and the type, when given)."""
    year = parse_year(F.col("publicationDate"))
    keep = year.between(year_from, year_to) & _lists(F.col("fieldsOfStudy"), field)
    if pub_type is not None:
        keep = keep & _lists(F.col("publicationTypes"), pub_type)
    return raw_hits.where(F.coalesce(keep, F.lit(False))).select(
        "run_id", "page_no", "pos", "paperId", year.alias("year")
    )


def paper_corpus(latest: DataFrame) -> DataFrame:
    """Searchable text of each current paper record: title, a space, abstract."""
    from litspark.functions import json_int, json_string

    v = F.col("_v")
    text = F.concat(
        F.coalesce(json_string(v, "$.title"), F.lit("")), F.lit(" "), F.coalesce(json_string(v, "$.abstract"), F.lit(""))
    )
    return latest.select("paperId", token_text(text).alias("tokens"), json_int(v, "$.year").alias("record_year"))


def search_text(corpus: DataFrame, query: str) -> DataFrame:
    """Papers whose title and abstract match the search string."""
    return corpus.where(compile_query(query, F.col("tokens"))).select("paperId")


def _year_bounds(spec_year: str) -> tuple[int | None, int | None]:
    m = re.fullmatch(r"\s*(\d{4})\s*-\s*(\d{4})\s*", spec_year or "")
    return (int(m.group(1)), int(m.group(2))) if m else (None, None)


def search_by_spec(corpus: DataFrame, raw_hits: DataFrame, specs: list[dict]) -> DataFrame:
    """Every (spec, paper) pair where the paper matches the spec's query, years and facets.

    ``specs`` are the rows of the search definition table (configuration, a few
    rows).  Each spec becomes one condition column; matching specs are emitted
    per paper with ``explode``, so no join against the spec table is needed.
    """
    listed = lambda column, kind: F.transform(F.coalesce(column, F.array().cast("array<string>")), lambda x: F.struct(F.lit(kind).alias("kind"), x.alias("value")))
    values = F.explode(F.concat(listed("fieldsOfStudy", "field"), listed("publicationTypes", "type")))
    distinct = raw_hits.where(F.col("paperId").isNotNull()).select("paperId", values.alias("v")).distinct()
    of_kind = lambda kind: F.collect_list(F.when(F.col("v.kind") == kind, F.col("v.value")))
    facets = distinct.groupBy("paperId").agg(of_kind("field").alias("_fields"), of_kind("type").alias("_types"))
    c = corpus.join(facets, "paperId", "left")
    compiled: dict[str, Column] = {}
    entries = []
    for s in specs:
        q = s["query"]
        if q not in compiled:
            compiled[q] = compile_query(q, F.col("tokens"))
        lo, hi = _year_bounds(s["year"])
        cond = compiled[q] & F.col("record_year").between(lo, hi) & _lists(F.col("_fields"), s["fieldsOfStudy"])
        if s.get("publicationTypes") is not None:
            cond = cond & _lists(F.col("_types"), s["publicationTypes"])
        entries.append(
            F.struct(
                F.lit(s["spec_id"]).cast("long").alias("spec_id"),
                F.lit(s["mode"]).alias("mode"),
                F.coalesce(cond, F.lit(False)).alias("ok"),
            )
        )
    matches = F.filter(F.array(*entries), lambda e: e["ok"])
    return c.select("paperId", F.explode(matches).alias("m")).select("m.spec_id", "m.mode", "paperId")

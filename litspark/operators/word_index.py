"""An index of word positions, so that a search reads only papers that hold its rarest word."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from litspark.operators.search import Op, Phrase, parse_query


def _folded(texts: pa.Array) -> pa.Array:
    """Texts after full Unicode case folding, which Spark's functions lack."""
    return pa.array([None if t is None else t.casefold() for t in texts.to_pylist()], pa.string())


def word_index(corpus: DataFrame) -> DataFrame:
    """(word, paperId, positions, papers) of every word in ``corpus`` (paperId, tokens), sorted by word.

    ``positions`` counts the paper's words from 0; ``papers`` is the number of papers with the word.
    """
    words = corpus.where("tokens <> ''").select("paperId", F.posexplode(F.split(F.arrow_udf(_folded, "string")("tokens"), " ")).alias("pos", "word"))
    places = words.groupBy("word", "paperId").agg(F.sort_array(F.collect_list("pos")).alias("positions"))
    papers = places.groupBy("word").agg(F.count("*").alias("papers"))
    return places.join(papers, "word").select("word", "paperId", "positions", "papers")


def _needed(node: Phrase | Op, papers: dict[str, int]) -> tuple[float, list[str]]:
    """Words of which every match holds at least one, and about how many papers have them.

    A word with a trailing * stands for all that start with it; it is used where nothing else is left.
    """
    if isinstance(node, Phrase):
        whole = [w.casefold() for w in node.words if not w.endswith("*")]
        if whole:
            rarest = min(whole, key=lambda w: papers.get(w, 0))
            return papers.get(rarest, 0), [rarest]
        return float("inf"), [max(node.words, key=len).casefold()]
    parts = [_needed(a, papers) for a in node.args]
    if node.kind == "and":
        return min(parts, key=lambda p: p[0])
    return sum(p[0] for p in parts), [w for p in parts for w in p[1]]


def _query_words(node: Phrase | Op) -> list[str]:
    if isinstance(node, Phrase):
        return [w.casefold() for w in node.words if not w.endswith("*")]
    return [w for a in node.args for w in _query_words(a)]


def candidate_papers(index: DataFrame, queries: list[str]) -> DataFrame:
    """The papers that can match one of the search strings, by the index alone."""
    nodes = [parse_query(q) for q in queries]
    asked = sorted({w for n in nodes for w in _query_words(n)})
    counts = index.where(F.col("word").isin(asked)).select("word", "papers").distinct()
    papers = {r["word"]: r["papers"] for r in counts.collect()}  # a row for each word of the search strings at most
    needed = sorted({w for n in nodes for w in _needed(n, papers)[1]})
    holds: Column = F.col("word").isin([w for w in needed if not w.endswith("*")])
    for w in needed:
        if w.endswith("*"):
            holds = holds | F.col("word").startswith(w.rstrip("*"))
    return index.where(holds).select("paperId").distinct()

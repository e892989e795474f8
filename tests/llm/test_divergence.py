"""Differences of sources against counts by full text."""

import random
import re
from collections import Counter, defaultdict

import pytest

from litspark.llm import divergence

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(rows, least, smoothing=5, scale=10**9, top=50):
    docs, counts, out = defaultdict(Counter), defaultdict(lambda: defaultdict(Counter)), set()
    for lang, source, text in rows:
        words = Counter(re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER)))
        docs[lang or ""].update(words.keys())
        counts[lang or ""][source or ""].update(words)
    for lang, groups in counts.items():
        kept = [t for t, n in docs[lang].items() if n >= least]

        def shares(c):
            total = sum(c[t] for t in kept) + smoothing * len(kept)
            return {t: 1 + scale * (c[t] + smoothing) // total for t in kept}

        p, q = {s: shares(c) for s, c in groups.items()}, shares(sum(groups.values(), Counter()))
        for s, own in p.items():
            pairs = [(-sum(abs(own[t] - p[o][t]) for t in kept), o) for o in p if o != s]
            terms = [(q[t] - own[t], t) for t in kept if groups[s][t] and own[t] > q[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, s, part, item, -v, i) for i, (v, item) in enumerate(found, 1)}
    return out


def made_rows():
    draw = random.Random(5)
    words = ["the", "The", "été", "ß", "x", "漢字", *(f"{a}{b}" for a in "abcdefgh" for b in "klmnop")]
    rows = [(draw.choice(["en", "fr", None]), draw.choice(["s1", "s2", "s3", "É", None]), " ".join(draw.choices(words, k=12))) for _ in range(150)]
    return [*rows, ("en", "s9", None), ("en", "s8", "12 ."), ("de", "s1", "rare"), ("de", "s2", ""), ("it", "alone", "solo"), ("en", "s1", "the " * 40_000)]


@pytest.mark.parametrize("mask", [divergence.DIGEST_MASK, 15])
def test_equals_counts_by_text(spark, monkeypatch, mask):
    """With digests of four bits nearly every term shares its digest."""
    monkeypatch.setattr(divergence, "TERMS", 7)
    monkeypatch.setattr(divergence, "SOURCES", 2)
    rows = made_rows()
    table = spark.createDataFrame([(*r, 1) for r in rows], "lang string, source string, text string, digest int")
    found = divergence.diverging_terms(table, least_documents=8, digest_mask=mask)
    assert {tuple(r) for r in found.collect()} == expected(rows, 8)


def test_empty_table(spark):
    assert divergence.diverging_terms(spark.createDataFrame([], "lang string, source string, text string")).count() == 0

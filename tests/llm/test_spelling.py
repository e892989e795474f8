"""Spelling variants against a comparison of all words."""

import random

from pyspark.sql import functions as F

from litspark.llm import spelling

LETTERS = "aeinrstßé"


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(counts):
    words = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    found = {w: [x for x in words if near(w, x)] for w in words}
    form = {}
    for w, others in found.items():
        best = min(others, key=lambda x: (-words[x], x), default=None)
        form[w] = best if best and words[best] >= 10 * words[w] else None
    rows = set()
    for w, n in words.items():
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, n, len(found[w]), words.get(form[w])))
    return rows


def variants(spark, counts):
    rows = spark.createDataFrame([(w, "x") for w, n in counts.items() for _ in range(n)] + [(None, "x")] * 3, "word string, near string")
    return {tuple(r) for r in spelling.variants(rows).collect()}


def test_every_near_word_is_found(spark, monkeypatch):
    monkeypatch.setattr(spelling, "RARE", 50)  # some grams are frequent among few words too
    draw = random.Random(7)
    counts = {"aaaaaaa": 2, "aaaaaaaa": 20, "aaaaaaaaa": 200, "aaaaaaaaaa": 3000, "s" * 5_000: 2, "s" * 4_999 + "t": 30}
    counts |= {"r" * n + "ab": 3 * n for n in range(36, 44)} | {"r" * 20 + "x" + "r" * n: 2 for n in range(18, 24)}
    for _ in range(150):
        word = "".join(draw.choice(LETTERS) for _ in range(draw.randint(6, 11)))
        for _ in range(4):
            i = draw.randrange(len(word) + 1)
            counts[word] = draw.choice((1, 2, 3, 25, 40))
            word = word[:i] + draw.choice(("", draw.choice(LETTERS))) + word[i + draw.randint(0, 1) :]
    assert variants(spark, counts) == expected(counts)


def test_without_words(spark):
    assert variants(spark, {}) == set()
    assert variants(spark, {"single word": 1, "short": 9}) == set()


def test_letter_runs(spark):
    texts = [("Naïveté's STRASSE-straße, Größenwahn2 ŁaciaTe",), ("",), (None,)]
    found = spark.createDataFrame(texts, "text string").select(spelling.letter_runs(F.col("text")))
    assert [r[0] for r in found.collect()] == [["naïveté", "strasse", "größenwahn"], [], None]

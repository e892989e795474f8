"""Spelling variants of words, found by an index of variable-length grams.

A dictionary of frequent grams, pruned of the rare ones, cuts words into grams that are just
long enough to be rare.  A gram depends on its own characters alone, so one edit affects
only the grams that cover its place.  For every place of a word the nearest gram on each
side is thus shared with all words that differ there: their two lists are merged by one
joined key, and the words found are compared in full.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from litspark.llm.storage import stored
from litspark.llm.words import mixed

#: Lengths of grams.
SHORTEST_GRAM, LONGEST_GRAM = 3, 6

#: A gram is frequent when it occurs more than once in so many words.
RARE = 5_000

KEYS = "struct<changed: array<bigint>, between: array<bigint>>"
_ARROW_KEYS = pa.struct([("changed", pa.list_(pa.int64())), ("between", pa.list_(pa.int64()))])

#: Longer words are looked up by their two halves, so that their keys don't grow with the square of their length.
LONG_WORD = 40

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def letter_runs(text: Column, least_length: int = 7) -> Column:
    """The runs of at least ``least_length`` Latin letters in a text, with A to Z in lower case.

    Latin letters are ASCII letters and the characters U+00C0 to U+00FF.  A null text gives null.
    """
    runs = F.regexp_extract_all(text, F.lit(f"([A-Za-zÀ-ÿ]{{{least_length},}})"), F.lit(1))
    return F.transform(runs, lambda r: F.translate(r, CAPITALS, SMALL))


def hash_of(text: str) -> int:
    """A signed 64-bit hash of a text."""
    return int.from_bytes(hashlib.blake2b(text.encode(), digest_size=8).digest(), "little", signed=True)


def _by_length(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Words of one length at a time: their rows, and their code points with LONGEST_GRAM zeros on each side."""
    texts = words.to_pylist()
    lengths = np.array([len(t) for t in texts], np.int64)
    for n in np.unique(lengths).tolist():
        rows = np.flatnonzero(lengths == n)
        points = np.frombuffer("".join([texts[i] for i in rows]).encode("utf-32-le"), np.uint32).reshape(len(rows), n)
        yield rows, np.pad(points.astype(np.uint64), ((0, 0), (LONGEST_GRAM, LONGEST_GRAM)))


def _gram_hashes(points: np.ndarray) -> dict[int, np.ndarray]:
    """By length of grams: the hash of the gram that starts at each column."""
    hashes = {1: mixed(points + np.uint64(1))}
    for size in range(2, LONGEST_GRAM + 1):
        hashes[size] = mixed(hashes[size - 1][:, :-1] * np.uint64(3) + hashes[1][:, size - 1 :])
    return hashes


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [np.zeros(0, np.uint64)]
        for _, points in _by_length(batch.column(0)):
            hashes = _gram_hashes(points)
            # A gram that reaches beyond a word holds one zero at most.
            found += [hashes[n][:, LONGEST_GRAM - 1 : 1 - LONGEST_GRAM].ravel() for n in range(SHORTEST_GRAM, LONGEST_GRAM)]
        grams, n = np.unique(np.concatenate(found), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64)), pa.array(n)], ["gram", "n"])


def frequent_grams(words: DataFrame) -> np.ndarray:
    """Hashes of the grams that occur more than once in RARE words.

    There are fewer than RARE times the mean number of grams in a word, however many words there are.
    """
    counted = words.select("word").mapInArrow(_count_grams, "gram bigint, n bigint").groupBy("gram").agg(F.sum("n").alias("n"))
    found = counted.where(F.col("n") > words.count() / RARE).select("gram").toArrow()
    return found["gram"].to_numpy().view(np.uint64)


def _half_keys(word: str) -> list[int]:
    """Keys of the two ends of a long word: one edit leaves one of them as it is.

    Words whose lengths differ by one share the keys for the shorter length.
    """
    keys = []
    for size in {len(word), max(len(word) - 1, LONG_WORD + 1)}:
        for end in (word[: size // 2], word[-(size // 2) :]):
            keys.append(hash_of(f"{size} {len(keys) % 2} {end}"))
    return keys


def _keys(frequent: np.ndarray) -> Callable[[pa.Array], pa.Array]:
    """Keys of each word: for a change of each character, and for one more character at each place."""
    mask = np.uint64((1 << 22) - 1)
    common = np.zeros(int(mask) + 1, bool)
    common[(frequent & mask).astype(np.int64)] = True

    def nearest(hashes: dict[int, np.ndarray], starts: Callable[[int], slice]) -> np.ndarray:
        """The shortest rare gram at each place, or the longest one; ``starts`` gives the columns where grams start."""
        gram = hashes[SHORTEST_GRAM][:, starts(SHORTEST_GRAM)]
        longer = common[(gram & mask).astype(np.int64)]
        for size in range(SHORTEST_GRAM + 1, LONGEST_GRAM + 1):
            next_gram = hashes[size][:, starts(size)]
            gram = np.where(longer, next_gram, gram)
            longer &= common[(next_gram & mask).astype(np.int64)]
        return gram

    def all_keys(words: pa.Array) -> pa.Array:
        found: list = [None] * len(words)
        for rows, points in _by_length(words):
            n = points.shape[1] - 2 * LONGEST_GRAM
            if n > LONG_WORD + 1:
                for i in rows.tolist():
                    found[i] = {"changed": _half_keys(words[i].as_py()), "between": []}
                continue
            hashes = _gram_hashes(points)
            before = nearest(hashes, lambda size: slice(LONGEST_GRAM - size, LONGEST_GRAM - size + n + 1))
            after = nearest(hashes, lambda size: slice(LONGEST_GRAM, LONGEST_GRAM + n + 1))
            place = np.arange(n + 1, dtype=np.uint64)
            key = lambda size, a, b, at: mixed(mixed(a + np.uint64(size)) * np.uint64(3) + b + (at << np.uint64(40))).view(np.int64)
            changed, between = key(n - 1, before[:, :-1], after[:, 1:], place[:-1]), key(n, before, after, place)
            for i, c, b in zip(rows.tolist(), changed, between):
                halves = _half_keys(words[i].as_py()) if n > LONG_WORD else []
                found[i] = {"changed": [*c, *halves], "between": b}
        return pa.array(found, _ARROW_KEYS)

    return all_keys


def near_words(words: DataFrame) -> DataFrame:
    """Pairs (word, near, near_n) of ``words`` (word, n) that differ by one character.

    One is inserted, deleted or replaced; each pair is listed in both directions.
    """
    keyed = words.select("word", "n", F.arrow_udf(_keys(frequent_grams(words)), KEYS)("word").alias("keys"))
    keyed = stored(keyed, "spelling-keys")
    row = lambda keys: keyed.select("word", "n", F.explode(keys).alias("key"))
    changed = row("keys.changed")
    others = row(F.concat("keys.changed", "keys.between")).toDF("near", "near_n", "key")
    found = changed.join(others, "key").where(F.levenshtein("word", "near", 1) == 1)
    # A pair of one length is found from both sides, another from its longer word.
    back = F.when(F.char_length("word") > F.char_length("near"), F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    both = F.array_compact(F.array(F.struct("word", "near", "near_n"), back))
    return found.select(F.explode(both).alias("pair")).select("pair.*").distinct()


def _roots(forms: DataFrame, steps: int) -> DataFrame:
    """(word, root): the last word that each word of ``forms`` (word, form) leads to in at most 2**steps forms."""
    roots = forms.select("word", F.col("form").alias("root"))
    for _ in range(steps):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "spelling-roots")
    return roots


def variants(occurrences: DataFrame, word: str = "word", least_length: int = 7, least_count: int = 2, ratio: int = 10) -> DataFrame:
    """Each word of ``occurrences`` with the more frequent word that it is a spelling of.

    Words are the distinct values of at least ``least_length`` characters that occur at
    least ``least_count`` times (``n``).  Words are near when they differ by one inserted,
    deleted or replaced character (``n_near``).  ``form`` is the near word of the largest n
    (of equals the first in code-point order) when its n (``form_n``) is at least ``ratio``
    times as large, else null; ``root`` is reached by following forms to the last.  Nulls are
    no words; a word without a form is its own root.
    """
    words = occurrences.select(F.col(word).alias("word")).where(F.char_length("word") >= least_length)
    words = stored(words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count), "spelling-words")
    first = F.min_by(F.struct("near", "near_n"), F.struct(-F.col("near_n"), F.col("near"))).alias("best")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), first)
    best = F.when(F.col("best.near_n") >= ratio * F.col("n"), F.col("best"))
    judged = stored(words.join(near, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), best.alias("best")), "spelling-forms")
    # Each form is ``ratio`` times as frequent as the one before, which bounds the length of a chain.
    most = judged.agg(F.max("n")).first()[0] or 1
    longest = math.log(most, ratio) + 1
    roots = _roots(judged.where("best is not null").select("word", F.col("best.near").alias("form")), math.ceil(math.log2(longest + 1)))
    return judged.join(roots, "word", "left").select(
        "word", F.col("best.near").alias("form"), F.coalesce("root", "word").alias("root"), "n", "n_near", F.col("best.near_n").alias("form_n")
    )

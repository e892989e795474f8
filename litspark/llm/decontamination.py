"""Passages of test sets inside documents, found by Wu-Manber multi-pattern search.

Every run of ``window`` words of a test item is a pattern.  The search looks at the
last few words (the block) of a text window: a shift table says how far the window
may move on, and where it may not, the block's bucket names the patterns that end so,
which are then compared word by word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from litspark.llm.words import ALPHANUMERIC, Words, mixed, word_chunks

#: Bytes of test-item text searched for in one pass over the documents.
BLOCK_BYTES = 16 << 20

#: Windows that one search position runs over, so that many are advanced together.
STRIDE = 64

FOUND = "struct<n_words: bigint, spans: array<struct<start: bigint, end: bigint>>, items: array<string>>"
_ARROW_FOUND = pa.struct(
    [
        ("n_words", pa.int64()),
        ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
        ("items", pa.list_(pa.string())),
    ]
)


@dataclass
class Patterns:
    """All patterns of one length with their shift table and suffix buckets."""

    length: int
    block: int
    shifts: np.ndarray
    suffixes: np.ndarray
    hashes: np.ndarray
    phrases: list[bytes]
    items: np.ndarray


def _block_hashes(hashes: np.ndarray, last: np.ndarray, block: int) -> np.ndarray:
    h = np.zeros(len(last), np.uint64)
    for back in range(block - 1, -1, -1):
        h = mixed(h + hashes[last - back])
    return h


def _phrase(words: Words, first: int, length: int) -> bytes:
    return b" ".join(words.data[words.starts[j] : words.ends[j]].tobytes() for j in range(first, first + length))


def build_patterns(texts: pa.Array, window: int) -> list[Patterns]:
    """The search tables of the test items, one for each pattern length."""
    found: dict[int, dict[tuple[bytes, int], np.ndarray]] = {}
    for rows, words in word_chunks(texts, ALPHANUMERIC):
        for i, (a, b) in enumerate(zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist())):
            length = min(window, b - a)
            for first in range(a, b - length + 1 if length else a):
                key = (_phrase(words, first, length), rows.start + i)
                found.setdefault(length, {})[key] = words.hashes[first : first + length]
    tables = []
    for length, patterns in sorted(found.items()):
        block = min(3, length)
        hashes = np.array(list(patterns.values()))
        shifts = np.full(1 << max(16, int(4 * length * len(hashes)).bit_length()), length - block + 1, np.uint8)
        flat = hashes.reshape(-1)
        for end in range(block - 1, length):
            slots = _block_hashes(flat, np.arange(len(hashes)) * length + end, block) & np.uint64(len(shifts) - 1)
            np.minimum.at(shifts, slots.astype(np.int64), length - 1 - end)
        suffixes = _block_hashes(flat, np.arange(len(hashes)) * length + length - 1, block)
        order = np.argsort(suffixes, kind="stable")
        keys = list(patterns)
        tables.append(
            Patterns(length, block, shifts, suffixes[order], hashes[order], [keys[k][0] for k in order], np.array([keys[k][1] for k in order]))
        )
    return tables


def search(words: Words, patterns: Patterns) -> tuple[np.ndarray, np.ndarray]:
    """First words of the windows that equal a pattern, and the row of the pattern's item."""
    m, block = patterns.length, patterns.block
    per_doc = np.maximum(np.diff(words.bounds) - m + 1, 0)
    runs = -(-per_doc // STRIDE)
    owner = np.repeat(np.arange(len(per_doc)), runs)
    step = np.arange(len(owner)) - np.repeat(np.cumsum(runs) - runs, runs)
    at = words.bounds[owner] + m - 1 + step * STRIDE
    stop = np.minimum(at + STRIDE, words.bounds[owner + 1])
    mask, candidates = np.uint64(len(patterns.shifts) - 1), []
    while len(at):
        h = _block_hashes(words.hashes, at, block)
        shift = patterns.shifts[(h & mask).astype(np.int64)]
        candidates.append((at[shift == 0], h[shift == 0]))
        at = at + np.maximum(shift, 1)
        at, stop = at[at < stop], stop[at < stop]
    if not candidates:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    last, suffix = (np.concatenate(x) for x in zip(*candidates))
    low, high = (np.searchsorted(patterns.suffixes, suffix, side) for side in ("left", "right"))
    last, low, high = last[high > low], low[high > low], high[high > low]
    firsts, items = [], []
    while len(last):  # one pattern of each position's bucket at a time
        first = last - m + 1
        same = np.ones(len(last), bool)
        for k in range(m):
            same &= words.hashes[first + k] == patterns.hashes[low, k]
        for f, p in zip(first[same].tolist(), low[same].tolist()):
            if _phrase(words, f, m) == patterns.phrases[p]:
                firsts.append(f)
                items.append(patterns.items[p])
        low = low + 1
        last, low, high = last[low < high], low[low < high], high[low < high]
    return np.array(firsts, np.int64), np.array(items, np.int64)


def _joined(spans: list[tuple[int, int]]) -> list[dict[str, int]]:
    """Overlapping or touching spans as one."""
    out: list[dict[str, int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1]["end"]:
            out[-1]["end"] = max(b, out[-1]["end"])
        else:
            out.append({"start": a, "end": b})
    return out


def _searcher(tables: list[Patterns], names: list[str | None]) -> Callable[[pa.Array, pa.Array], pa.Array]:
    def found_in(texts: pa.Array, before: pa.Array) -> pa.Array:
        earlier, out = before.to_pylist(), []
        for rows, words in word_chunks(texts, ALPHANUMERIC):
            spans: dict[int, list[tuple[int, int]]] = {}
            items: dict[int, set[str]] = {}
            for patterns in tables:
                firsts, which = search(words, patterns)
                docs = np.searchsorted(words.bounds, firsts, "right") - 1
                for d, f, w in zip(docs.tolist(), firsts.tolist(), which.tolist()):
                    start = f - int(words.bounds[d])
                    spans.setdefault(d, []).append((start, start + patterns.length))
                    if names[w] is not None:
                        items.setdefault(d, set()).add(names[w])
            for d, n in enumerate(np.diff(words.bounds).tolist()):
                old = earlier[rows.start + d] or {"spans": [], "items": []}
                out.append(
                    {
                        "n_words": n,
                        "spans": _joined(spans.get(d, []) + [(x["start"], x["end"]) for x in old["spans"]]),
                        "items": sorted(items.get(d, set()).union(old["items"])),
                    }
                )
        return pa.array(out, _ARROW_FOUND)

    return found_in


def _blocks(benchmark: DataFrame, item: str, text: str) -> Iterator[pa.Table]:
    """The test items in parts of at most about BLOCK_BYTES of text."""
    rows = benchmark.select(F.col(item).cast("string").alias("item"), F.col(text).alias("text")).where("text is not null")
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = -(-size // BLOCK_BYTES)
    for k in range(n):
        yield rows.where(F.pmod(F.xxhash64("item", "text"), F.lit(n)) == k).toArrow()


def passages(benchmark: DataFrame, item: str = "item_id", text: str = "text", window: int = 10) -> Callable[[Column], Column]:
    """A function from a text column to the test-set passages in each text.

    Words are runs of ASCII letters, digits and non-ASCII characters, without regard to
    ASCII case.  An item of fewer than ``window`` words is searched for as a whole; one
    without words, or null, is found nowhere.  The result is a struct: ``n_words`` of the
    text, ``spans`` of its words that lie in an occurrence (start, exclusive end; joined
    where they touch) and ``items``, the sorted identifiers that occur.  Items without an
    identifier give spans only.  A null or empty text has no words.  Test items are
    searched for in blocks of bounded size, one after the other.
    """
    empty = F.lit(None).cast(FOUND)
    searchers = []
    for part in _blocks(benchmark, item, text):
        tables = build_patterns(part["text"].combine_chunks(), window)
        searchers.append(F.arrow_udf(_searcher(tables, part["item"].to_pylist()), FOUND).asNondeterministic())
    searchers = searchers or [F.arrow_udf(_searcher([], []), FOUND).asNondeterministic()]

    def found(column: Column) -> Column:
        out = empty
        for one in searchers:
            out = one(column, out)
        return out

    return found

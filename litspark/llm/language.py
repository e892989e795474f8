"""Language of whole texts by segmentation-marginalised unigrams.

Every language has a probability for each piece of one fixed public vocabulary.  A word's
probability is the sum over all ways to cut it into pieces, found by a forward pass; a
text's is the product over its words.  The piece probabilities are fitted by
expectation-maximisation on labelled texts.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from litspark.llm.words import LETTERS, SliceHashes, Words, gathered, word_chunks

#: Bytes of a word scored as one; longer runs of letters are scored in parts of this size.
LONGEST = 24

#: Word scores kept by each Python worker.
KEPT_WORDS = 1 << 20

#: Words scored at once.
SCORED = 1 << 15

UNDETERMINED = "und"
LANGUAGE = "struct<lang: string, score: double>"


def vocabulary(tokenizer_json: str) -> tuple[list[bytes], np.ndarray]:
    """The byte pieces of a byte-level BPE vocabulary with word ends, and which of them end a word."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    pieces, final = [], []
    with open(tokenizer_json, encoding="utf-8") as f:
        for piece in json.load(f)["model"]["vocab"]:
            body = piece.removesuffix("</w>")
            if body and len(body) <= LONGEST and all(c in byte_of for c in body):
                pieces.append(bytes(byte_of[c] for c in body))
                final.append(body != piece)
    return pieces, np.array(final)


@dataclass
class Pieces:
    """Piece hashes in order, for pieces inside a word and for those at its end."""

    hashes: list[np.ndarray]
    rows: list[np.ndarray]
    seen: list[np.ndarray]
    size: int
    longest: int

    @classmethod
    def of(cls, pieces: list[bytes], final: np.ndarray) -> Pieces:
        ends = np.cumsum([len(p) for p in pieces])
        h = SliceHashes(np.frombuffer(b"".join(pieces), np.uint8)).of(np.r_[0, ends[:-1]], ends)
        hashes, rows, seen = [], [], []
        for end in (False, True):
            own = np.flatnonzero(final == end)
            own = own[np.argsort(h[own])]
            bits = np.zeros(1 << 22, bool)
            bits[(h[own] & np.uint64(len(bits) - 1)).astype(np.int64)] = True
            hashes.append(h[own])
            rows.append(own)
            seen.append(bits)
        return cls(hashes, rows, seen, len(pieces), max(map(len, pieces)))

    def find(self, h: np.ndarray, end: bool) -> tuple[np.ndarray, np.ndarray]:
        """Which of the hashes are pieces, and which pieces they are."""
        maybe = np.flatnonzero(self.seen[end][(h & np.uint64(len(self.seen[end]) - 1)).astype(np.int64)])
        at = np.minimum(np.searchsorted(self.hashes[end], h[maybe]), len(self.hashes[end]) - 1)
        same = self.hashes[end][at] == h[maybe]
        return maybe[same], self.rows[end][at[same]]

    def cuts(self, slices: SliceHashes, starts: np.ndarray, length: int) -> list[tuple[int, int, np.ndarray, np.ndarray]]:
        """(i, j, words, pieces): the words of one length whose bytes i to j are a piece."""
        out = []
        for j in range(1, length + 1):
            for i in range(max(0, j - self.longest), j):
                words, pieces = self.find(slices.of(starts + i, starts + j), j == length)
                if len(words):
                    out.append((i, j, words, pieces))
        return out


def _forward(cuts: list, probabilities: np.ndarray, n: int, length: int) -> np.ndarray:
    """alpha[j]: the probability of the first j bytes of each word, by language."""
    alpha = np.zeros((length + 1, n, probabilities.shape[1]))
    alpha[0] = 1
    for i, j, words, pieces in cuts:
        alpha[j, words] += alpha[i, words] * probabilities[pieces]
    return alpha


def _parts(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words cut into parts of at most LONGEST bytes, and the word of each part."""
    n = -(-(ends - starts) // LONGEST)
    word = np.repeat(np.arange(len(starts)), n)
    start = starts[word] + (np.arange(len(word)) - np.repeat(np.cumsum(n) - n, n)) * LONGEST
    return start, np.minimum(start + LONGEST, ends[word]), word


def word_scores(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, pieces: Pieces, probabilities: np.ndarray) -> np.ndarray:
    """Log-probability of each word by language, summed over all segmentations."""
    out, slices = np.zeros((len(starts), probabilities.shape[1])), SliceHashes(data)
    start, end, word = _parts(starts, ends)
    sizes = end - start
    for length in np.unique(sizes).tolist():
        own = np.flatnonzero(sizes == length)
        for k in range(0, len(own), SCORED):
            some = own[k : k + SCORED]
            alpha = _forward(pieces.cuts(slices, start[some], length), probabilities, len(some), length)
            np.add.at(out, word[some], np.log(np.maximum(alpha[length], 1e-300)))
    return out


def fit_pieces(words: list[bytes], counts: np.ndarray, pieces: Pieces, rounds: int = 3, smoothing: float = 0.05) -> np.ndarray:
    """Piece probabilities that make the counted words likely, by expectation-maximisation."""
    ends = np.cumsum([len(w) for w in words])
    slices = SliceHashes(np.frombuffer(b"".join(words), np.uint8))
    start, end, word = _parts(np.r_[0, ends[:-1]], ends)
    weights, sizes, found = counts[word].astype(float), end - start, []
    for length in np.unique(sizes).tolist():
        own = np.flatnonzero(sizes == length)
        for k in range(0, len(own), SCORED):
            found.append((own[k : k + SCORED], length, pieces.cuts(slices, start[own[k : k + SCORED]], length)))
    p = np.full((pieces.size, 1), 1 / pieces.size)
    for _ in range(rounds):
        expected = np.full(pieces.size, smoothing)
        for own, length, cuts in found:
            alpha = _forward(cuts, p, len(own), length)[:, :, 0]
            beta = np.zeros((length + 1, len(own)))
            beta[length] = weights[own] / np.maximum(alpha[length], 1e-300)
            for i, j, w, x in reversed(cuts):
                beta[i, w] += beta[j, w] * p[x, 0]
            for i, j, w, x in cuts:
                expected += np.bincount(x, alpha[i, w] * p[x, 0] * beta[j, w], pieces.size)
        p = (expected / expected.sum())[:, None]
    return p[:, 0]


def _count_words(batches):
    for table in batches:
        found: dict[tuple[str, bytes], int] = {}
        langs = table.column(0).to_pylist()
        for rows, words in word_chunks(table.column(1), LETTERS):
            for i, (a, b) in enumerate(zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()), rows.start):
                for s, e in zip(words.starts[a:b].tolist(), words.ends[a:b].tolist()):
                    key = (langs[i], words.data[s:e].tobytes())
                    found[key] = found.get(key, 0) + 1
        columns = [[k[0] for k in found], [k[1] for k in found], list(found.values())]
        yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.string()), pa.array(columns[1], pa.binary()), pa.array(columns[2], pa.int64())], ["lang", "word", "n"])


@dataclass
class LanguageModel:
    """Languages and their piece probabilities (a column for each)."""

    languages: list[str]
    pieces: list[bytes]
    final: np.ndarray
    probabilities: np.ndarray

    def predict(self) -> Callable[[Column], Column]:
        """A function from a text column to (lang, score): the likeliest language and its probability.

        Null, empty and letterless texts give ``und`` with score 0.
        """
        return F.arrow_udf(_predictor(self), LANGUAGE).asNondeterministic()


def fit(labelled: DataFrame, tokenizer_json: str, key: str = "doc_id", text: str = "text", lang: str = "lang", sample: int = 1000) -> LanguageModel:
    """Learn the languages of ``labelled``; rows without a text or language are left out.

    About ``sample`` texts of each language are used (all, where there are fewer), chosen
    by a hash of their key.  Without labelled rows the model knows no language.
    """
    rows = labelled.select(F.col(key).alias("key"), F.col(lang).alias("lang"), F.col(text).alias("text")).where("lang is not null and text is not null")
    counts = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    names, (pieces, final) = sorted(counts), vocabulary(tokenizer_json)
    if not names:
        return LanguageModel([], pieces, final, np.zeros((len(pieces), 0)))
    share = F.create_map(*(F.lit(x) for k in names for x in (k, min(1.0, sample / counts[k]))))
    chosen = rows.where(F.pmod(F.xxhash64("key"), F.lit(1_000_003)) < F.element_at(share, F.col("lang")) * 1_000_003)
    words = chosen.select("lang", "text").mapInArrow(_count_words, "lang string, word binary, n bigint")

    def fitted(group: pd.DataFrame) -> pd.DataFrame:
        p = fit_pieces(group["word"].tolist(), group["n"].to_numpy(), Pieces.of(pieces, final))
        return pd.DataFrame({"lang": [group["lang"].iloc[0]], "p": [p]})

    found = words.groupBy("lang", "word").agg(F.sum("n").alias("n")).groupBy("lang").applyInPandas(fitted, "lang string, p array<double>").collect()
    found = sorted((r["lang"], r["p"]) for r in found)
    return LanguageModel([k for k, _ in found], pieces, final, np.array([p for _, p in found]).reshape(len(found), len(pieces)).T.copy())


def _predictor(model: LanguageModel) -> Callable[[pa.Array], pa.Array]:
    state: dict[str, object] = {}

    def scores(words: Words) -> np.ndarray:
        """Log-probability of each word of one chunk, by language; only words not met before are scored."""
        if not state:
            state["pieces"] = Pieces.of(model.pieces, model.final)
            state["keys"] = np.zeros(KEPT_WORDS, np.uint64)
            state["values"] = np.zeros((KEPT_WORDS, len(model.languages)), np.float32)
        keys, values = state["keys"], state["values"]
        hashes, first, at = np.unique(words.hashes, return_index=True, return_inverse=True)
        slots = (hashes & np.uint64(KEPT_WORDS - 1)).astype(np.int64)
        known = values[slots]
        new = np.flatnonzero(keys[slots] != hashes)
        if len(new):
            data, bounds = gathered(words.data, words.starts[first[new]], words.ends[first[new]])
            known[new] = word_scores(data, bounds[:-1], bounds[1:], state["pieces"], model.probabilities)
            keys[slots[new]], values[slots[new]] = hashes[new], known[new]
            # Of new words in one slot, the last one stays; its score is written again to match.
            stayed = new[keys[slots[new]] == hashes[new]]
            values[slots[stayed]] = known[stayed]
        return known[at]

    def predict(texts: pa.Array) -> pa.Array:
        n = len(texts)
        if not n or not model.languages:
            return pa.array([{"lang": UNDETERMINED, "score": 0.0}] * n, pa.struct([("lang", pa.string()), ("score", pa.float64())]))
        total, lettered = np.zeros((n, len(model.languages))), np.zeros(n, bool)
        for rows, words in word_chunks(texts, LETTERS):
            found, owners, size = scores(words), words.owners, rows.stop - rows.start
            total[rows] = np.stack([np.bincount(owners, found[:, k], size) for k in range(found.shape[1])], 1)
            lettered[owners[words.data[words.starts] < 128] + rows.start] = True
        for i in np.flatnonzero(~lettered).tolist():
            lettered[i] = any(c.isalpha() for c in texts[i].as_py() or "")
        best = total.argmax(1)
        score = 1 / np.exp(total - total.max(1, keepdims=True)).sum(1)
        langs = np.where(lettered, np.array(model.languages, object)[best], UNDETERMINED)
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(np.where(lettered, score, 0.0))], ["lang", "score"])

    return predict

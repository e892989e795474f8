"""Quality of whole texts by random-indexing word vectors and a small neural network.

Every token has a sparse random index vector.  A word's vector is the sum of the index
vectors of its neighbours over all documents, so words of like surroundings are alike.  A
document is the weighted mean of its word vectors; a network of two layers turns it into a
probability, which a temperature calibrates on labelled rows kept apart.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from litspark.llm.words import CHUNK_BYTES, SliceHashes, text_bytes

#: Tokens share this many word vectors by a hash, so the table has one size for every corpus.
BUCKETS = 1 << 12

#: Length of the vectors, and entries of an index vector that are not zero.
SIZE, ENTRIES = 64, 4

#: Neighbours on each side that count as surroundings.
WINDOW = 2

#: Tokens that are a larger share of all tokens count less in a document.
COMMON = 1e-3

#: Labelled documents that the network learns from, at most about.
SAMPLE = 20_000

HIDDEN = 32

#: Kinds of bytes: white space, letters and all of a non-ASCII character, digits, other signs.
KINDS = np.full(256, 3, np.uint8)
KINDS[[32, *range(9, 14)]] = 0
KINDS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = 1
KINDS[48:58] = 2

_draw = np.random.default_rng(97)
PLACES = np.argsort(_draw.random((BUCKETS, SIZE)), 1)[:, :ENTRIES]
SIGNS = _draw.choice(np.array([-1, 1]), (BUCKETS, ENTRIES))


def tokens(texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """By runs of rows of about CHUNK_BYTES: the bucket and the document of each token.

    Tokens are runs of bytes of one kind; a document that is null or blank has none.
    """
    data, offsets = text_bytes(texts)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, "right")) - 1)
        part, bounds = data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row]
        kinds = KINDS[part]
        first = np.ones(len(part) + 1, bool)
        first[1:-1] = kinds[1:] != kinds[:-1]
        first[bounds] = True
        starts = np.flatnonzero(first)
        starts, ends = starts[:-1], starts[1:]
        filled = kinds[starts] > 0
        starts, ends = starts[filled], ends[filled]
        buckets = (SliceHashes(part).of(starts, ends) % np.uint64(BUCKETS)).astype(np.int64)
        yield slice(row, stop), buckets, np.searchsorted(bounds, starts, "right") - 1
        row = stop


def surroundings(buckets: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """The sum of the index vectors around each bucket's tokens."""
    total = np.zeros(BUCKETS * SIZE)
    for distance in range(1, WINDOW + 1):
        same = owners[distance:] == owners[:-distance]
        left, right = buckets[:-distance][same], buckets[distance:][same]
        for word, other in ((left, right), (right, left)):
            at = word[:, None] * SIZE + PLACES[other]
            total += np.bincount(at.ravel(), SIGNS[other].ravel(), BUCKETS * SIZE)
    return total.reshape(BUCKETS, SIZE)


def _surroundings_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each bucket of a task: its tokens and the sum of their surroundings."""
    total, n = np.zeros((BUCKETS, SIZE)), np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for _, buckets, owners in tokens(batch.column(0)):
            total += surroundings(buckets, owners)
            n += np.bincount(buckets, minlength=BUCKETS)
    used = np.flatnonzero(n)
    vectors = pa.ListArray.from_arrays(np.arange(len(used) + 1, dtype=np.int32) * SIZE, total[used].astype(np.int64).ravel())
    yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(n[used]), vectors], ["bucket", "n", "vector"])


@dataclass
class WordVectors:
    """A vector for each bucket of tokens, and what one of its tokens weighs in a document."""

    vectors: np.ndarray
    weights: np.ndarray

    def pooled(self, texts: pa.Array) -> np.ndarray:
        """The weighted mean of each text's word vectors; zeros for a text without tokens."""
        out = np.zeros((len(texts), SIZE))
        for rows, buckets, owners in tokens(texts):
            n = rows.stop - rows.start
            total = np.bincount(owners, self.weights[buckets], n)
            for first in range(0, n, 256):  # keeps the table of counts small
                last = min(first + 256, n)
                own = slice(*np.searchsorted(owners, (first, last)))
                counts = np.bincount((owners[own] - first) * BUCKETS + buckets[own], minlength=(last - first) * BUCKETS)
                weighted = counts.reshape(-1, BUCKETS) * self.weights
                out[rows.start + first : rows.start + last] = weighted @ self.vectors / np.maximum(total[first:last, None], 1e-12)
        return out


def word_vectors(documents: DataFrame, text: str = "text") -> WordVectors:
    """Learn word vectors from every text of ``documents``; nulls count as empty."""
    found = documents.select(F.col(text).alias("text")).mapInArrow(_surroundings_of, "bucket int, n bigint, vector array<bigint>")
    sums = found.groupBy("bucket").agg(F.sum("n").alias("n"), F.array(*(F.sum(F.col("vector")[i]) for i in range(SIZE))).alias("vector"))
    vectors, n = np.zeros((BUCKETS, SIZE)), np.zeros(BUCKETS)
    for row in sums.collect():  # at most BUCKETS rows
        vectors[row["bucket"]], n[row["bucket"]] = row["vector"], row["n"]
    share = n / max(n.sum(), 1)
    vectors /= np.maximum(n, 1)[:, None]
    return WordVectors(vectors - share @ vectors, COMMON / (COMMON + share))


@dataclass
class Network:
    """Two layers over standardised inputs; ``temperature`` divides the output before the logistic function."""

    mean: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        w, b, v, c = self.layers
        return np.maximum((x - self.mean) / self.scale @ w + b, 0) @ v + c

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -500, 500)))


def train(x: np.ndarray, y: np.ndarray, epochs: int = 60, rate: float = 0.01, decay: float = 1e-3) -> Network:
    """A network fitted to labels of 0 and 1 by Adam; without rows it gives 0.5 for everything."""
    draw = np.random.default_rng(11)
    layers = [draw.normal(0, (2 / SIZE) ** 0.5, (SIZE, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), np.zeros(1)]
    if not len(x):
        return Network(np.zeros(SIZE), np.ones(SIZE), layers)
    layers[2] = draw.normal(0, (1 / HIDDEN) ** 0.5, HIDDEN)
    net = Network(x.mean(0), x.std(0) + 1e-6, layers)
    x = (x - net.mean) / net.scale
    first, second, step = [np.zeros_like(p) for p in layers], [np.zeros_like(p) for p in layers], 0
    for _ in range(epochs):
        for rows in np.array_split(draw.permutation(len(x)), max(1, len(x) // 256)):
            hidden = np.maximum(x[rows] @ layers[0] + layers[1], 0)
            error = (1 / (1 + np.exp(-(hidden @ layers[2] + layers[3]))) - y[rows]) / len(rows)
            back = np.outer(error, layers[2]) * (hidden > 0)
            slopes = [x[rows].T @ back + decay * layers[0], back.sum(0), hidden.T @ error + decay * layers[2], error.sum(keepdims=True)]
            step += 1
            for p, g, m, v in zip(layers, slopes, first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return net


def calibrated(net: Network, x: np.ndarray, y: np.ndarray) -> Network:
    """The network with the temperature that makes the labels of other rows likeliest."""
    if len(x):
        z, signs = net.logits(x), np.where(y == 1, -1, 1)
        choices = np.geomspace(0.2, 20, 200)
        net.temperature = float(choices[np.argmin([np.logaddexp(0, signs * z / t).mean() for t in choices])])
    return net


def fit(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality") -> Callable[[Column], Column]:
    """A function from a text column to the probability of label 1.

    Word vectors are learned from all ``documents``, the network from at most SAMPLE rows
    of ``labels`` (key, label), chosen by a hash of the key; every fifth of them sets the
    temperature only.  Rows with a null label teach nothing.  Null and blank texts are scored
    like any other, from a vector of zeros.
    """
    vectors = word_vectors(documents, text)
    rows = labels.select(F.col(key).alias("key"), F.col(label).cast("double").alias("label")).where("label is not null")
    chosen = rows.orderBy(F.xxhash64("key"), "key").limit(SAMPLE)
    pooled = F.arrow_udf(lambda texts: pa.array(list(vectors.pooled(texts)), pa.list_(pa.float64())), "array<double>")
    texts = documents.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(chosen), "key")
    found = sorted((r["key"], r["label"], r["vector"]) for r in texts.select("key", "label", pooled("text").alias("vector")).collect())
    x, y = np.array([f[2] for f in found]).reshape(-1, SIZE), np.array([f[1] for f in found])
    aside = np.arange(len(x)) % 5 == 4
    net = calibrated(train(x[~aside], y[~aside]), x[aside], y[aside])
    return F.arrow_udf(lambda texts: pa.array(net.probabilities(vectors.pooled(texts))), "double")

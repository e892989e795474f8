"""Near-duplicate vectors by NN-descent.

Exact copies are searched for once.  Every vector keeps a list of its nearest neighbours
so far.  Lists start from random cells of space and improve by joining each vector's
neighbours with one another.  A list whose every neighbour is a near duplicate is
saturated: it can't show which more there are.  So each comparison that finds more than a
list holds also tells which vectors it connects, and links are counted against the whole
group, in blocks.  At the end some vectors are compared with all others; as long as too
many of them miss a link, the search goes on in further partitions of space.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litspark.llm.components import connected_components
from litspark.llm.storage import stored

#: Neighbours in a list, and vectors compared in one block.
NEIGHBOURS, BLOCK = 12, 1024

#: Neighbour lists joined in one call, about.
LISTS = 500

#: Vectors in a cell, about, and rounds of descent.
CELL, ROUNDS = 256, 2

#: Share of the vectors with links that must be connected with all they are linked to, and vectors that are looked at for it.
RECALL, AUDITED = 0.999, 1000

#: Vectors with so many copies are few enough to be known to every executor.
COMMON = 1000


def _unit_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors of length 1 as packed doubles, with a digest; those that are null, zero or not finite are left out."""
    for batch in batches:
        ids, out = [], []
        for i, v in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if i is None or not v or None in v:
                continue
            v = np.array(v, np.float64)
            scale = np.abs(v).max()
            if np.isfinite(scale) and scale > 0:
                v = v / scale
                ids.append(i)
                out.append((v / np.sqrt(v @ v) + 0.0).tobytes())
        digests = [hashlib.blake2b(x, digest_size=16).digest() for x in out]
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(out, pa.binary()), pa.array(digests, pa.binary())], ["vec", "unit", "digest"])


def _matrix(column: pa.ChunkedArray, size: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(-1, size // 8)


def _cells(bits: int, trees: range, centres: dict[int, np.ndarray]):
    """The cell of each vector in each partition of space: on which side of random planes through the centre it lies."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vecs, units, size = batch.column(0), batch.column(1), batch.column(2).to_numpy()
            for n in np.unique(size).tolist():
                own = np.flatnonzero(size == n)
                m = _matrix(units.take(pa.array(own)), n) - centres.get(n, 0.0)
                for tree in trees:
                    planes = np.random.default_rng((n, tree)).standard_normal((m.shape[1], bits))
                    cells = (m @ planes > 0) @ (1 << np.arange(bits, dtype=np.int64))
                    yield pa.RecordBatch.from_arrays(
                        [vecs.take(pa.array(own)), pa.array(np.full(len(own), n, np.int32)), pa.array(np.full(len(own), tree, np.int32)), pa.array(cells.astype(np.int64))],
                        ["vec", "size", "tree", "cell"],
                    )

    return run


def _connected(linked: np.ndarray) -> np.ndarray:
    """The first row that each row of a symmetric matrix is connected with."""
    first = np.arange(len(linked))
    while True:
        now = np.minimum(first, np.where(linked, first, len(first)).min(1))
        now = now[now]
        if (now == first).all():
            return first
        first = now


def _top(vecs: np.ndarray, m: np.ndarray, least: float, threshold: float) -> list[tuple[np.ndarray, ...]]:
    """(a, b, cosine): the nearest neighbours of each vector among all of them, if their cosine is ``least`` or more.

    If a vector has more links than a list holds, pairs without a cosine connect all that are linked.
    """
    vecs, first = np.unique(vecs, return_index=True)
    m, k, out = m[first], min(NEIGHBOURS, len(vecs) - 1), []
    linked = []
    for a in range(0, len(vecs) if k > 0 else 0, BLOCK):
        cosine = m[a : a + BLOCK] @ m.T
        cosine[np.arange(len(cosine)), np.arange(a, a + len(cosine))] = -2
        near = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
        value = np.take_along_axis(cosine, near, 1)
        i, j = np.nonzero(value >= least)
        out.append((vecs[a + i], vecs[near[i, j]], value[i, j]))
        linked.append(cosine >= threshold)
    if len(vecs) > NEIGHBOURS + 1 and any((x.sum(1) > k).any() for x in linked):
        linked = np.concatenate(linked)
        root = _connected(linked | linked.T)
        i = np.flatnonzero(root != np.arange(len(root)))
        out.append((vecs[i], vecs[root[i]], np.full(len(i), np.nan)))
    return out


def _nearest(least: float, threshold: float):
    """Nearest neighbours inside each run of rows with equal ``list`` and ``part``; many short lists come in one table."""

    def run(table: pa.Table) -> pa.Table:
        vecs, lists, parts = (table[c].to_numpy() for c in ("vec", "list", "part"))
        m, order = _matrix(table["unit"], len(table["unit"][0].as_py())), np.lexsort((parts, lists))
        new = (np.diff(lists[order]) != 0) | (np.diff(parts[order]) != 0)
        found = [x for own in np.split(order, np.flatnonzero(new) + 1) for x in _top(vecs[own], m[own], least, threshold)]
        a, b, c = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        return pa.table({"a": a, "b": b, "cosine": c})

    return run


_PAIRS = "a bigint, b bigint, cosine double"


def _best(pairs: DataFrame) -> DataFrame:
    """Each vector's nearest neighbours of all that were found."""
    lists = pairs.where(~F.isnan("cosine")).distinct().groupBy("a").agg(F.slice(F.sort_array(F.collect_list(F.struct("cosine", "b")), asc=False), 1, NEIGHBOURS).alias("near"))
    return lists.select("a", F.explode("near").alias("x")).select("a", F.col("x.b").alias("b"), F.col("x.cosine").alias("cosine"))


def _links(vectors: DataFrame, count: int, threshold: float, bits: int, trees: range, centres: dict[int, np.ndarray]) -> DataFrame:
    """Pairs (a, b) that connect the near duplicates found from some partitions of space and the descent after them.

    Two near duplicates of one vector are at most twice the limiting angle apart, so
    farther neighbours lead to no more of them and are not followed.
    """
    cells = vectors.select("vec", "unit", F.octet_length("unit").alias("size")).mapInArrow(_cells(bits, trees, centres), "vec bigint, size int, tree int, cell bigint")
    cells = stored(cells, "neighbour-cells")
    # Cells of too many vectors are compared whole, every two blocks of them in one call.
    full = stored(cells.groupBy("size", "tree", "cell").agg(F.ceil(F.count("*") / BLOCK).alias("parts")), "neighbour-cell-sizes")
    own, other = F.pmod(F.xxhash64("vec"), "parts"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    dealt = cells.join(full, ["size", "tree", "cell"]).withColumn("own", own).withColumn("other", other).where("parts = 1 or own <> other")
    dealt = dealt.select("vec", "size", "tree", F.col("cell").alias("list"), (F.least("own", "other") * F.col("parts") + F.greatest("own", "other")).alias("part"))
    least = 2 * threshold**2 - 1
    nearest = _nearest(least, threshold)
    found = stored(dealt.join(vectors, "vec").groupBy("size", "tree", "list", "part").applyInArrow(nearest, _PAIRS), "neighbour-pairs")
    near = F.isnan("cosine") | (F.col("cosine") >= threshold)
    links, lists = found.where(near), stored(_best(found), "neighbour-lists")
    for _ in range(ROUNDS):
        both = lists.select("a", "b").union(lists.select(F.col("b").alias("a"), F.col("a").alias("b")))
        # The neighbours of a are joined with one another, and with a itself.
        members = both.union(lists.select("a", F.col("a").alias("b"))).distinct()
        many = stored(members.groupBy("a").agg(F.ceil(F.count("*") / (2 * CELL)).alias("parts")), "neighbour-degrees")
        members = members.join(many, "a").select(F.col("a").alias("list"), F.col("b").alias("vec"), F.pmod(F.xxhash64("b"), "parts").alias("part"))
        bucket = F.pmod(F.xxhash64("list", "part"), F.lit(count // LISTS + 1))
        found = stored(members.join(vectors, "vec").groupBy(F.octet_length("unit"), bucket).applyInArrow(nearest, _PAIRS), "neighbour-pairs")
        links, lists = links.union(found.where(near)), stored(_best(found.union(lists)), "neighbour-lists")
    return links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _missed(queries: list[tuple[int, int, bytes]], threshold: float):
    """Of some vectors (vec, root, unit): those with a link, and one link to each group that they should be in but are not."""
    by_size: dict[int, list[tuple[int, int, bytes]]] = {}
    for q in queries:
        by_size.setdefault(len(q[2]), []).append(q)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = pa.compute.binary_length(batch["unit"]).to_numpy()
            for n in set(np.unique(size).tolist()) & set(by_size):
                part = batch.take(pa.array(np.flatnonzero(size == n)))
                vecs, roots = part["vec"].to_numpy(), part["root"].to_numpy()
                asked, groups = (np.array([q[k] for q in by_size[n]], np.int64) for k in (0, 1))
                m = np.frombuffer(b"".join(q[2] for q in by_size[n]), np.float64).reshape(len(asked), -1)
                i, j = np.nonzero((m @ _matrix(part["unit"], n).T >= threshold) & (asked[:, None] != vecs))
                apart = groups[i] != roots[j]
                _, one = np.unique(np.stack([i[apart], roots[j[apart]]]), axis=1, return_index=True)
                a = np.concatenate([asked[np.unique(i)], asked[i[apart][one]]])
                b = np.concatenate([asked[np.unique(i)], vecs[j[apart][one]]])
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return run


def _groups(vectors: DataFrame, threshold: float) -> DataFrame:
    """The smallest vector that each vector with links is connected with, as (node, root)."""
    count = vectors.count()
    bits = max(0, int(np.log2(max(1, count / CELL))))
    # How likely a pair at the limit shares a cell tells how many partitions find nearly all such pairs.
    together = (1 - np.arccos(min(1.0, threshold)) / np.pi) ** bits
    step = 1 if together >= RECALL else int(np.ceil(np.log(1 - RECALL) / np.log(1 - together)))
    sample = lambda rows, turn: rows.where(F.pmod(F.xxhash64("vec", F.lit(turn)), F.lit(count // AUDITED + 1)) == 0)
    by_size: dict[int, list[np.ndarray]] = {}
    for r in sample(vectors, -1).select("unit").collect():
        by_size.setdefault(len(r["unit"]), []).append(np.frombuffer(r["unit"], np.float64))
    centres = {n: np.mean(x, axis=0) for n, x in by_size.items()}
    links, turn = None, 0
    while True:
        found = _links(vectors, count, threshold, bits, range(turn * step, (turn + 1) * step), centres)
        links = stored(found if links is None else links.union(found), "neighbour-links")
        groups = connected_components(links, "neighbour-components")
        placed = vectors.join(groups, vectors["vec"] == groups["node"], "left").select("vec", "unit", F.coalesce("root", "vec").alias("root"))
        queries = [(r["vec"], r["root"], bytes(r["unit"])) for r in sample(placed, turn).collect()]
        audit = stored(placed.mapInArrow(_missed(queries, threshold), "a bigint, b bigint"), "neighbour-audit")
        linked, missing = audit.agg(F.count_distinct("a"), F.count_distinct(F.when(F.col("a") != F.col("b"), F.col("a")))).first()
        if not missing:
            return groups
        links = links.union(audit.where("a <> b"))
        if missing <= (1 - RECALL) * linked:
            return connected_components(links, "neighbour-components")
        turn += 1


def _counts(threshold: float):
    """Links of each vector of one block with those of another of the same group, and with their copies."""

    def run(table: pa.Table) -> pa.Table:
        left, right = (table.filter(pa.compute.equal(table["side"], s)) for s in (0, 1))
        if not len(left) or not len(right):
            return pa.table({"vec": pa.array([], pa.int64()), "n": pa.array([], pa.int64())})
        size = len(table["unit"][0].as_py())
        a, b = _matrix(left["unit"], size), _matrix(right["unit"], size)
        n = (a @ b.T >= threshold) @ right["copies"].to_numpy() - np.isin(left["vec"].to_numpy(), right["vec"].to_numpy())
        return pa.table({"vec": left["vec"].combine_chunks(), "n": n.astype(np.int64)})

    return run


def near_duplicates(embeddings: DataFrame, key: str = "vec_id", vector: str = "embedding", threshold: float = 0.95) -> DataFrame:
    """Per row: key, n_links, component_id and kept.

    Two vectors are linked when their cosine is ``threshold`` or more.  ``n_links`` counts a
    vector's links, ``component_id`` is the smallest key it is connected with, and ``kept``
    marks that one.  Vectors that are null, empty, zero, or hold a null or a value that is
    not finite have no links; so have those of different lengths with one another.  Keys
    are longs that identify rows.
    """
    rows = embeddings.select(F.col(key).cast("long").alias("vec"), F.col(vector).alias("vector"))
    every = stored(rows.mapInArrow(_unit_vectors, "vec bigint, unit binary, digest binary"), "neighbour-vectors")
    # The smallest key among exact copies stands for all of them.
    copies = stored(every.groupBy("digest").agg(F.min("vec").alias("first"), F.count("*").alias("copies")), "neighbour-copies")
    common = F.broadcast(copies.where(F.col("copies") >= COMMON))
    keys = every.select("vec", "digest")
    named = keys.join(common, "digest").union(keys.join(common, "digest", "left_anti").join(copies, "digest")).select("vec", "first", "copies")
    named = stored(named, "neighbour-names")
    vectors = stored(every.join(named.where("vec = first"), "vec").select("vec", "unit", "copies"), "neighbour-distinct")
    groups = _groups(vectors.select("vec", "unit"), threshold)
    groups = stored(groups.union(groups.select(F.col("root"), F.col("root")).distinct()), "neighbour-groups")
    # Count the links inside each group, block against block.
    sizes = stored(groups.groupBy("root").agg(F.ceil(F.count("*") / BLOCK).alias("blocks")), "neighbour-group-sizes")
    placed = groups.join(sizes, "root").withColumn("own", F.pmod(F.xxhash64("node"), "blocks"))
    others = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    left = placed.select("root", F.col("node").alias("vec"), F.col("own").alias("i"), others.alias("j"), F.lit(0).alias("side"))
    right = placed.select("root", F.col("node").alias("vec"), others.alias("i"), F.col("own").alias("j"), F.lit(1).alias("side"))
    counts = left.union(right).join(vectors, "vec").groupBy("root", "i", "j").applyInArrow(_counts(threshold), "vec bigint, n bigint")
    found = groups.join(counts.groupBy("vec").agg(F.sum("n").alias("n")), groups["node"] == F.col("vec")).select("node", "root", "n")
    # Few groups have many copies, and those are known to every executor.
    often = found.join(F.broadcast(copies.where(F.col("copies") >= COMMON).select(F.col("first").alias("node"))), "node", "left_semi")
    rare = named.where(F.col("copies") < COMMON).join(found, F.col("first") == F.col("node"), "left")
    many = named.where(F.col("copies") >= COMMON).join(F.broadcast(often), F.col("first") == F.col("node"), "left")
    ends = rare.union(many).select(F.col("vec").alias("end"), F.coalesce("n", F.col("copies") - 1).alias("n"), F.coalesce("root", "first").alias("root"))
    component = F.coalesce("root", "vec")
    return rows.select("vec").join(ends, F.col("vec") == F.col("end"), "left").select(
        F.col("vec").alias(key), F.coalesce("n", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (component == F.col("vec")).alias("kept")
    )

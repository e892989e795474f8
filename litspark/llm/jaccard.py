"""Exact groups of near copies: a similarity join in the metric space of Jaccard distance.

The sets are those of each document's word shingles.  The join goes from coarse to fine:

1. Documents with equal sets stand together from the start.
2. A document can only have a near copy if many of its smallest shingle hashes occur in
   other documents; the rest of the collection needs no comparison.
3. Pivot documents divide the shingles into Voronoi regions: a shingle belongs to the
   first pivot, in a fixed order, among the documents that hold it.  A document
   lies in the region of the pivot that owns most of it, and near a boundary also in
   every further region that a document within the distance limit could share with it.
4. Regions of too many documents are divided again, so that every pair still meets.
5. Inside a region, documents serve as pivots in turn; by the triangle inequality only
   those whose distances to earlier pivots are close can be within the limit.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litspark.llm.components import connected_components
from litspark.llm.storage import stored, with_keys
from litspark.llm.words import NOT_SPACE, mixed, shingle_sets, word_chunks
from litspark.session import shuffle_partitions

#: Documents compared in one task at most (twice this for a pair of blocks).
REGION_DOCUMENTS = 1000

#: Part of a document's smallest hashes that the first screening sends, and how much of
#: the set it holds beyond what a near copy may lack.
SCREENED = 0.4

#: Shingle hashes of a run of documents that the first screening holds at once.
HASHES_AT_ONCE = 1 << 20


def _summary(texts: pa.Array) -> pa.Array:
    """Size and digest of each text's shingle set; no digest for an empty set."""
    out = []
    for _, words in word_chunks(texts, NOT_SPACE):
        for s in shingle_sets(words):
            out.append({"n": len(s), "digest": hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None})
    return pa.array(out, pa.struct([("n", pa.int64()), ("digest", pa.binary())]))


_BATCHES = pa.schema([("batch", pa.int64()), ("ids", pa.list_(pa.int64())), ("sets", pa.list_(pa.binary()))])


def _set_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingle sets of a run of documents in one row, which has a name of its own."""
    name = TaskContext.get().partitionId() << 32
    for batch in batches:
        for rows, words in word_chunks(batch.column(1), NOT_SPACE):
            row = {"batch": name, "ids": batch.column(0)[rows].to_pylist(), "sets": [s.tobytes() for s in shingle_sets(words)]}
            yield pa.RecordBatch.from_pylist([row], _BATCHES)
            name += 1


def _needed(n: int, percent: int) -> int:
    """Fewest shingles that a set of n shares with a near copy."""
    return -(-n * percent // 100)


def _messages(buckets: np.ndarray, columns: list[np.ndarray], **same: int) -> Iterator[dict]:
    """Rows of packed values, one for each bucket that occurs."""
    order = np.argsort(buckets, kind="stable")
    cuts = np.flatnonzero(np.diff(buckets[order])) + 1
    for part in np.split(order, cuts) if len(order) else []:
        yield {"bucket": int(buckets[part[0]]), **{f"c{i}": c[part].tobytes() for i, c in enumerate(columns)}, **same}


_SCREEN = pa.schema([("bucket", pa.int32()), ("c0", pa.binary()), ("c1", pa.binary()), ("balance", pa.bool_())])


def _screen_messages(n_buckets: int, percent: int):
    """Each document's smallest hashes by bucket, and how many of them must be shared.

    A hash that several documents of a run hold is sent once, without a document; it is
    counted here for all of them.  So a passage that every document holds stays small.
    """

    def messages(ids: np.ndarray, keys: list[np.ndarray], balance: list[int]) -> pa.RecordBatch:
        key, owner, balance = np.concatenate(keys), np.repeat(np.arange(len(keys)), [len(k) for k in keys]), np.array(balance)
        order = np.argsort(key, kind="stable")
        key, owner = key[order], owner[order]
        first = np.r_[True, key[1:] != key[:-1]] if len(key) else np.zeros(0, bool)
        repeated = ~first | ~np.r_[first[1:], True] if len(key) else first
        balance = balance + np.bincount(owner[repeated], minlength=len(balance))
        docs = np.where(repeated, -1, owner)[first]
        docs = np.where(docs < 0, np.iinfo(np.int64).min, ids[docs])
        key = key[first]
        out = [m | {"balance": False} for m in _messages((key % np.uint64(n_buckets)).astype(np.int32), [docs, (key >> np.uint64(16)).astype(np.uint32)])]
        out += [m | {"balance": True} for m in _messages((ids % n_buckets).astype(np.int32), [ids, balance])]
        return pa.RecordBatch.from_pylist(out, _SCREEN)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys, balance, start, size = batch.column(0).to_numpy(zero_copy_only=False), [], [], 0, 0
            for rows, words in word_chunks(batch.column(1), NOT_SPACE):
                for s in shingle_sets(words):
                    needed = _needed(len(s), percent)
                    more = max(1, int(len(s) * SCREENED) - (len(s) - needed))
                    # A near copy may be smaller by the limit, and its surplus with it, less rounding.
                    balance.append(-max(1, more * percent // 100 - 2))
                    keys.append(s[: len(s) - needed + more])
                    size += len(s)
                if size >= HASHES_AT_ONCE or rows.stop == len(ids):
                    yield messages(ids[start : rows.stop], keys, balance)
                    keys, balance, start, size = [], [], rows.stop, 0

    return run


def _screen(table: pa.Table) -> pa.Table:
    """Per document: shared hashes of this bucket, less what it needs."""
    ids, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    keys, docs = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
    for row in table.to_pylist():
        if row["balance"]:
            ids.append(np.frombuffer(row["c0"], np.int64))
            counts.append(np.frombuffer(row["c1"], np.int64))
        else:
            docs.append(np.frombuffer(row["c0"], np.int64))
            keys.append(np.frombuffer(row["c1"], np.uint32))
    key, doc = np.concatenate(keys), np.concatenate(docs)
    order = np.argsort(key, kind="stable")
    key, doc = key[order], doc[order]
    same = key[1:] == key[:-1]
    shared = np.r_[False, same] | np.r_[same, False] if len(key) else np.zeros(0, bool)
    doc, n = np.unique(doc[shared & (doc != np.iinfo(np.int64).min)], return_counts=True)
    return pa.table({"doc": np.concatenate([*ids, doc]), "n": np.concatenate([*counts, n])})


def _ranks(ids: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The fixed order of pivots: the largest sets first, at random among equals.

    So smaller documents that share passages with a large one don't divide it.
    """
    small = np.uint64(2**24) - np.minimum(sizes, 2**24 - 1).astype(np.uint64)
    return (small << np.uint64(39)) | (mixed(ids.astype(np.uint64) * np.uint64(0x9FB21C651E98DF25)) >> np.uint64(25))


_OWNERS = pa.schema([("bucket", pa.int32()), ("c0", pa.binary()), ("c1", pa.binary()), ("c2", pa.binary()), ("batch", pa.int64())])


def _owner_messages(n_buckets: int):
    """For each batch of sets and bucket: its hashes, the first pivot that holds each, and whether several do."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, ids, sets in zip(*(batch.column(i).to_pylist() for i in range(3))):
                sizes = np.array([len(s) // 8 for s in sets])
                keys = np.frombuffer(b"".join(sets), np.uint64)
                ranks = np.repeat(_ranks(np.array(ids), sizes), sizes)
                order = np.lexsort((ranks, keys))
                keys, ranks = keys[order], ranks[order]
                first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
                many = (np.diff(np.r_[first, len(keys)]) > 1).astype(np.uint8)
                # Hashes of one document stand together, as equal ranks in a row take little room.
                by_rank = np.argsort(ranks[first], kind="stable")
                keys, ranks, many = keys[first][by_rank], ranks[first][by_rank], many[by_rank]
                out = list(_messages((keys % np.uint64(n_buckets)).astype(np.int32), [keys, ranks, many], batch=name))
                yield pa.RecordBatch.from_pylist(out, _OWNERS)

    return run


def _owners(table: pa.Table) -> pa.Table:
    """Answer each batch: which of its hashes several documents hold, and their first pivot."""
    rows = table.to_pylist()
    parts = [[np.frombuffer(r[c], t) for r in rows] for c, t in (("c0", np.uint64), ("c1", np.uint64), ("c2", np.uint8))]
    sizes = [len(p) for p in parts[0]]
    keys, ranks, many = (np.concatenate(p) for p in parts)
    _, at, counts = np.unique(keys, return_inverse=True, return_counts=True)
    best = np.full(len(counts), np.iinfo(np.uint64).max, np.uint64)
    np.minimum.at(best, at, ranks)
    shared = (counts[at] > 1) | (np.bincount(at, weights=many)[at] > 0)
    cuts, owner, out = np.cumsum(sizes)[:-1], best[at], []
    for r, k, o, s in zip(rows, *(np.split(x, cuts) for x in (keys, owner, shared))):
        order = np.argsort(o[s], kind="stable")
        out.append((r["batch"], k[s][order].tobytes(), o[s][order].tobytes()))
    return pa.table({"batch": pa.array([x[0] for x in out], pa.int64()), "c0": pa.array([x[1] for x in out], pa.binary()), "c1": pa.array([x[2] for x in out], pa.binary())})


def _regions_of(percent: int):
    """The regions of each document, without its lightest ones, which hold less than half of a near copy's share.

    Two near copies leave out less than they share, so at least one region has them both.
    ``size`` is the document's size class; sizes of near copies are in the same class or in adjoining ones.
    """

    def run(batch: pa.Table, answers: pa.Table) -> pa.Table:
        docs, regions, sizes = [], [], []
        keys = np.frombuffer(b"".join(answers["c0"].to_pylist()), np.uint64)
        owners = np.frombuffer(b"".join(answers["c1"].to_pylist()), np.uint64)
        order = np.argsort(keys)
        keys, owners = keys[order], owners[order]
        for ids, sets in zip(batch["ids"].to_pylist(), batch["sets"].to_pylist()):
            for i, s in zip(ids, sets):
                s = np.frombuffer(s, np.uint64)
                at = np.searchsorted(keys, s)
                at = at[at < len(keys)] if len(keys) else at[:0]
                at = at[keys[at] == s[: len(at)]]
                region, weight = np.unique(owners[at], return_counts=True)
                if len(at) < _needed(len(s), percent):
                    continue
                lightest = np.argsort(weight, kind="stable")
                region = region[lightest][200 * np.cumsum(weight[lightest]) >= percent * len(s)]
                docs += [i] * len(region)
                regions += region.astype(np.int64).tolist()
                sizes += [math.floor(math.log(len(s)) / math.log(100 / percent) + 1e-9)] * len(region)
        return pa.table({"doc": pa.array(docs, pa.int64()), "region": pa.array(regions, pa.int64()), "size": pa.array(sizes, pa.int32())})

    return run


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """The first of each set's group, where groups are joined by pairs within the distance limit."""
    sizes = np.array([len(s) for s in sets])
    bounds = np.r_[0, np.cumsum(sizes)]
    values, flat = np.unique(np.concatenate(sets), return_inverse=True)
    group = np.arange(len(sets))
    limit = 1 - percent / 100 + 1e-9
    distances: list[np.ndarray] = []
    for pivot in range(len(sets)):
        near = (group != group[pivot]) & (100 * np.minimum(sizes, sizes[pivot]) >= percent * np.maximum(sizes, sizes[pivot]))
        near[:pivot] = False
        for d in distances:
            near &= np.abs(d - d[pivot]) <= limit
        if not near.any():
            continue
        inside = np.zeros(len(values), bool)
        inside[flat[bounds[pivot] : bounds[pivot + 1]]] = True
        sums = np.r_[0, np.cumsum(inside[flat])]
        both = sums[bounds[1:]] - sums[bounds[:-1]]
        either = sizes + sizes[pivot] - both
        same = np.unique(group[near & (100 * both >= percent * either)])
        if len(same):
            group[np.isin(group, same)] = group[pivot]
        distances = [*distances[-7:], 1 - both / either]
    return group


def _region_links(percent: int):
    def run(table: pa.Table) -> pa.Table:
        ids = table["doc"].to_numpy()
        group = linked([np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()], percent)
        apart = group != np.arange(len(group))
        return pa.table({"a": ids[apart], "b": ids[group[apart]]})

    return run


def _candidates(documents: DataFrame, percent: int) -> DataFrame:
    """Documents of which enough of the smallest hashes occur in others."""
    n = 4 * shuffle_partitions(documents.sparkSession)
    messages = documents.mapInArrow(_screen_messages(n, percent), "bucket int, c0 binary, c1 binary, balance boolean")
    counts = messages.groupBy("bucket").applyInArrow(_screen, "doc bigint, n bigint")
    return counts.groupBy("doc").agg(F.sum("n").alias("n")).where("n >= 0").select("doc")


def _regions(batches: DataFrame, percent: int) -> DataFrame:
    """(doc, region, size) for batches of sets."""
    n = 4 * shuffle_partitions(batches.sparkSession)
    messages = batches.mapInArrow(_owner_messages(n), "bucket int, c0 binary, c1 binary, c2 binary, batch bigint")
    answers = messages.groupBy("bucket").applyInArrow(_owners, "batch bigint, c0 binary, c1 binary")
    return batches.groupBy("batch").cogroup(answers.groupBy("batch")).applyInArrow(_regions_of(percent), "doc bigint, region bigint, size int")


def _links(batches: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of documents that hold all groups of near copies together."""
    regions = _regions(batches, percent)
    # A document meets its own size class and, one class up, the larger documents.
    regions = stored(regions.select("doc", "region", "size", F.explode(F.array("size", F.col("size") + 1)).alias("class")), "jaccard-regions")
    parts = regions.groupBy("region", "class").agg(F.count("*").alias("n"), F.max(F.col("size") == F.col("class")).alias("own"))
    parts = stored(parts.where("n > 1 and own").select("region", "class", F.ceil(F.col("n") / REGION_DOCUMENTS).alias("blocks")), "jaccard-parts")
    own = F.pmod(F.xxhash64("doc"), "blocks")
    placed = (
        regions.join(parts, ["region", "class"])
        .select("doc", "region", "class", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other"))
        .select("doc", "region", "class", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    )
    sets = batches.select(F.explode(F.arrays_zip("ids", "sets")).alias("x")).select(F.col("x.ids").alias("doc"), F.col("x.sets").alias("shingles"))
    return placed.join(sets, "doc").groupBy("region", "class", "i", "j").applyInArrow(_region_links(percent), "a bigint, b bigint")


def near_copies(documents: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 75) -> DataFrame:
    """Group texts whose sets of 5-word shingles overlap by ``percent`` of their union or more.

    Returns (key, n_shingles, component_id) for every row: the size of its set and the
    smallest key it is connected with through such pairs.  Words are runs of anything
    but white space, without regard to ASCII case; a text of fewer than five words has
    one shingle, and a null or empty one none, which groups it with nothing.  The key is
    a long that identifies a row; rows without one get no group.
    """
    rows = documents.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"))
    summary = stored(rows.select("doc", F.arrow_udf(_summary, "struct<n: bigint, digest: binary>")("text").alias("s")).select("doc", "s.n", "s.digest"), "jaccard-summary")
    classes = stored(
        summary.where("digest is not null").groupBy("digest").agg(F.min("doc").alias("first")), "jaccard-classes"
    )
    wanted = _candidates(rows.where("doc is not null and text is not null"), percent)
    wanted = stored(wanted.join(classes.select(F.col("first").alias("doc")), "doc", "left_semi"), "jaccard-candidates")
    texts = with_keys(rows, wanted, "doc", "left_semi").select("doc", "text")
    batches = stored(texts.mapInArrow(_set_batches, "batch bigint, ids array<bigint>, sets array<binary>"), "jaccard-sets")
    roots = connected_components(_links(batches, percent), "jaccard-components")
    groups = stored(
        classes.join(roots, classes["first"] == roots["node"], "left").select("digest", F.coalesce("root", "first").alias("component_id")),
        "jaccard-groups",
    )
    return summary.join(groups, "digest", "left").select(
        F.col("doc").alias(key), F.col("n").alias("n_shingles"), F.when(F.col("doc").isNotNull(), F.coalesce("component_id", "doc")).alias("component_id")
    )

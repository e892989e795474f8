"""How far the sources of each language differ in their words, and by which words.

Terms are counted by 64-bit digests, so only rows of fixed width are shuffled.  The least
and greatest text behind each digest tell where two terms share one; those are counted
again by their text.  All other texts are joined to the terms that are put out at the end.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from litspark.llm.storage import stored
from litspark.llm.words import LETTERS, Words, gathered, mixed, word_chunks

#: Bits that tell a task which digests may be kept; others are left out early.
FILTER_BITS = 1 << 25

#: Rows that a task holds before it adds up or passes on its counts.
HELD = 1 << 21

#: Terms and sources that are compared at once.
TERMS, SOURCES = 2048, 256

#: The bits of a digest that count.
DIGEST_MASK = (1 << 64) - 1


def _numbered(*columns: np.ndarray) -> np.ndarray:
    """A number for each row, equal for equal rows."""
    number = np.zeros(len(columns[0]), np.int64)
    for column in columns:
        values, at = np.unique(column, return_inverse=True)
        number = np.unique(number * len(values) + at, return_inverse=True)[1]
    return number


def _summed(parts: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    """Rows (digest, group, n) with the n of equal digests and groups added up."""
    digests, groups, n = (np.concatenate(c) for c in zip(*parts))
    if not len(n):
        return digests, groups, n
    kinds, at = np.unique(digests, return_inverse=True)
    width = groups.max() + 1
    pairs, at = np.unique(at * width + groups, return_inverse=True)
    return kinds[pairs // width], pairs % width, np.bincount(at, n).astype(np.int64)


def _added_up(parts: Iterator[tuple[np.ndarray, ...]]) -> Iterator[tuple[np.ndarray, ...]]:
    """The rows of all parts, added up as far as HELD rows allow."""
    held, size = [], 0
    for part in parts:
        held.append(part)
        size += len(part[0])
        if size > HELD:
            held = [_summed(held)]
            size = len(held[0][0])
            if size > HELD // 2:
                yield held.pop()
                size = 0
    if held:
        yield _summed(held)


class _Groups:
    """Numbers for the groups (tuples of strings) that a task meets."""

    def __init__(self) -> None:
        self.number: dict[tuple, int] = {}

    def of(self, *columns: pa.Array) -> np.ndarray:
        rows = zip(*(c.to_pylist() for c in columns))
        return np.array([self.number.setdefault(r, len(self.number)) for r in rows], np.int64)

    def columns(self, numbers: np.ndarray) -> list[pa.Array]:
        names = pa.array(numbers)
        return [pa.array(c, pa.string()).take(names) for c in zip(*self.number)] if self.number else []


def _digests(words: Words, mask: int) -> np.ndarray:
    return words.hashes & np.uint64(mask)


def _document_counter(mask: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """(lang, digest, n): the documents of each language that hold a digest."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = _Groups()

        def parts() -> Iterator[tuple[np.ndarray, ...]]:
            for batch in batches:
                langs = groups.of(batch.column("lang"))
                for rows, words in word_chunks(batch.column("text"), LETTERS):
                    digests, owners = _digests(words, mask), words.owners
                    # Each digest once for each document.
                    kinds, at = np.unique(digests, return_inverse=True)
                    held_by = np.sort(at * len(langs) + owners)
                    held_by = held_by[np.flatnonzero(np.diff(held_by, prepend=-1))]
                    yield _summed([(kinds[held_by // len(langs)], langs[rows][held_by % len(langs)], np.ones(len(held_by), np.int64))])

        for digests, langs, n in _added_up(parts()):
            if len(n):
                yield pa.RecordBatch.from_arrays([*groups.columns(langs), pa.array(digests.view(np.int64)), pa.array(n)], ["lang", "digest", "n"])

    return count


def _term_counter(mask: int, kept: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """(lang, source, digest, n): the occurrences of each digest that ``kept`` marks."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = _Groups()

        def parts() -> Iterator[tuple[np.ndarray, ...]]:
            for batch in batches:
                sources = groups.of(batch.column("lang"), batch.column("source"))
                for rows, words in word_chunks(batch.column("text"), LETTERS):
                    digests = _digests(words, mask)
                    own = kept[(digests % np.uint64(FILTER_BITS)).astype(np.int64)]
                    yield _summed([(digests[own], sources[rows][words.owners[own]], np.ones(int(own.sum()), np.int64))])

        for digests, sources, n in _added_up(parts()):
            if len(n):
                yield pa.RecordBatch.from_arrays([*groups.columns(sources), pa.array(digests.view(np.int64)), pa.array(n)], ["lang", "source", "digest", "n"])

    return count


class _Told:
    """The texts that a task has passed on, by language and digest."""

    def __init__(self) -> None:
        self.rows = [np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)]
        self.data = np.zeros(0, np.uint8)

    def new(self, langs: np.ndarray, digests: np.ndarray, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Which texts data[bounds[i]:bounds[i + 1]] were not passed on for their language and digest; they count as told."""
        keys = mixed(digests + mixed(langs.astype(np.uint64)))
        known, known_digests, known_langs, starts, ends = self.rows
        at = np.minimum(np.searchsorted(known, keys), max(len(known) - 1, 0))
        same = np.zeros(len(keys), bool)
        if len(known):
            same = (known_digests[at] == digests) & (known_langs[at] == langs)
            found = np.flatnonzero(same)
            same[found[_differ((data, bounds[found], bounds[found + 1]), (self.data, starts[at[found]], ends[at[found]]))]] = False
        new = np.flatnonzero(~same)
        if len(known) + len(new) > HELD:
            self.__init__()
            known, known_digests, known_langs, starts, ends = self.rows
        added, cuts = gathered(data, bounds[new], bounds[new + 1])
        rows = [keys[new], digests[new], langs[new], cuts[:-1] + len(self.data), cuts[1:] + len(self.data)]
        rows = [np.concatenate(c) for c in zip(self.rows, rows)]
        order = np.argsort(rows[0])
        self.rows, self.data = [r[order] for r in rows], np.concatenate([self.data, added])
        return new


def _differ(a: tuple[np.ndarray, ...], b: tuple[np.ndarray, ...]) -> np.ndarray:
    """Where the slices (data, starts, ends) of ``a`` and ``b`` are different."""
    other = a[2] - a[1] != b[2] - b[1]
    like = np.flatnonzero(~other)
    left, bounds = gathered(a[0], a[1][like], a[2][like])
    right, _ = gathered(b[0], b[1][like], b[2][like])
    other[like[np.searchsorted(bounds, np.flatnonzero(left != right), "right") - 1]] = True
    return np.flatnonzero(other)


def _speller(mask: int, kept: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """(lang, digest, term): every text behind each digest that ``kept`` marks, at least once."""

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups, told = _Groups(), _Told()
        for batch in batches:
            langs = groups.of(batch.column("lang"))
            for rows, words in word_chunks(batch.column("text"), LETTERS):
                digests = _digests(words, mask)
                own = np.flatnonzero(kept[(digests % np.uint64(FILTER_BITS)).astype(np.int64)])
                if not len(own):
                    continue
                lang_of = langs[rows][words.owners[own]]
                kinds, at = np.unique(digests[own], return_inverse=True)
                _, first, at = np.unique(at * len(groups.number) + lang_of, return_index=True, return_inverse=True)
                # The first word of each digest and language, and all words that differ from it.
                texts = lambda w: (words.data, words.starts[w], words.ends[w])
                some = np.union1d(first, _differ(texts(own), texts(own[first][at])))
                data, bounds = gathered(*texts(own[some]))
                new = some[told.new(lang_of[some], digests[own[some]], data, bounds)]
                data, bounds = gathered(*texts(own[new]))
                terms = pa.StringArray.from_buffers(len(new), pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data))
                columns = [*groups.columns(lang_of[new]), pa.array(digests[own[new]].view(np.int64)), terms]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "digest", "term"])

    return spell


def _text_counter(mask: int, kept: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """(lang, source, digest, term, n, documents) of each document's terms whose digest ``kept`` marks."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, sources = batch.column("lang").to_pylist(), batch.column("source").to_pylist()
            for rows, words in word_chunks(batch.column("text"), LETTERS):
                digests, found = _digests(words, mask), {}
                own = np.flatnonzero(kept[(digests % np.uint64(FILTER_BITS)).astype(np.int64)])
                for w, d in zip(own.tolist(), (words.owners[own] + rows.start).tolist()):
                    key = (d, int(digests[w : w + 1].view(np.int64)[0]), words.data[words.starts[w] : words.ends[w]].tobytes().decode())
                    found[key] = found.get(key, 0) + 1
                columns = [[langs[d] for d, _, _ in found], [sources[d] for d, _, _ in found], [k[1] for k in found], [k[2] for k in found], list(found.values())]
                types = [pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["lang", "source", "digest", "term", "n"])

    return count


def _marks(digests: DataFrame) -> np.ndarray:
    """A bit for each digest by its remainder; at most FILTER_BITS / 32 rows reach the driver."""
    place = F.pmod("digest", F.lit(FILTER_BITS))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (place % 32).cast("int"))
    slots = digests.select(F.floor(place / 32).alias("slot"), bit.alias("bit"))
    rows = slots.groupBy("slot").agg(F.bit_or("bit").alias("bits")).toArrow()
    words = np.zeros(FILTER_BITS // 32, np.uint32)
    words[rows["slot"].to_numpy()] = rows["bits"].to_numpy().astype(np.uint32)
    return np.unpackbits(words.view(np.uint8), bitorder="little").astype(bool)


def _kept_counts(documents: DataFrame, least_documents: int, mask: int) -> tuple[DataFrame, DataFrame]:
    """Counts (lang, source, digest, split, n) and texts (lang, digest, split, term) of the kept terms.

    ``split`` tells terms of one digest apart; it is 0 for all others.
    """
    seen = documents.mapInArrow(_document_counter(mask), "lang string, digest bigint, n bigint")
    kept = stored(seen.groupBy("lang", "digest").agg(F.sum("n").alias("n")).where(F.col("n") >= least_documents).drop("n"), "divergence-kept")
    marks = _marks(kept)
    texts = documents.mapInArrow(_speller(mask, marks), "lang string, digest bigint, term string").groupBy("lang", "digest")
    texts = stored(texts.agg(F.min("term").alias("term"), F.max("term").alias("last")).join(kept, ["lang", "digest"], "left_semi"), "divergence-texts")
    counts = documents.mapInArrow(_term_counter(mask, marks), "lang string, source string, digest bigint, n bigint")
    counts = counts.groupBy("lang", "source", "digest").agg(F.sum("n").alias("n")).join(kept, ["lang", "digest"], "left_semi")
    counts = counts.select("lang", "source", "digest", F.lit(0).alias("split"), "n")
    shared = texts.where("term <> last").select("lang", "digest")
    texts = texts.where("term = last").select("lang", "digest", F.lit(0).alias("split"), "term")
    if shared.isEmpty():
        return counts, texts
    by_text = documents.mapInArrow(_text_counter(mask, _marks(shared)), "lang string, source string, digest bigint, term string, n bigint")
    by_text = by_text.join(shared, ["lang", "digest"], "left_semi").groupBy("lang", "source", "digest", "term")
    by_text = stored(by_text.agg(F.sum("n").alias("n"), F.count("*").alias("documents")), "divergence-shared")
    terms = by_text.groupBy("lang", "digest", "term").agg(F.sum("documents").alias("documents")).where(F.col("documents") >= least_documents)
    number = F.row_number().over(Window.partitionBy("lang", "digest").orderBy("term"))
    terms = stored(terms.select("lang", "digest", number.alias("split"), "term"), "divergence-split")
    split = by_text.join(terms, ["lang", "digest", "term"]).select("lang", "source", "digest", "split", "n")
    return counts.join(shared, ["lang", "digest"], "left_anti").select(split.columns).union(split), texts.union(terms)


def _share(n: Column, total: Column, smoothing: int, scale: int) -> Column:
    """1 + floor(scale * (n + smoothing) / total) without rounding."""
    above = F.lit(scale).cast("decimal(12,0)") * (n + smoothing).cast("decimal(20,0)")
    return F.call_function("div", above, F.greatest(total, F.lit(1)).cast("decimal(20,0)")) + 1


def _distances(table: pa.Table) -> pa.Table:
    """Distances of all sources of two blocks over one block of terms.

    Rows with a ``split`` of -1 give a source's share of terms that it lacks, and as key the
    number of terms to count that way: all of the language, in one block of terms.
    """
    names, source = np.unique(np.array(table["source"].to_pylist(), object).astype(str), return_inverse=True)
    share, digest, split = (table[c].to_numpy() for c in ("share", "key", "split"))
    term_rows = np.flatnonzero(split >= 0)
    column = _numbered(digest[term_rows], split[term_rows])
    n_terms = int(column.max(initial=-1)) + 1
    lacking, block = np.zeros(len(names), np.int64), np.zeros(len(names), np.int64)
    plain = np.flatnonzero(split < 0)
    lacking[source[plain]], block[source[plain]] = share[plain], table["block"].to_numpy()[plain]
    absent = (table["key"].to_numpy()[plain[0]] if len(plain) else 0) - n_terms
    matrix = np.repeat(lacking[:, None], n_terms, 1)
    matrix[source[term_rows], column] = share[term_rows]
    low, high = table["low"][0].as_py(), table["high"][0].as_py()
    a, b, value = [], [], []
    for i in range(len(names)):
        others = np.flatnonzero(block == (high if block[i] == low else low))
        others = others[others != i]
        a += [i] * len(others)
        b += others.tolist()
        value.append(np.abs(matrix[others] - matrix[i]).sum(1) + absent * np.abs(lacking[others] - lacking[i]))
    lang = pa.array([table["lang"][0].as_py()] * len(a), pa.string())
    return pa.table({"lang": lang, "source": pa.array(names[a], pa.string()), "item": pa.array(names[b], pa.string()), "value": pa.array(np.concatenate(value) if value else [], pa.int64())})


def _pairs(cells: DataFrame, sources: DataFrame) -> DataFrame:
    """(lang, source, item, value): the distance of every two sources of a language over all its terms."""
    of_lang = F.col("source_blocks")
    block = F.pmod(F.xxhash64("source"), of_lang)
    # Each row goes to every pair of its own block of sources with another.
    to_pairs = F.explode(F.transform(F.sequence(F.lit(0).cast("long"), of_lang - 1), lambda i: F.struct(F.least(i, F.col("block")).alias("low"), F.greatest(i, F.col("block")).alias("high"))))
    columns = ["lang", "source", "key", "split", "share", "block", "part"]
    with_terms = cells.withColumn("block", block).withColumn("part", F.pmod(F.xxhash64("digest", "split"), F.col("term_blocks"))).withColumnRenamed("digest", "key").select(*columns, to_pairs.alias("pair"))
    without = sources.withColumn("block", block).withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("term_blocks") - 1)))
    without = without.withColumns({"key": F.when(F.col("part") == 0, F.col("terms")).otherwise(0).cast("long"), "split": F.lit(-1), "share": F.col("lacking")}).select(*columns, to_pairs.alias("pair"))
    rows = with_terms.union(without).select(*columns, "pair.low", "pair.high")
    found = rows.groupBy("lang", "part", "low", "high").applyInArrow(_distances, "lang string, source string, item string, value bigint")
    return found.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def diverging_terms(
    documents: DataFrame, lang: str = "lang", source: str = "source", text: str = "text", least_documents: int = 30,
    smoothing: int = 5, scale: int = 10**9, top: int = 50, digest_mask: int = DIGEST_MASK,
) -> DataFrame:
    """Compare the sources of each language with one another and with the whole language.

    Terms are runs of letters and non-ASCII characters with A to Z in lower case; those in at
    least ``least_documents`` documents of a language count there.  A term's share of a group is
    1 + floor(scale * (n + smoothing) / (N + smoothing * V)), with N its counted words and V the terms.
    Rows of part ``pair`` rank the other sources (``item``) by the summed differences of all shares,
    those of part ``term`` the ``top`` terms whose share is above that in the whole language, by the
    difference.  Ranks run from 1 by falling value, then by item.  Nulls count as ''; a language
    without counted terms has distances of 0; a source alone in its language has no pairs.
    """
    rows = documents.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(a) for c, a in ((lang, "lang"), (source, "source"), (text, "text"))))
    counts, texts = _kept_counts(rows, least_documents, digest_mask)
    counts = stored(counts, "divergence-counts")
    langs = texts.groupBy("lang").agg(F.count("*").alias("terms"))
    sources = rows.select("lang", "source").distinct().join(counts.groupBy("lang", "source").agg(F.sum("n").alias("words")), ["lang", "source"], "left")
    sources = sources.join(langs, "lang", "left").fillna(0, ["words", "terms"])
    whole = Window.partitionBy("lang")
    sources = sources.select(
        "lang", "source", "terms",
        (F.col("words") + smoothing * F.col("terms")).alias("total"),
        (F.sum("words").over(whole) + smoothing * F.col("terms")).alias("lang_total"),
        F.ceil((F.col("terms") + 1) / TERMS).alias("term_blocks"),
        F.ceil(F.count("*").over(whole) / SOURCES).alias("source_blocks"),
    )
    sources = stored(sources.withColumn("lacking", _share(F.lit(0), F.col("total"), smoothing, scale)), "divergence-sources")
    in_lang = F.sum("n").over(Window.partitionBy("lang", "digest", "split"))
    cells = counts.withColumn("in_lang", in_lang).join(sources, ["lang", "source"]).withColumns(
        {"share": _share(F.col("n"), F.col("total"), smoothing, scale), "usual": _share(F.col("in_lang"), F.col("lang_total"), smoothing, scale)}
    )
    cells = stored(cells.select("lang", "source", "digest", "split", "share", "usual", "term_blocks", "source_blocks"), "divergence-shares")

    of_source, columns = Window.partitionBy("lang", "source"), ["lang", "source", "part", "item", "value", "rank"]
    falling = F.desc("value")
    more = cells.withColumn("value", F.col("share") - F.col("usual")).where("value > 0")
    more = more.withColumn("rank", F.rank().over(of_source.orderBy(falling))).where(F.col("rank") <= top)
    named = more.join(texts, ["lang", "digest", "split"]).withColumnRenamed("term", "item")
    terms = named.withColumn("rank", F.row_number().over(of_source.orderBy(falling, "item"))).where(F.col("rank") <= top)
    pairs = _pairs(cells, sources).withColumn("rank", F.row_number().over(of_source.orderBy(falling, "item")))
    return pairs.withColumn("part", F.lit("pair")).select(columns).union(terms.withColumn("part", F.lit("term")).select(columns))

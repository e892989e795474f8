"""Token sequences of a fixed length with little padding, by harmonic packing.

The capacity's reciprocal classes are capacity / 1, / 2, / 3 and so on.  A piece goes to
the smallest class that holds it, and a sequence of class k takes k of its pieces, so
every class is filled on its own and no worker has to know another's sequences.  A
document is cut until each piece nearly fills its class.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from litspark.llm.storage import stored

#: Encoded words kept by each Python worker during a task, and between tasks, when other jobs need the memory.
KEPT_WORDS = 1_200_000
IDLE_WORDS = 200_000

#: Words of letters that the tokenizer gets as one text.
JOINED_WORDS = 500

#: Texts are encoded in runs of about this many characters.
RUN_CHARACTERS = 1 << 20

#: A piece may leave this part of its class unused before a document is cut again.
SLACK = 0.02

#: Pieces are not cut shorter than this part of the capacity.
SHORTEST = 1 / 64

#: White space to Python, but not to the tokenizer.
_UNUSUAL_BLANKS = "\x1c\x1d\x1e\x1f"
_BLANKS = re.compile("[^\\S\x1c-\x1f]+")

PIECES = "key bigint, start bigint, length bigint, ids_crc32 bigint, tokens bigint, class int, part bigint, place bigint"


def cut(tokens: int, capacity: int) -> list[int]:
    """Lengths of the pieces of a document."""
    pieces, shortest = [capacity] * (tokens // capacity), max(1, int(capacity * SHORTEST))
    left = tokens % capacity
    while left:
        k = capacity // left
        if left >= (1 - SLACK) * (capacity // k) or left < 2 * shortest:
            pieces.append(left)
            break
        k += 1
        while left - capacity // k < shortest:
            k += 1
        pieces.append(capacity // k)
        left -= capacity // k
    return pieces


def _stem(word: str) -> str:
    """A word of letters without a comma or full stop at its end, in small letters if it is ASCII; any other word as it is."""
    if word[-1] in ",." and word[:-1].isalpha():
        word = word[:-1]
    return word.lower() if word.isascii() and word.isalpha() else word


class Encoder:
    """Token ids of whole texts, from the ids of their words between white space.

    Only for tokenizers that ignore case and never join letters with what follows them.
    Each worker keeps the words it has met, so a word is encoded once in a long while.
    """

    def __init__(self, tokenizer_json: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for piece, i in vocabulary.items() if piece.endswith("</w>")]] = True
        self.known: dict[str, bytes] = {}

    def _learn(self, words: list[str]) -> None:
        """Encode words: those of letters many at a time, told apart by the pieces that end a word."""
        single = [w for w in words if not w.isalpha()]
        letters = [w for w in words if w.isalpha()]
        for k in range(0, len(letters), JOINED_WORDS):
            some = letters[k : k + JOINED_WORDS]
            ids = np.array(self.tokenizer.encode_batch_fast([" ".join(some)], add_special_tokens=False)[0].ids, "<u4")
            ends = (4 * np.flatnonzero(self.ends_word[ids]) + 4).tolist()
            if len(ends) == len(some):
                data = ids.tobytes()
                self.known.update((w, data[a:b]) for w, a, b in zip(some, [0, *ends], ends))
            else:
                single += some
        for k in range(0, len(single), 10_000):
            some = single[k : k + 10_000]
            for w, e in zip(some, self.tokenizer.encode_batch_fast(some, add_special_tokens=False)):
                self.known[w] = np.array(e.ids, "<u4").tobytes()

    def rest(self) -> None:
        """Forget the words if they are too many to keep while no text is encoded."""
        if len(self.known) > IDLE_WORDS:
            self.known = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as packed unsigned 32-bit values."""
        split = [_BLANKS.split(t) if any(c in t for c in _UNUSUAL_BLANKS) else t.split() for t in texts]
        if len(self.known) > KEPT_WORDS:
            self.known = {}
        known = self.known
        new = {w: _stem(w) if w else w for w in set().union(*split).difference(known)}
        self._learn(list({*new.values(), ",", "."}.difference(known)))
        for w, s in new.items():
            known[w] = known[s] + known[w[-1]] if len(s) < len(w) else known[s]
        return [b"".join(map(known.__getitem__, words)) for words in split]


_encoders: dict[int, Encoder] = {}


def _encoder(tokenizer_json: str) -> Encoder:
    key = zlib.crc32(tokenizer_json.encode())
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = Encoder(tokenizer_json)
    return _encoders[key]


def _runs(texts: pa.Array) -> Iterator[tuple[int, list[str]]]:
    first, run, size = 0, [], 0
    for i, text in enumerate(texts):
        run.append(text.as_py() or "")
        size += len(run[-1])
        if size >= RUN_CHARACTERS:
            yield first, run
            first, run, size = i + 1, [], 0
    yield first, run


def _pieces(tokenizer_json: str, end_id: int, capacity: int):
    """The pieces of each document with their class and their place among this task's pieces of it."""
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, places = _encoder(tokenizer_json), TaskContext.get().partitionId(), {}
        for batch in batches:
            keys = batch.column(0).to_pylist()
            for first, texts in _runs(batch.column(1)):
                rows = []
                for key, ids in zip(keys[first:], encoder.encode(texts)):
                    ids, start = ids + end, 0
                    for length in cut(len(ids) // 4, capacity):
                        k = capacity // length
                        place = places[k] = places.get(k, -1) + 1
                        crc = zlib.crc32(ids[4 * start : 4 * (start + length)])
                        rows.append((key, start, length, crc, len(ids) // 4, k, part, place))
                        start += length
                types = [pa.int64()] * 5 + [pa.int32()] + [pa.int64()] * 2
                columns = [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 8, types)]
                yield pa.RecordBatch.from_arrays(columns, ["key", "start", "length", "ids_crc32", "tokens", "class", "part", "place"])
        encoder.rest()

    return run


def _last_sequences(capacity: int):
    """Pack what the classes have left, fewer than k pieces of each class k, longest first."""

    def run(table: pa.Table) -> pa.Table:
        room: list[int] = []
        order = np.lexsort((table["number"].to_numpy(), -table["length"].to_numpy()))
        sequence, first = np.zeros(len(order), np.int64), 0
        for i, length in zip(order.tolist(), table["length"].to_numpy()[order].tolist()):
            while first < len(room) and room[first] == 0:
                first += 1
            at = next((b for b in range(first, len(room)) if room[b] >= length), len(room))
            if at == len(room):
                room.append(capacity)
            room[at] -= length
            sequence[i] = at
        return table.set_column(table.schema.get_field_index("slot"), "slot", pa.array(sequence))

    return run


def pack(documents: DataFrame, tokenizer_json: str, key: str = "doc_id", text: str = "text", end_id: int = 2, capacity: int = 4096) -> DataFrame:
    """Place every token of every document, followed by ``end_id``, in a sequence of ``capacity`` tokens.

    ``tokenizer_json`` is the text of a tokenizer file.  Returns a row for each piece: the key, ``start`` and ``length``
    in the document, ``ids_crc32`` of its packed little-endian ids, ``doc_tokens``, ``sequence_id`` and ``offset`` in the
    sequence, without gaps.  A null or empty text is the end token alone; repeated rows are packed as often as they occur.
    """
    rows = documents.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    pieces = stored(rows.mapInArrow(_pieces(tokenizer_json, end_id, capacity), PIECES), "packing-pieces")
    # One row for each task and class: how many pieces of the class the tasks before it made.
    counts = pieces.groupBy("class", "part").agg(F.count("*").alias("n"))
    by_class = Window.partitionBy("class")
    counts = counts.select(
        "class",
        "part",
        F.sum("n").over(by_class.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)).alias("before"),
        F.sum("n").over(by_class).alias("all"),
    )
    number = F.col("place") + F.coalesce("before", F.lit(0))
    numbered = pieces.join(stored(counts, "packing-counts"), ["class", "part"]).withColumn("number", number)
    numbered = numbered.withColumn("slot", F.floor(F.col("number") / F.col("class")))
    full = F.col("slot") < F.floor(F.col("all") / F.col("class"))
    rest = numbered.where(~full).select("key", "start", "length", "ids_crc32", "tokens", "class", "number", "slot")
    rest = rest.groupBy().applyInArrow(_last_sequences(capacity), rest.schema)
    # Class 0 stands for the mixed sequences of what was left; capacity + 1 classes share the numbers.
    sequence = F.col("slot") * (capacity + 1)
    columns = ["key", "start", "length", "ids_crc32", "tokens"]
    placed = numbered.where(full).select(*columns, (sequence + F.col("class")).alias("sequence_id")).union(rest.select(*columns, sequence.alias("sequence_id")))
    before = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "key", "start").rowsBetween(Window.unboundedPreceding, -1)
    return placed.select(
        F.col("key").alias(key),
        "start",
        "length",
        "ids_crc32",
        F.col("tokens").alias("doc_tokens"),
        "sequence_id",
        F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset"),
    )

"""Operators on texts against plain versions, on small rows with odd ones among them."""

import os
import re
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from litspark.llm import decontamination, jaccard, language, licences, packing, personal_data

WORDS = [f"w{i}" for i in range(60)]
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def frame(spark, texts):
    """Documents with an extra column whose name clashes with ones used inside."""
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, n string")


def shingles(text, size=5):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    if len(words) < size:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}


def test_near_copies_match_all_pairs(spark):
    base = " ".join(WORDS)
    texts = [base, base.upper(), base.replace("w30", "x"), " ".join(WORDS[:40]), None, "", "  ", "one two", "ONE  two", "one two three"]
    texts += [" ".join(WORDS[k:] + [f"v{j}" for j in range(k)]) for k in range(0, 24, 4)] + ["long " * 30_000]
    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= 75 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard.near_copies(frame(spark, texts)).collect()}
    assert got == {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}


def test_large_regions_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "REGION_DOCUMENTS", 3)
    texts = [" ".join([*WORDS[:k], f"x{k}", *WORDS[k + 1 :]]) for k in range(12)]
    assert {r["component_id"] for r in jaccard.near_copies(frame(spark, texts)).collect()} == {0}


def test_empty_documents_table(spark):
    none = frame(spark, []).limit(0)
    assert jaccard.near_copies(none).count() == 0
    assert packing.pack(none, open(VOCABULARY, encoding="utf-8").read()).count() == 0
    assert language.fit(none.withColumn("lang", F.lit("en")), VOCABULARY).languages == []


def test_passages_match_a_scan_of_every_window(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 100)
    items = [(1, " ".join(WORDS[:14])), (2, "Tiny item"), (3, None), (4, ""), (None, "nameless thing"), (5, " ".join(WORDS[4:18]))]
    texts = [" ".join(["a", *WORDS[:12], "b"]), "a TINY, item; tiny item", None, "", "nameless thing", " ".join(WORDS), "tiny items", "x " * 20_000 + "tiny item"]
    found = decontamination.passages(spark.createDataFrame(items, "item_id bigint, text string"))
    got = frame(spark, texts).select(found(F.col("text")).alias("f")).select("f.*").collect()
    assert [r["n_words"] for r in got] == [14, 5, 0, 0, 2, 60, 2, 20_002]
    assert [[tuple(s) for s in r["spans"]] for r in got] == [[(1, 13)], [(1, 5)], [], [], [(0, 2)], [(0, 18)], [], [(20_000, 20_002)]]


def test_languages_of_held_out_sentences(spark):
    english = "the house is old and the garden behind it was green when they came"
    german = "das haus ist alt und der garten dahinter war noch nicht schön als sie kamen"
    rows = [(i, " ".join(t.split()[i % 3 :]), k) for i in range(40) for k, t in (("en", english), ("de", german))] + [(99, None, "en"), (98, "x", None)]
    predict = language.fit(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"), VOCABULARY).predict()
    texts = ["The garden was old", "Der Garten war alt", None, "", "12 … !", "the " * 50_000]
    got = [r["p"] for r in frame(spark, texts).select(predict(F.col("text")).alias("p")).collect()]
    assert [r["lang"] for r in got] == ["en", "de", "und", "und", "und", "en"]
    assert all(0 <= r["score"] <= 1 for r in got)


def test_packing_places_every_token_once(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(VOCABULARY)
    texts = ["Hello, wörld's end!", None, "", "a\x1cb\u2003c", "word " * 9_000, *["some more text here"] * 30, "<|endoftext|>", "a<|endoftext|>b <|startoftext|>"]
    rows = packing.pack(frame(spark, texts), open(VOCABULARY, encoding="utf-8").read(), capacity=256).collect()
    for i, text in enumerate(texts):
        ids, at = tokenizer.encode(text or "", add_special_tokens=False).ids + [2], 0
        for r in sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["start"]):
            packed = b"".join(x.to_bytes(4, "little") for x in ids[at : at + r["length"]])
            assert (r["start"], r["ids_crc32"], r["doc_tokens"]) == (at, zlib.crc32(packed), len(ids))
            at += r["length"]
        assert at == len(ids)
    sequences = {r["sequence_id"] for r in rows}
    for s in sequences:
        at = 0
        for r in sorted((r for r in rows if r["sequence_id"] == s), key=lambda r: r["offset"]):
            assert r["offset"] == at
            at += r["length"]
        assert at <= 256
    assert sum(r["length"] for r in rows) > 0.95 * 256 * (len(sequences) - 1)


# The addresses, numbers and secrets below are made up for the test.
PRIVATE = [
    "mail a.b@c.example.org_x@y.example or me@nowhere, 10.0.0.256 10.0.0.255.1.2.3.4",
    "card 4111 1111 1111 1111 not 4111 1111 1111 1112; call +1 (555) 010-9999 or +12",
    'é😀 token = "0123456789abcdef0123456789abcdef01234567" and chapter-2024-part-7',
    None,
    "",
    "1" * 50_000 + " " + "a" * 50_000 + "@x.example",
]


def test_personal_data_spans(spark):
    rows = frame(spark, PRIVATE).select(personal_data.base_spans(F.col("text")).alias("base"), personal_data.candidates(F.col("text")).alias("c"), "text")
    classifier = personal_data.fit(rows.select(F.explode("c.votes").alias("votes")))
    spans = personal_data.labelled(F.col("base"), personal_data.accepted(F.col("c"), F.col("base"), classifier))
    got = rows.select(spans.alias("s"), "text", personal_data.masked(F.col("text"), spans).alias("masked")).collect()
    values = [[(s["kind"], r["text"][s["start"] : s["end"]]) for s in r["s"]] for r in got]
    assert values[0] == [("email", "a.b@c.example.org"), ("email", "_x@y.example"), ("ip", "10.0.0.255"), ("ip", "1.2.3.4")]
    assert values[1] == [("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")]
    assert values[2] == [("secret", "0123456789abcdef0123456789abcdef01234567")]
    assert values[3:5] == [[], []] and [k for k, _ in values[5]] == ["email"]
    assert got[1]["masked"] == "card [CARD] not 4111 1111 1111 1112; call [PHONE] or +12"
    assert got[3]["masked"] is None


# Everything announced below is made up for the test; each text stands beside what is personal in it.
LABELLED = [
    ("login anna, password: hunter2", ["hunter2"]),
    ("Password is correcthorse.", ["correcthorse"]),
    ("the pin: 4711 works", ["4711"]),
    ("My SSN is 078-05-1120, keep it", ["078-05-1120"]),
    ("api_key = 'zX9-kk'", ["zX9-kk"]),
    ("Signed, Dr. Emma Miller", ["Emma Miller"]),
    ("We met Thomas Weber there.", ["Thomas Weber"]),
    ("My name is Zoltan Kovacs and", ["Zoltan Kovacs"]),
    ("She lives at 221 Baker Street, London", ["221 Baker Street"]),
    ("Adresse: Lindenstraße 12, 10969 Berlin", ["Lindenstraße 12, 10969 Berlin"]),
    ("il habite 12 rue de Rivoli", ["12 rue de Rivoli"]),
    ("The secret: it was never there at all", []),
    ("chapter-2024-part-7 of version-2-0-11 in 1999", []),
    ("A token of respect. The street was 300 metres long in 2020", []),
    ("Mark my words, Paul", []),
    ("", []),
    (None, []),
]


def test_announced_values_names_and_addresses(spark):
    """Found by labelers that no one tells which texts hold personal data, in a column of many rows."""
    rows = frame(spark, [t for t, _ in LABELLED] * 5).select("doc_id", "text", personal_data.candidates(F.col("text")).alias("c"), personal_data.base_spans(F.col("text")).alias("base"))
    classifier = personal_data.fit(rows.select(F.explode("c.votes").alias("votes")))
    spans = personal_data.labelled(F.col("base"), personal_data.accepted(F.col("c"), F.col("base"), classifier))
    got = rows.select("doc_id", "text", spans.alias("s")).orderBy("doc_id").collect()
    assert [[r["text"][s["start"] : s["end"]] for s in r["s"]] for r in got] == [found for _, found in LABELLED] * 5
    empty = personal_data.fit(rows.limit(0).select(F.explode("c.votes").alias("votes")))
    assert set(empty.weights) == set(personal_data.LEARNED_KINDS)


MIT = """MIT License

Copyright (c) 2020 A. Body

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.
"""
BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
BSD_NAME = """
3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""
GPL = """    This program is free software: you can redistribute it and/or modify
    it under the terms of the GNU General Public License as published by
    the Free Software Foundation, either version 3 of the License, or
    (at your option) any later version.
"""
ISC = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.
"""
MPL = """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at https://mozilla.org/MPL/2.0/. */
"""


@pytest.mark.parametrize(
    "text, expected",
    [
        (MIT, ["MIT"]),
        ("".join(f"# {line}\n" for line in MIT.splitlines()), ["MIT"]),
        (BSD, ["BSD-2-Clause"]),
        (BSD + BSD_NAME, ["BSD-3-Clause"]),
        (GPL, ["GPL-3.0-or-later"]),
        (GPL.replace("software:", "software;").replace("version 3", "version 2"), ["GPL-2.0-or-later"]),
        (GPL.replace("General", "Lesser General"), ["LGPL-3.0-or-later"]),
        (GPL.replace("General", "Affero General"), ["AGPL-3.0-or-later"]),
        (ISC, ["ISC"]),
        (MPL, ["MPL-2.0"]),
        (BSD + BSD_NAME.replace("the copyright holder", "the " + "very " * 60 + "long named holder"), ["BSD-3-Clause"]),
        ("                                 Apache License\n                           Version 2.0, January 2004\n", ["Apache-2.0"]),
        ("// SPDX-License-Identifier: GPL-2.0-or-later\nint main;", ["GPL-2.0-or-later"]),
        ("Intro.\nReleased under the MIT License.\nEnd", ["MIT"]),
        ("LICENSED under the Apache License, Version 2.0. More. Licensed under CC BY-NC 4.0.", ["Apache-2.0", "CC-BY-NC-4.0"]),
        ("We talk about the MIT License here.", []),
        ("", []),
        (None, []),
    ],
)
def test_licence_sentences(spark, text, expected):
    assert frame(spark, [text]).select(licences.scan(F.col("text"))["licences"]).first()[0] == expected


def test_memory_of_a_large_batch_is_bounded():
    """Ten thousand texts, 25 MB in all, are scored in parts."""
    pieces = [bytes([b]) for b in range(97, 123)] * 2
    final = np.arange(52) >= 26
    model = language.LanguageModel(["a", "b"], pieces, final, np.full((52, 2), 1 / 52))
    words = np.array(["".join(w) for w in np.random.default_rng(1).choice([*"abcdefghij"], (5_000, 6))])
    texts = pa.array([" ".join(np.roll(words, i)[:360]) for i in range(10_000)])
    tracemalloc.start()
    assert len(language._predictor(model)(texts)) == 10_000
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 250e6


def screening_balance(batch):
    """Shared hashes of each document less what it needs, summed over one bucket."""
    messages = pa.Table.from_batches(jaccard._screen_messages(1, 75)(iter([batch])))
    total = {}
    for row in jaccard._screen(messages).to_pylist():
        total[row["doc"]] = total.get(row["doc"], 0) + row["n"]
    return total


def test_screening_of_a_large_batch_is_bounded_and_counts_across_runs(monkeypatch):
    # Made up for the test: 10,000 documents of 400 words, with a copy of every third one.
    texts = [" ".join(f"{i - i % 3 // 2}w{k}" for k in range(400)) for i in range(10_000)]
    batch = pa.record_batch({"doc": pa.array(range(len(texts))), "text": pa.array(texts)})
    tracemalloc.start()
    for _ in jaccard._screen_messages(200, 75)(iter([batch])):
        pass
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100e6
    few = batch.slice(0, 60)
    whole = screening_balance(few)
    monkeypatch.setattr(jaccard, "HASHES_AT_ONCE", 1)
    monkeypatch.setattr("litspark.llm.words.CHUNK_BYTES", 1000)
    assert screening_balance(few) == whole
    assert {d for d, n in whole.items() if n >= 0} == {d for d in range(60) if d % 3}


def test_encoded_words_are_not_kept_for_long():
    """A worker that has packed very many different words leaves their memory to later jobs."""
    with open(VOCABULARY, encoding="utf-8") as f:
        encoder = packing.Encoder(f.read())
    encoder.known = {f"w{i}": b"" for i in range(packing.IDLE_WORDS)}
    encoder.rest()
    assert len(encoder.known) == packing.IDLE_WORDS
    encoder.encode(["a few words more"])
    encoder.rest()
    assert not encoder.known
    assert encoder.encode(["a few"]) == [np.array(encoder.tokenizer.encode("a few", add_special_tokens=False).ids, "<u4").tobytes()]

"""Licences that a text states, by sentences in a known order.

Texts are normalised to lower-case words with marks where a sentence or a line may end.
A known sentence begins and ends at such marks and may have others inside, so that wrapped
lines and comment signs don't matter.  The identifiers found in a text, in their order, are matched with rules, each
of which is a sequence of identifiers that together state one licence.

Everything runs as Spark expressions.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_GNU = "{} is free software you can redistribute it and or modify it under the terms of the gnu {} as published by the free software foundation {}"
_LATER = "either version {} of the license or at your option any later version"

#: Licence sentences as normalised words, by identifier.  An asterisk stands for any words up to the end of a line.
SENTENCES = {
    "copyright": "copyright *",
    "mit-short": "released under the mit license",
    "mit-licensed": "licensed under the mit license",
    "mit-grant": (
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files "
        "the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish "
        "distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to "
        "the following conditions"
    ),
    "mit-notice": "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    "apache-short": "licensed under the apache license version 2 0",
    "apache-header": "licensed under the apache license version 2 0 the license",
    "apache-use": "you may not use this file except in compliance with the license",
    "apache-copy": "you may obtain a copy of the license at",
    "gpl3-work": "this work is licensed under the gnu general public license version 3",
    "gpl3-program": "this program is licensed under the gnu general public license version 3",
    "gpl-free": _GNU.format("*", "general public license", _LATER.format("3")),
    "gpl2-free": _GNU.format("*", "general public license", _LATER.format("2")),
    "gpl2-only": _GNU.format("*", "general public license", "version 2 of the license"),
    "gpl3-only": _GNU.format("*", "general public license", "version 3 of the license"),
    "lgpl21-free": _GNU.format("*", "lesser general public license", _LATER.format("2 1")),
    "lgpl3-free": _GNU.format("*", "lesser general public license", _LATER.format("3")),
    "agpl3-free": _GNU.format("*", "affero general public license", _LATER.format("3")),
    "mpl-form": "this source code form is subject to the terms of the mozilla public license v 2 0",
    "isc-grant": (
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that "
        "the above copyright notice and this permission notice appear in all copies"
    ),
    "cc-by-nc-4": "licensed under cc by nc 4 0",
    "cc-by-4": "licensed under cc by 4 0",
    "cc-by-sa-4": "licensed under cc by sa 4 0",
    "cc-by-4-work": "this work is licensed under a creative commons attribution 4 0 international license",
    "bsd-forms": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "bsd-source": "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
    "bsd-binary": (
        "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the "
        "documentation and or other materials provided with the distribution"
    ),
    "bsd-name": (
        "neither the name of * nor the names of its contributors may be used to endorse or promote products derived from this software without "
        "specific prior written permission"
    ),
    "apache-text": "apache license version 2 0 january 2004",
    "gpl3-text": "gnu general public license version 3 29 june 2007",
    "gpl2-text": "gnu general public license version 2 june 1991",
    "lgpl3-text": "gnu lesser general public license version 3 29 june 2007",
    "agpl3-text": "gnu affero general public license version 3 19 november 2007",
    "mpl-text": "mozilla public license version 2 0",
    "public-domain": "this work is released into the public domain under a cc0 license",
}

#: Licences that an SPDX line can name.
SPDX = [
    "Apache-2.0", "MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause", "MPL-2.0", "GPL-2.0-only", "GPL-2.0-or-later", "GPL-3.0-only", "GPL-3.0-or-later",
    "LGPL-2.1-only", "LGPL-2.1-or-later", "LGPL-3.0-only", "LGPL-3.0-or-later", "AGPL-3.0-only", "AGPL-3.0-or-later", "CC0-1.0", "CC-BY-4.0", "CC-BY-SA-4.0",
]
SENTENCES |= {f"spdx-{name}": "spdx license identifier " + re.sub("[^a-z0-9]+", " ", name.lower()) for name in SPDX}

#: The sentences, in order, that state each licence.  Rules of more sentences come first, and what they match states no other.
RULES = [
    ("BSD-3-Clause", ["bsd-forms", "bsd-source", "bsd-binary", "bsd-name"]),
    ("BSD-2-Clause", ["bsd-forms", "bsd-source", "bsd-binary"]),
    ("Apache-2.0", ["apache-header", "apache-use", "apache-copy"]),
    ("MIT", ["mit-grant", "mit-notice"]),
    ("Apache-2.0", ["apache-short"]),
    ("Apache-2.0", ["apache-header"]),
    ("MIT", ["mit-short"]),
    ("MIT", ["mit-licensed"]),
    ("GPL-3.0-only", ["gpl3-work"]),
    ("GPL-3.0-only", ["gpl3-program"]),
    ("GPL-3.0-or-later", ["gpl-free"]),
    ("GPL-2.0-or-later", ["gpl2-free"]),
    ("GPL-2.0-only", ["gpl2-only"]),
    ("GPL-3.0-only", ["gpl3-only"]),
    ("LGPL-2.1-or-later", ["lgpl21-free"]),
    ("LGPL-3.0-or-later", ["lgpl3-free"]),
    ("AGPL-3.0-or-later", ["agpl3-free"]),
    ("MPL-2.0", ["mpl-form"]),
    ("ISC", ["isc-grant"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-4"]),
    ("CC-BY-4.0", ["cc-by-4"]),
    ("CC-BY-4.0", ["cc-by-4-work"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-4"]),
    ("CC0-1.0", ["public-domain"]),
    ("Apache-2.0", ["apache-text"]),
    ("GPL-3.0-only", ["gpl3-text"]),
    ("GPL-2.0-only", ["gpl2-text"]),
    ("LGPL-3.0-only", ["lgpl3-text"]),
    ("AGPL-3.0-only", ["agpl3-text"]),
    ("MPL-2.0", ["mpl-text"]),
    *((name, [f"spdx-{name}"]) for name in SPDX),
]

#: Every sentence of the table holds one of these; others are not normalised.
TELLING = "(?i)licen[cs]e|copyright|redistribution"

_SENTENCE_END = r"[.;:][^\sA-Za-z0-9]*\s+|[\r\n]+"


def _pattern(words: str) -> str:
    """A normalised sentence with marks between any of its words."""
    return "[ |]".join("[^|]++" if w == "*" and words.endswith("*") else r"[^|]+?(?:\|[^|]+?)?" if w == "*" else w for w in words.split())


#: All sentences, longer ones first; each begins after a mark and ends before one.
_KNOWN = rf"(?<=\|)(?:{'|'.join(_pattern(w) for w in sorted(SENTENCES.values(), key=len, reverse=True))})(?=\|)"


def sentence_ids(text: Column) -> Column:
    """The identifiers of the known sentences of a text, in order."""
    marked = F.regexp_replace(F.regexp_replace(text, r"\|", " "), _SENTENCE_END, "|")
    words = F.regexp_replace(F.regexp_replace(F.lower(F.concat(F.lit("|"), marked, F.lit("|"))), "[^a-z0-9|]+", " "), r" ?\|[ |]*", "|")
    found = F.regexp_extract_all(words, F.lit(_KNOWN), F.lit(0))
    name = lambda s: F.coalesce(*(F.when(F.rlike(s, F.lit(f"^{_pattern(w)}$")), F.lit(n)) for n, w in sorted(SENTENCES.items(), key=lambda x: -len(x[1]))))
    return F.when(F.rlike(text, F.lit(TELLING)), F.transform(found, name)).otherwise(F.array().cast("array<string>"))


def licences(ids: Column) -> Column:
    """The licences whose rules match a run of identifiers, each once, in the order of RULES."""
    rules = F.array(*(F.struct(F.lit(name).alias("name"), F.lit("".join(f"<{x}>" for x in rule)).alias("run")) for name, rule in RULES))
    start = F.struct(F.array_join(F.transform(ids, lambda x: F.concat(F.lit("<"), x, F.lit(">"))), "").alias("left"), F.array().cast("array<string>").alias("found"))

    def apply(state: Column, rule: Column) -> Column:
        found = F.when(F.contains(state["left"], rule["run"]), F.array_append(state["found"], rule["name"])).otherwise(state["found"])
        return F.struct(F.replace(state["left"], rule["run"], F.lit("<>")).alias("left"), found.alias("found"))

    matched = F.array_distinct(F.aggregate(rules, start, apply, lambda s: s["found"]))
    return F.when(F.size(ids) > 0, matched).otherwise(F.array().cast("array<string>"))


def scan(text: Column) -> Column:
    """A struct of a text's known licence ``sentences`` and the ``licences`` they state; both empty for null."""
    ids = sentence_ids(F.coalesce(text, F.lit("")))
    return F.transform(F.array(ids), lambda x: F.struct(x.alias("sentences"), licences(x).alias("licences")))[0]

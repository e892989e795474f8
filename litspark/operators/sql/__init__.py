"""SQL statements of results that plain SQL can state, kept beside the operators as checks.

Each file computes one result over the tables registered as views under their own
names (DuckDB dialect).  ``load(name)`` returns the statement text.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(os.path.abspath(__file__))


def names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql"))


def load(name: str) -> str:
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()

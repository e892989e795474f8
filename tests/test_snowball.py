"""Cited works against a plain version that reads each document as a tree."""

import os
import xml.etree.ElementTree as ET

import bruteforce as bf
import pyarrow.parquet as pq
import pytest
from litspark.plans import stages
from litspark.session import work_dir
from test_works import key_of


def local(e):
    return e.tag.rsplit("}", 1)[-1]


def works_in(e, in_text=False):
    """Outermost cited works inside text elements."""
    if in_text and local(e) in ("bibl", "biblStruct"):
        yield e
        return
    for child in e:
        yield from works_in(child, in_text or local(e) == "text")


def plain_titles(content):
    try:
        root = ET.fromstring(content)
    except ET.ParseError:
        return None
    if b"<!ENTITY" in content:
        return None
    found = []
    for work in works_in(root):
        texts = (" ".join(" ".join(t.itertext()).split()) for t in work.iter() if local(t) == "title")
        found += [next((t for t in texts if t), None)]
    return [t for t in found if t]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_snowball_works(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    files = {}
    for name in ("tei_files", "tei_list_files"):
        files |= {r["path"]: r["content"] for r in pq.read_table(os.path.join(tables, f"{name}.parquet")).to_pylist()}
    citing, spelling, failed = {}, {}, set()
    for path, content in files.items():
        if path.lower().endswith(".xml"):
            titles = plain_titles(content)
            failed |= {path} if titles is None else set()
            for title in titles or []:
                if key_of(title):
                    citing.setdefault(key_of(title), set()).add(path)
                    spelling.setdefault(key_of(title), set()).add(title)
    known = {key_of(r["title"]) for r in bf.candidate_table(tables)}
    expected = {(min(spelling[k]), len(paths), k in known) for k, paths in citing.items()}
    paths = stages.run_snowball(spark, tables, work_dir(spark, "test-snowball"))
    assert {tuple(r)[1:] for r in spark.read.parquet(paths["works"]).collect()} == expected
    assert {r["path"] for r in spark.read.parquet(paths["errors"]).collect()} == failed
    assert spark.read.parquet(paths["missed"]).count() == sum(not found for _, _, found in expected)

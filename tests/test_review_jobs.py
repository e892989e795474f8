"""Word index, rank stability, settings and flow figures."""

import json
import os
import re
from collections import Counter, defaultdict

import pytest
from litspark.plans import search, select


@pytest.fixture(params=["odd"])
def tables(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_word_index_and_search_by_it(spark, tables):
    index = search.word_index(spark, tables).checkpoint()
    expected, papers = {}, Counter()
    for r in select.latest_paper_record(spark, tables).collect():
        record, places = json.loads(r["record"]), defaultdict(list)
        text = " ".join(v if isinstance(v, str) else "" for v in (record.get("title"), record.get("abstract")))
        for i, word in enumerate(re.findall(r"[^\W_]+", text)):
            places[word.casefold()].append(i)
        expected |= {(w, r["paperId"]): p for w, p in places.items()}
        papers.update(places.keys())
    rows = index.collect()
    assert {(r["word"], r["paperId"]): r["positions"] for r in rows} == expected
    assert all(r["papers"] == papers[r["word"]] for r in rows)
    whole = {tuple(r) for r in search.search_by_spec(spark, tables).collect()}
    assert whole and {tuple(r) for r in search.search_by_spec(spark, tables, index).collect()} == whole

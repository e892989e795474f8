"""Quality scores on texts that were not learned from."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from litspark.llm import quality

GOOD = "the river runs past old houses where people talk about bread and weather".split()
BAD = "click here !!! *** buy now $$$ free ### win >>> cheap %%% deal".split()


def text(draw, words):
    return " ".join(draw.choices(words, k=draw.randint(20, 60)))


def test_held_out_texts_are_told_apart(spark):
    draw = random.Random(3)
    rows = [(i, text(draw, GOOD if i % 2 else BAD), i % 2) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, label int")
    labels = table.where("doc_id < 200").select("doc_id", F.col("label").alias("quality"))
    labels = labels.union(spark.createDataFrame([(201, None), (9_999, 1)], labels.schema))
    score = quality.fit(table, labels)
    held_out = table.where("doc_id >= 200").select("label", score(F.col("text")).alias("score")).collect()
    right = [(r["score"] >= 0.5) == (r["label"] == 1) for r in held_out]
    assert sum(right) > 0.97 * len(right)
    odd = spark.createDataFrame([(None,), ("",), (" \n",), ("the " * 100_000,)], "text string")
    assert all(0 <= r["s"] <= 1 for r in odd.select(score(F.col("text")).alias("s")).collect())


def test_without_rows(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string, quality int")
    assert none.select(quality.fit(none, none)(F.col("text"))).count() == 0
    some = spark.createDataFrame([(1, "a text")], "doc_id bigint, text string")
    assert some.select(quality.fit(some, none)(F.col("text"))).first()[0] == 0.5


def test_word_vectors_sum_the_neighbours():
    texts = pa.array(["a b c", None, "a"])
    (_, buckets, owners), = quality.tokens(texts)
    assert owners.tolist() == [0, 0, 0, 2]
    index = np.zeros((quality.BUCKETS, quality.SIZE))
    np.put_along_axis(index, quality.PLACES, quality.SIGNS.astype(float), 1)
    a, b, c = buckets[:3]
    found = quality.surroundings(buckets, owners)
    assert np.array_equal(found[a], index[b] + index[c]) and np.array_equal(found[b], index[a] + index[c])


def test_temperature_corrects_scores_that_are_too_sure():
    net = quality.Network(np.zeros(quality.SIZE), np.ones(quality.SIZE), [np.eye(quality.SIZE, quality.HIDDEN), np.zeros(quality.HIDDEN), np.full(quality.HIDDEN, 9.0), np.zeros(1)])
    x = np.zeros((100, quality.SIZE))
    x[:, 0] = 1
    y = (np.arange(100) < 80).astype(float)
    assert abs(quality.calibrated(net, x, y).probabilities(x)[0] - 0.8) < 0.01

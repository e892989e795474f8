"""From raw documents to packed training sequences, stage by stage.

Every stage works on what the one before it kept, which is written as Parquet in the
cluster's shared folder and read again.  All but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litspark.llm import decontamination, jaccard, packing, personal_data
from litspark.llm.queries import language_model, vocabulary_path
from litspark.llm.storage import stored, with_keys
from litspark.session import read_table

#: A language of a lower probability is not trusted.
LEAST_LANGUAGE_SCORE = 0.5


def _unused(docs: DataFrame, name: str) -> str:
    """``name``, lengthened until no column has it."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in a language that the model knows; those without a letter go."""
    name = _unused(docs, "language")
    judged = docs.withColumn(name, language_model(spark, sf_dir).predict()(F.col("text")))
    return judged.where((F.col(name)["lang"] != "und") & (F.col(name)["score"] >= LEAST_LANGUAGE_SCORE)).drop(name)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    groups = jaccard.near_copies(docs)
    copies = stored(groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id"), "pipeline-copies")
    return with_keys(docs, copies, "doc_id", "left_anti").select(docs.columns)


def without_test_sets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a test set."""
    name = _unused(docs, "passages")
    found = decontamination.passages(read_table(spark, sf_dir, "benchmark"))
    return docs.withColumn(name, found(F.col("text"))).where(F.size(F.col(name)["spans"]) == 0).drop(name)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by the name of its kind, and count the characters anew."""
    base, found = _unused(docs, "base"), _unused(docs, "candidates")
    text = F.col("text")
    votes = docs.select(F.explode(personal_data.candidates(text)["votes"]).alias("votes"))
    classifier = personal_data.fit(votes)
    rows = docs.withColumns({base: personal_data.base_spans(text), found: personal_data.candidates(text)})
    spans = personal_data.labelled(F.col(base), personal_data.accepted(F.col(found), F.col(base), classifier))
    rows = rows.withColumn("text", personal_data.masked(text, spans)).drop(base, found)
    return rows.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else rows


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place all tokens in sequences of 4096."""
    with open(vocabulary_path(), encoding="utf-8") as f:
        return packing.pack(docs, f.read())


STAGES = [
    ("language", known_language),
    ("near copies", one_of_each_group),
    ("test sets", without_test_sets),
    ("personal data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return STAGES[-1][1](spark, docs, sf_dir)

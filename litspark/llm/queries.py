"""The operators applied to a folder of tables, with production parameters.

Each function takes ``(spark, tables_dir)`` and returns one row per document, page or
vector of the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from litspark.llm import decontamination, divergence, jaccard, language, licences, main_text, neighbours, packing, personal_data, quality, url_filter, warc
from litspark.llm.storage import stored
from litspark.session import read_table, work_dir

#: The public vocabulary with word ends, in the folder that TOKENIZER_DIR names.
WORD_VOCABULARY = "word_bpe_49k.json"

#: Verdicts on addresses by host and start of the path; the longest rule that fits counts.
URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}


def vocabulary_path() -> str:
    """Where the public vocabulary lies."""
    return os.path.join(os.environ["TOKENIZER_DIR"], WORD_VOCABULARY)


def _held_out() -> Column:
    """A quarter of the documents, by a checksum of their identifier, that no model learns from."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2


def language_model(spark: SparkSession, tables_dir: str) -> language.LanguageModel:
    """Languages learned from the labelled documents that are not held out."""
    return language.fit(read_table(spark, tables_dir, "documents").where(~_held_out()), vocabulary_path())


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the predicted language, its probability, and whether the document was held out."""
    predict = language_model(spark, tables_dir).predict()
    documents = read_table(spark, tables_dir, "documents")
    found = documents.select("doc_id", predict(F.col("text")).alias("found"))
    return found.select("doc_id", _held_out().alias("held_out"), F.col("found.lang").alias("lang_pred"), "found.score")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how many of its words lie in test-set passages, and of which items."""
    found = decontamination.passages(read_table(spark, tables_dir, "benchmark"))
    documents = read_table(spark, tables_dir, "documents").select("doc_id", found(F.col("text")).alias("found"))
    n_hit = F.aggregate("found.spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return documents.select(
        "doc_id",
        "found.n_words",
        n_hit.alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        (F.size("found.spans") > 0).alias("contaminated"),
    )


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the size of its shingle set and the smallest document of its group of near copies."""
    return jaccard.near_copies(read_table(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per piece of a document: its place in the training sequences of 4096 tokens."""
    with open(vocabulary_path(), encoding="utf-8") as f:
        return packing.pack(read_table(spark, tables_dir, "documents"), f.read())


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page: its record in a web archive that is written and read back."""
    folder = work_dir(spark, "warc-archive")
    warc.write_archive(read_table(spark, tables_dir, "pages"), folder)
    return warc.read_index(spark, folder)


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page: host and path of its address, the rule that fits, and whether it is allowed."""
    return url_filter.judge(read_table(spark, tables_dir, "pages"), URL_RULES)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page: the main text of its html and the number of its characters."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", main_text.extract(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.char_length("text").cast("long"))


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vector: its links at a cosine of 0.95 or more, its group, and whether it is the one to keep."""
    return neighbours.near_duplicates(read_table(spark, tables_dir, "embeddings"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how many pieces of personal data of each kind it has, and where."""
    text = F.col("text")
    rows = read_table(spark, tables_dir, "documents").select(
        "doc_id", personal_data.base_spans(text).alias("base"), personal_data.candidates(text).alias("candidates")
    )
    rows = stored(rows, "personal-data")
    classifier = personal_data.fit(rows.select(F.explode("candidates.votes").alias("votes")))
    learned = personal_data.accepted(F.col("candidates"), F.col("base"), classifier)
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return rows.select(
        "doc_id",
        *(F.size(f"base.{kind}").cast("long").alias(f"n_{kind}") for kind in personal_data.BASE_KINDS),
        F.sha2(joined(personal_data.labelled(F.col("base"))), 256).alias("base_sha256"),
        joined(personal_data.labelled(F.col("base"), learned)).alias("spans"),
    )


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the licences it states and the known sentences that state them."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", licences.scan(F.col("text")).alias("found"))
    return documents.select("doc_id", "found.licences", "found.sentences")


#: A document of a lower quality score is predicted to be of label 0.
LEAST_QUALITY = 0.3


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its quality score, the predicted label, and whether the document was held out."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0
    documents = read_table(spark, tables_dir, "documents")
    score = quality.fit(documents, read_table(spark, tables_dir, "labels").where(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"), score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= LEAST_QUALITY).cast("int"))


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per language and source: its distance from every other source, and the terms it uses more than its language."""
    return divergence.diverging_terms(read_table(spark, tables_dir, "documents"))

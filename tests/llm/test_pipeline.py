"""The pipeline on a small folder of tables."""

import os

import corpus_pipeline


def test_stages_keep_clean_documents_and_columns(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    columns, kept = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns
        assert kept >= docs.count() > 0.8 * kept
        kept = docs.count()

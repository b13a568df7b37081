"""The corpus pipeline over the small tables and their dirty copy."""

import corpus_pipeline
from tests.conftest import table_dir


def test_stages_keep_columns_and_shrink(spark):
    folder = table_dir("odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    ids = {r["doc_id"] for r in docs.select("doc_id").collect()}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, folder), name)
        assert docs.columns == columns
        left = {r["doc_id"] for r in docs.select("doc_id").collect()}
        assert left and left <= ids
        ids = left
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert tokens.count() == docs.count()

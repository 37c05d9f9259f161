"""The stages of the corpus pipeline, each over the result of the one before."""

import corpus_pipeline
from tidemark.llm.storage import written


def test_stages_keep_the_columns_of_documents(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = written(stage(spark, docs, odd), "test-stage")
        assert docs.columns == columns, name
    assert docs.count() > 0


def test_run_returns_token_ids(spark, tiny):
    found = corpus_pipeline.run(spark, tiny)
    assert found.where("size(ids) != n_tokens or not matches_library").count() == 0
    assert found.count() > 100

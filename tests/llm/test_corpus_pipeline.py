"""The corpus stages, one after the other."""

import corpus_pipeline


def test_stages_keep_the_columns_and_clean_documents(spark, sf001):
    source = spark.read.parquet(f"{sf001}/documents.parquet")
    docs, ids = source, {r.doc_id for r in source.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf001).checkpoint()
        assert docs.dtypes == source.dtypes
        left = {r.doc_id for r in docs.select("doc_id").collect()}
        assert left <= ids and len(left) > 0.7 * len(ids), name
        assert docs.where("n_chars != length(text)").isEmpty()
        ids = left


def test_run_returns_the_mix(spark, sf0001):
    rows = corpus_pipeline.run(spark, sf0001).collect()
    assert rows and {"shard", "position", "doc_id", "text"} <= set(rows[0].asDict())

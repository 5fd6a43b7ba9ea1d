"""The stages from documents to packed sequences, on given tables and on odd rows."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_columns_and_drop_rows(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    counts, columns = [docs.count()], docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.written(stage(spark, docs, sf0001), "stage")
        assert docs.columns == columns, name
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[0] > counts[-1] > counts[0] // 2
    packed = corpus_pipeline.pack_sequences(spark, docs, sf0001)
    assert packed.select("doc_id").distinct().count() == docs.count()


def test_odd_documents(spark, docs, sf0001):
    given = docs.columns
    for _, stage in corpus_pipeline.STAGES[1:-1]:
        docs = stage(spark, docs, sf0001)
        assert docs.columns == given
    assert 0 < corpus_pipeline.pack_sequences(spark, docs, sf0001).count()

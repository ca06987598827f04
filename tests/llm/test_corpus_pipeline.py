from __future__ import annotations

import os

import corpus_pipeline


def test_stages_keep_clean_documents_and_their_columns(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    sizes = [docs.count()]
    current = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        current = stage(spark, current, sf001)
        assert current.columns == docs.columns and current.dtypes == docs.dtypes, name
        current = current.cache()
        sizes.append(current.count())
    assert sizes[1] > 0.8 * sizes[0] and sizes[2] > 0.8 * sizes[1] and sizes[3] == sizes[2] and sizes[4] > 0.7 * sizes[3]
    pieces = corpus_pipeline.STAGES[-1][1](spark, current, sf001)
    assert {r.doc_id for r in pieces.select("doc_id").distinct().collect()} == {r.doc_id for r in current.select("doc_id").collect()}

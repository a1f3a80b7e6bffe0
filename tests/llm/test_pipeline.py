"""The whole pipeline on the small tables."""

from __future__ import annotations

import corpus_pipeline
from sluice.sources.tables import read_table


def test_stages_pass_documents_on(spark, sf_tiny):
    docs = read_table(spark, sf_tiny, "documents")
    columns, before = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf_tiny).checkpoint()
        assert docs.columns == columns
        assert 0 < docs.count() <= before
        before = docs.count()
    packed = corpus_pipeline.run(spark, sf_tiny)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == {r.doc_id for r in docs.select("doc_id").collect()}

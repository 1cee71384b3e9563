"""The corpus pipeline from documents to token ids."""

from __future__ import annotations

import os

import corpus_pipeline
from tests.llm.conftest import document_table


def test_stages_hand_on_what_they_keep(spark, scratch, prose):
    # Made-up documents: near copies, a benchmark passage, junk, and one of its own.
    text = lambda seed: prose(seed, 80) + "."
    leaked = prose(50, 20)
    rows = [(1, text(1), "a"), (2, text(1), "b"), (3, f"{text(3)} {leaked}", "a"), (4, "$$$ " * 50, "b"), (5, text(5), "c"), (6, None, "a")]
    documents = document_table(spark, rows).select("doc_id", "text", "lang", "source", "n_chars")
    documents.write.parquet(os.path.join(scratch, "documents.parquet"))
    spark.createDataFrame([(1, leaked)], "item_id long, text string").write.parquet(os.path.join(scratch, "benchmark.parquet"))
    docs = documents
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
        assert docs.schema.simpleString() == documents.schema.simpleString(), name
    result = corpus_pipeline.run(spark, scratch).collect()
    assert sorted(r["doc_id"] for r in result) == [1, 5]
    assert all(r["decodes"] and r["n_tokens"] == len(r["ids"]) > 80 for r in result)

"""Language-model scores against counts made directly, and against plain single-word scores."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerflow.llm import language_model
from tests.llm.conftest import document_table

HELD_OUT = "crc32(string(doc_id)) % 7 = 2"


def sentences(n: int) -> list[str]:
    """Made-up texts in which a word mostly tells which one follows."""
    pick, texts = random.Random(1), []
    for _ in range(n):
        word, text = pick.randrange(50), []
        for _ in range(pick.randint(5, 60)):
            text.append(f"w{word}")
            word = (3 * word + 1) % 50 if pick.random() < 0.8 else pick.randrange(50)
        texts.append(" ".join(text))
    return texts


def test_counts_equal_a_direct_count(spark, odd_documents):
    rows = [*odd_documents, (20, "One TWO two É é", "a"), (21, "never seen elsewhere", "b")]
    found = language_model.document_scores(document_table(spark, rows), F.col("doc_id").isin(21, 2)).collect()
    tokens = [(i, [*(text or "").encode().lower().split(), None]) for i, text, _ in rows]
    count = Counter(t for i, ts in tokens if i not in (21, 2) for t in ts)
    total, types = sum(count.values()), len(count)
    expected = sorted(
        (str(i), i in (21, 2), len(ts), sum(count[t] > 0 for t in ts), total, round(sum(math.log10((count[t] + 1) / (total + types + 1)) for t in ts), 6))
        for i, ts in tokens
    )
    assert sorted((str(r["doc_id"]), *r[1:5], round(r["base_score"], 6)) for r in found) == expected
    assert all(r["score"] < 0 for r in found)
    assert language_model.document_scores(document_table(spark, rows).limit(0), F.expr(HELD_OUT)).count() == 0
    nothing_learned = language_model.document_scores(document_table(spark, rows), F.lit(True)).collect()
    assert len(nothing_learned) == len(rows) and all(math.isfinite(r["score"]) and r["n_known"] == 0 for r in nothing_learned)


def test_small_batches_and_parts_give_the_same_scores(spark, monkeypatch):
    documents = document_table(spark, [(i, text, "a") for i, text in enumerate(sentences(80))]).coalesce(2)
    scores = lambda: {r["doc_id"]: round(r["score"], 9) for r in language_model.document_scores(documents, F.expr(HELD_OUT)).collect()}
    whole = scores()
    monkeypatch.setattr(language_model, "BATCH_TOKENS", 100)
    monkeypatch.setattr(language_model, "PART_BYTES", 1000)
    monkeypatch.setattr(language_model, "BUCKET_BYTES", 3000)
    assert scores() == pytest.approx(whole)


def test_held_out_texts_are_predicted_better_than_by_single_words(spark):
    documents = document_table(spark, [(i, text, "a") for i, text in enumerate(sentences(600))])
    held = language_model.document_scores(documents, F.expr(HELD_OUT)).filter("held_out").agg(F.sum("score"), F.sum("base_score"), F.sum("n_tokens")).first()
    # the next word is known in four of five cases, so a token costs about 0.55 instead of 1.7 digits
    assert held[0] / held[2] > -0.75 and held[1] / held[2] < -1.5


def test_weights_follow_the_better_estimate():
    level = lambda share: int(language_model._levels(np.array([share]))[0])
    often, seldom = 8 << 16, 1 << 16
    cells = np.array([often | level(0.5) << 8 | level(0.01), seldom | 0 << 8 | level(0.01), seldom | level(1.0) << 8 | level(0.01)])
    weights = language_model.mixture_weights(cells, np.array([1000, 900, 100]), 1e-4)
    assert np.allclose(weights.sum(axis=1), 1) and (weights[1:] > 0).all()
    assert weights[8, 0] > 0.9 > 0.2 > weights[1, 0]
    assert weights[0, 0] == 0 and (weights[40] == weights[8]).all()

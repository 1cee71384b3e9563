"""Removal of repeated bytes and passages against direct implementations."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from ledgerflow.llm import passages, suffixes
from ledgerflow.llm.anchors import contested
from ledgerflow.llm.passages import repeated_passages
from ledgerflow.llm.suffixes import SuffixSorter, repeated_bytes
from tests.llm.conftest import document_table

LAST = 1 << 63


def digest(parts, gap=b""):
    return hashlib.sha256(gap.join(parts)).hexdigest()


def answers(found):
    rows = ((r["doc_id"], r["n_units"], sum(s["end"] - s["start"] for s in r["spans"]), r["kept_sha256"]) for r in found.collect())
    return Counter(rows)


@pytest.mark.parametrize("most", [suffixes.SORT_BYTES, 5_000, 0])  # all seeds sorted, common ones taken apart, or all
def test_repeated_bytes_equal_a_direct_search(spark, odd_documents, prose, most, monkeypatch):
    monkeypatch.setattr(suffixes, "SORT_BYTES", most)
    common = prose(60, 100)  # a passage that many different texts embed
    odd_documents = odd_documents + [(100 + i, f"{prose(100 + i, 70)} {common} {prose(200 + i, 70)}", "a") for i in range(30)]
    texts = [(i, (text or "").encode()) for i, text, _ in odd_documents]
    starts = Counter(text[i : i + 400] for _, text in texts for i in range(len(text) - 399))
    expected = Counter()
    for doc, text in texts:
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - 399):
            if starts[text[i : i + 400]] > 1:
                gone[i : i + 400] = True
        expected[doc, len(text), int(gone.sum()), digest([bytes(b for b, g in zip(text, gone, strict=True) if not g)])] += 1
    assert answers(repeated_bytes(document_table(spark, odd_documents))) == expected
    assert repeated_bytes(document_table(spark, odd_documents).limit(0)).count() == 0


def test_strings_are_dealt_by_seed_even_after_a_join_on_it(spark, capsys):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        strings = spark.range(100).selectExpr("id % 10 AS seed", "CAST(id AS STRING) AS run")
        suffixes._dealt_by_seed(contested(strings)).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "REPARTITION_BY_COL" in plan


@pytest.mark.parametrize("most", [passages.BUCKET_BYTES, 5_000, 0])  # all buckets sorted, large ones taken apart, or all
def test_repeated_passages_equal_a_direct_search(spark, odd_documents, prose, most, monkeypatch):
    monkeypatch.setattr(passages, "BUCKET_BYTES", most)
    common = prose(60, 100)  # a passage that many different texts embed
    odd_documents = odd_documents + [(100 + i, f"{prose(100 + i, 70)} {common} {prose(200 + i, 70)}", "a") for i in range(30)]
    texts = [(i, (text or "").encode().split()) for i, text, _ in odd_documents]
    first: dict = {}
    for doc, words in texts:
        for i in range(len(words) - 49):
            window = tuple(words[i : i + 50])
            first[window] = min(first.get(window, LAST), LAST if doc is None else doc)
    expected = Counter()
    for doc, words in texts:
        gone = set()
        for i in range(len(words) - 49):
            if first[tuple(words[i : i + 50])] < (LAST if doc is None else doc):
                gone.update(range(i, i + 50))
        expected[doc, len(words), len(gone), digest([w for i, w in enumerate(words) if i not in gone], b" ")] += 1
    assert answers(repeated_passages(document_table(spark, odd_documents))) == expected
    assert repeated_passages(document_table(spark, odd_documents).limit(0)).count() == 0


def test_suffixes_are_sorted_within_their_groups():
    pick = random.Random(5)
    text = bytes(pick.choices(b"ab", k=400))
    sorter, groups = SuffixSorter(text, 12), np.repeat([0, 1, 2], [300, 1, 80])
    suffixes = np.array(pick.sample(range(389), 381))
    order = sorter.sort(suffixes, groups)
    for group in range(3):
        own = [text[i : i + 12] for i in order[groups == group]]
        assert own == sorted(text[i : i + 12] for i in suffixes[groups == group])

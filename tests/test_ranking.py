"""Distributed positions and running sums against a brute-force computation in Python."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from ledgerflow.operators.ranking import top_k, with_positions


def test_positions_within_groups_with_a_hot_group(spark):
    # Made-up rows: one key holds most of them, one key is null.
    rnd = random.Random(7)
    rows = [("hot", i, rnd.randint(-50, 50)) for i in range(3000)]
    rows += [(f"k{j % 7}", 10_000 + j, rnd.randint(-50, 50)) for j in range(400)]
    rows += [(None, 20_000 + j, j) for j in range(25)]
    df = spark.createDataFrame(rows, "key string, seq long, v long")
    out = with_positions(
        df, [F.col("seq").asc()], "pos", running={"cum": F.col("v")}, partition_by=["key"], group_size_col="n"
    ).collect()
    assert len(out) == len(rows)
    expected = {}
    by_key: dict = {}
    for key, seq, v in sorted(rows, key=lambda r: ((r[0] is not None, r[0] or ""), r[1])):
        group = by_key.setdefault(key, [])
        group.append(v)
        expected[(key, seq)] = (len(group), sum(group))
    sizes = {k: len(g) for k, g in by_key.items()}
    for r in out:
        assert (r["pos"], r["cum"]) == expected[(r["key"], r["seq"])]
        assert r["n"] == sizes[r["key"]]


def test_global_positions_and_top_k(spark):
    rnd = random.Random(11)
    rows = [(i, rnd.randint(0, 20)) for i in range(2000)]
    df = spark.createDataFrame(rows, "id long, score long")
    order = [F.col("score").desc(), F.col("id").asc()]
    got = {r["id"]: r["position"] for r in with_positions(df, order).collect()}
    ranked = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert got == {r[0]: i + 1 for i, r in enumerate(ranked)}
    top = [(r["rank"], r["id"]) for r in top_k(df, order, 5).collect()]
    assert sorted(top) == [(i + 1, ranked[i][0]) for i in range(5)]

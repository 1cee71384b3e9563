"""Written outputs: CSV round trips, star tables, quarter replacement, upserts, typed loads, reruns."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators import warehouse
from ledgerflow.plans import outputs
from ledgerflow.schemas import CONSOLIDATED
from ledgerflow.sources import files
from tests.helpers import multiset


def test_csv_round_trip_keeps_rows(spark, scratch):
    # Made-up rows with commas, quotes, line breaks, accents, padding and nulls.
    rows = [
        ("1", 'A, "B"\nC ', "e1", "Seg", None, D("1.50"), True, dt.date(2024, 1, 1)),
        (None, "  SAÚDE  ", "e2", None, "SP", D("9999999999999.99"), False, None),
    ]
    df = spark.createDataFrame(rows, CONSOLIDATED)
    path = os.path.join(scratch, "out")
    files.write_gzip_csv(df, path)
    assert any(n.endswith(".csv.gz") for n in os.listdir(path))
    back = files.read_csv(spark, path, CONSOLIDATED)
    assert multiset(back.collect()) == multiset(df.collect())
    files.write_gzip_csv(df, path)
    assert files.read_csv(spark, path, CONSOLIDATED).count() == 2


def test_star_tables_and_refresh(spark, sf001, scratch):
    from ledgerflow.plans import inputs
    from ledgerflow.sources.tables import read_table

    paths = outputs.write_star_tables(inputs.entities(spark, sf001), inputs.consolidated(spark, sf001), scratch)
    facts = outputs.read_facts(spark, paths["expenses"])
    assert facts.count() == facts.select("id").distinct().count() == inputs.consolidated(spark, sf001).count()
    assert any(n.startswith("period=") for n in os.listdir(paths["expenses"]))
    loads = spark.read.parquet(paths["summary"]).select("loaded_at").distinct().count()
    assert loads == 1
    reg, led = read_table(spark, sf001, "registry_rows"), read_table(spark, sf001, "ledger_rows")
    first = {r[0]: r[1] for r in outputs.refresh_expense_warehouse(reg, led, scratch + "/wh").collect()}
    again = {r[0]: r[1] for r in outputs.refresh_expense_warehouse(reg, led, scratch + "/wh").collect()}
    assert first == again and first["consolidated"] == first["expenses"]
    empty = {r[0]: r[1] for r in outputs.refresh_expense_warehouse(reg, led.limit(0), scratch + "/empty").collect()}
    assert empty["consolidated"] == 0 and empty["entities"] == first["entities"]


def test_refresh_fails_without_registry(spark, sf001, scratch):
    from ledgerflow.sources.tables import read_table

    with pytest.raises(Exception):
        outputs.refresh_expense_warehouse(read_table(spark, scratch, "registry_rows"), read_table(spark, sf001, "ledger_rows"), scratch)


def test_quarter_replacement_is_idempotent(spark, scratch):
    q1, q2 = dt.date(2024, 1, 1), dt.date(2024, 4, 1)
    existing = spark.createDataFrame(
        [(1, "a", q1, D("1.00"), "x"), (2, "a", dt.date(2024, 5, 3), D("2.00"), "y"), (3, "b", None, D("3.00"), None)],
        "id bigint, registro_ans string, data_evento date, valor decimal(15,2), descricao_conta string",
    )
    new = spark.createDataFrame([("a", q2, D("5.00"), "n"), ("a", q2, D("5.00"), "n")], "entity_id string, period date, amount decimal(15,2), description string")
    table = os.path.join(scratch, "facts")
    first = outputs.merge_quarters(warehouse.warehouse_facts(existing), warehouse.ledger_facts(new), table)
    want = [("warehouse", "a", q1, D("1.00"), "x"), ("warehouse", "b", None, D("3.00"), None), ("ledger", "a", q2, D("5.00"), "n"), ("ledger", "a", q2, D("5.00"), "n")]
    assert multiset(first.collect()) == multiset(want)
    again = outputs.merge_quarters(warehouse.warehouse_facts(existing), warehouse.ledger_facts(new), table, initialize=False)
    assert multiset(again.collect()) == multiset(want)


def test_upsert_twice_is_the_same(spark, sf001, scratch):
    from ledgerflow.plans import inputs
    from ledgerflow.sources.tables import read_table

    path = os.path.join(scratch, "dim")
    files.write_parquet(warehouse.operators_as_entities(read_table(spark, sf001, "operators")), path)
    ents = inputs.entities(spark, sf001)
    once = multiset(outputs.upsert_dimension(ents, path).collect())
    twice = multiset(outputs.upsert_dimension(ents, path).collect())
    assert once == twice


def test_typed_load_fails_on_bad_row(spark, scratch):
    good = os.path.join(scratch, "good")
    os.makedirs(good)
    with open(os.path.join(good, "a.csv"), "w", encoding="utf-8") as f:
        f.write("registro_ans,data_evento,valor,descricao_conta\n001,2024-01-01,10.50,x\n,2024-04-01,,\n")
    table = os.path.join(scratch, "table")
    loaded = outputs.append_typed_csv(spark, good, table)
    assert multiset((r["registro_ans"], r["valor"]) for r in loaded.collect()) == multiset([(None, None), ("001", D("10.50"))])
    again = outputs.append_typed_csv(spark, good, table)
    assert again.select("id").distinct().count() == 4
    bad = os.path.join(scratch, "bad")
    os.makedirs(bad)
    with open(os.path.join(bad, "a.csv"), "w", encoding="utf-8") as f:
        f.write("registro_ans,data_evento,valor,descricao_conta\n001,not-a-date,10.50,x\n")
    with pytest.raises(Exception):
        outputs.append_typed_csv(spark, bad, table)
    assert spark.read.parquet(table).count() == 4


def test_csv_keeps_empty_text_apart_from_null(spark, scratch):
    rows = [(text, text, text, None, text, D("1.00"), True, None) for text in ("", None, " ", "x")]
    df = spark.createDataFrame(rows, CONSOLIDATED)
    for write in (files.write_csv, files.write_gzip_csv):
        write(df, os.path.join(scratch, "out"))
        assert multiset(files.read_csv(spark, os.path.join(scratch, "out"), CONSOLIDATED).collect()) == multiset(rows)
    files.write_csv(df.select("name", "amount"), os.path.join(scratch, "typed"))
    loaded = files.load_typed_csv(spark, os.path.join(scratch, "typed"), df.select("name", "amount").schema)
    assert multiset(loaded.select("name").collect()) == multiset([("",), (None,), (" ",), ("x",)])


def test_a_stopped_write_leaves_the_table_as_it_was(spark, scratch):
    path = os.path.join(scratch, "table")
    assert files.published(spark, path) == path
    files.publish(spark.range(5), path)
    broken = spark.range(100).select(F.when(F.col("id") > 90, F.raise_error(F.lit("stopped on purpose"))).otherwise(F.col("id")).cast("long").alias("id"))
    with pytest.raises(Exception, match="stopped on purpose"):
        files.publish(broken, path)
    assert spark.read.parquet(files.published(spark, path)).count() == 5
    files.publish(spark.range(7), path)
    assert spark.read.parquet(files.published(spark, path)).count() == 7


def test_a_partition_folder_gets_one_small_file(spark, scratch):
    path = os.path.join(scratch, "parts")
    files.write_parquet(spark.range(0, 800, numPartitions=8).select("id", (F.col("id") % 4).alias("part")), path, ["part"])
    assert [sum(n.endswith(".parquet") for n in os.listdir(os.path.join(path, f"part={i}"))) for i in range(4)] == [1] * 4


def test_ids_start_afresh_only_without_a_table(spark, scratch):
    from ledgerflow.sources.tables import stored_table

    assert stored_table(spark, os.path.join(scratch, "none")) is None
    os.makedirs(os.path.join(scratch, "broken"))
    with open(os.path.join(scratch, "broken", "a.parquet"), "w") as f:
        f.write("made up: not Parquet")
    with pytest.raises(Exception):
        stored_table(spark, os.path.join(scratch, "broken"))

"""The whole ledger job on small hand-checked files: dirty registry and ledger text in,
consolidated rows, summary and star-table queries out."""

from __future__ import annotations

from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators import analytics, ledger, reports, summary
from ledgerflow.sources import ledger_files
from tests.helpers import source_lines

# Made-up registry and ledger files for the test: a superseded row, an invalid tax ID,
# a null state, an operator named like the sentinel, namesakes and a blank key; ledgers
# with padded and unknown keys, a reversal, junk and zero amounts, a long and a short
# line, reordered lower-case headers and a file without an amount column.
REGISTRY = """Registro_Operadora;CNPJ; Razao_Social ;Modalidade;UF
000001;11222333000181;ALFA ANTIGA;Medicina de Grupo;SP
000002;11222333000182;BETA SAÚDE;Cooperativa Médica;RJ
000003;00000000000191;GAMA S.A.;Seguradora;SP
000004;00000000000604;DELTA;Autogestão;
000005;00000000001830;DESCONHECIDO;Filantropia;MG
000006;;GAMA S.A.;Seguradora;SP
 ;11222333000181;SEM CHAVE;Seguradora;SP
000001;11.222.333/0001-81;ALFA SAÚDE;Medicina de Grupo;SP"""

Q1 = """DATA;REG_ANS;CD_CONTA_CONTABIL;VL_SALDO_FINAL
2024-01-01;000001;41;1.000,00
2024-01-01; 000001 ;411;500,00
2024-01-01;000002;41;200,00
2024-01-01;000003;41;100,00
2024-01-01;999999;41;700,00
2024-01-01;000002;41;-50,00"""

Q2 = """DATA;REG_ANS;CD_CONTA_CONTABIL;VL_SALDO_FINAL
2024-04-01;000001;41;2.000,00
2024-04-01;000003;41;abc
2024-04-01;000004;41;300,00
2024-04-01;000005;41;900,00
2024-04-01;000006;41;400,00
2024-04-01;000001;41;9,99;extra
2024-04-01;000002"""

Q3 = """vl_saldo_final;reg_ans;data
3.000,00;000001;01/07/2024
50,00;000003;01/07/2024
0,00;000002;01/07/2024"""

Q4 = """DATA;REG_ANS
2024-10-01;000001"""


@pytest.fixture(scope="module")
def lines(spark):
    return source_lines(
        spark,
        {
            "x/operadoras_ativas/registry.csv": REGISTRY,
            "x/demonstracoes_contabeis/2024/1T2024.csv": Q1,
            "x/demonstracoes_contabeis/2024/2T2024.csv": Q2,
            "x/demonstracoes_contabeis/2024/3T2024.csv": Q3,
            "x/demonstracoes_contabeis/2024/4T2024.csv": Q4,
        },
    )


@pytest.fixture(scope="module")
def entities(lines):
    return ledger_files.load_registry_file(lines).cache()


@pytest.fixture(scope="module")
def consolidated(lines, entities):
    rows = ledger_files.load_ledger_files(lines)
    return ledger.consolidate(ledger.enrich_ledger_rows(rows, entities)).cache()


def test_file_status(lines):
    got = {r["path"].rsplit("/", 1)[1]: (r["status"], r["data_lines"], r["kept_lines"]) for r in ledger_files.ledger_file_status(lines).collect()}
    assert got == {
        "1T2024.csv": ("accepted", 6, 6),
        "2T2024.csv": ("accepted", 7, 6),
        "3T2024.csv": ("accepted", 3, 3),
        "4T2024.csv": ("skipped", 1, 0),
    }


def test_registry(entities):
    got = {r["entity_id"]: r for r in entities.collect()}
    assert set(got) == {"000001", "000002", "000003", "000004", "000005", "000006"}
    assert got["000001"]["name"] == "ALFA SAÚDE" and got["000001"]["tax_id_valid"]
    assert got["000004"]["state"] is None
    assert not got["000002"]["tax_id_valid"] and not got["000006"]["tax_id_valid"]


def test_consolidated(consolidated):
    rows = consolidated.collect()
    assert len(rows) == 9
    assert sum(r["amount"] for r in rows) == D("7550.00")
    invalid = {r["entity_id"] for r in rows if not r["tax_id_valid"]}
    assert invalid == {"000002", "000006"}
    assert {r["state"] for r in rows if r["entity_id"] == "000004"} == {None}


def test_summary(consolidated):
    got = [(r["name"], r["state"], r["total"], r["mean"], r["stddev"], r["position"]) for r in summary.expense_summary(consolidated).orderBy("position").collect()]
    assert got == [
        ("ALFA SAÚDE", "SP", D("6500.00"), D("1625.00"), D("1108.68"), 1),
        ("GAMA S.A.", "SP", D("550.00"), D("183.33"), D("189.30"), 2),
        ("BETA SAÚDE", "RJ", D("200.00"), D("200.00"), D("0.00"), 3),
    ]


def star(consolidated, entities):
    return consolidated, entities, analytics.LEDGER_FACTS, analytics.LEDGER_DIM


def test_growth(consolidated, entities):
    got = [(r["name"], r["first_total"], r["last_total"], r["growth_pct"]) for r in analytics.top_growth(*star(consolidated, entities)).orderBy("rank").collect()]
    assert got == [("ALFA SAÚDE", D("1500.00"), D("3000.00"), D("100.00")), ("GAMA S.A.", D("100.00"), D("50.00"), D("-50.00"))]


def test_state_distribution(consolidated, entities):
    got = [tuple(r)[1:] for r in analytics.state_distribution(*star(consolidated, entities)).orderBy("rank").collect()]
    assert got == [("SP", D("7050.00"), 3, D("2350.00")), (None, D("300.00"), 1, D("300.00")), ("RJ", D("200.00"), 1, D("200.00"))]


def test_above_mean(consolidated, entities):
    got = [tuple(r) for r in analytics.above_mean_entities(*star(consolidated, entities)).collect()]
    assert got == [(1, "ALFA SAÚDE", 3)]


def test_paging_and_search(consolidated):
    s = summary.expense_summary(consolidated)
    page = reports.list_entities(s, page=2, page_limit=1, search="saúde").collect()
    assert [(r["name"], r["matches"], r["pages_total"]) for r in page] == [("BETA SAÚDE", 2, 2)]
    assert reports.list_entities(s, page=3, page_limit=1, search="saúde").count() == 0
    meta = reports.page_metadata(s, page=3, page_limit=1, search="saúde").collect()
    assert [(r["matches"], r["pages_total"]) for r in meta] == [(2, 2)]
    none = reports.page_metadata(s, page=1, page_limit=10, search="saude").first()
    assert (none["matches"], none["pages_total"]) == (0, 0)
    with pytest.raises(ValueError):
        reports.list_entities(s, page=0)
    with pytest.raises(ValueError):
        reports.list_entities(s, page_limit=101)
    with pytest.raises(Exception):
        reports.list_entities(s, search="(").collect()


def test_statistics(consolidated):
    stats = reports.expense_statistics(summary.expense_summary(consolidated))
    got = [(r["rank"], r["state"], r["state_total"], r["grand_total"]) for r in stats.orderBy("rank").collect()]
    assert got == [(1, "SP", D("7050.00"), D("7250.00")), (2, "RJ", D("200.00"), D("7250.00"))]
    assert reports.state_totals_json(stats).first()[0] == '{"SP":7050.00,"RJ":200.00}'


def test_empty_summary_statistics(spark, consolidated):
    empty = summary.expense_summary(consolidated.filter(F.lit(False)))
    assert reports.expense_statistics(empty).count() == 0


def test_rejected_and_consolidated_cover_every_row(lines, entities):
    rows = ledger_files.load_ledger_files(lines).withColumnRenamed("path", "source_file")
    enriched = ledger.enrich_ledger_rows(rows, entities).withColumn("raw_amount", F.lit(None).cast("string"))
    kept = ledger.consolidate(enriched).count()
    dropped = ledger.rejected_ledger_rows(enriched).count()
    assert kept + dropped == rows.count()

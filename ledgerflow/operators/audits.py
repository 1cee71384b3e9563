"""Audits of the ledgers: what consolidation counts too high, what is missing, what the warehouse differs in.

Copies of a ledger line are recognised by its file and line number. All measures are grouped
sums that combine partially in each task, so an operator with a tenth of all lines costs its
group no more than others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions import cents, div_round_half_away, parse_balance_date, quarter_start, strip_ws
from ledgerflow.functions import sql_rules as _sql
from ledgerflow.operators.ledger import drop_unknown_entities, keep_positive
from ledgerflow.operators.registry import keyed_registry, latest_per_key

MONEY = "decimal(20,2)"

#: First digit of all expense accounts.
EXPENSE_CLASS = "4"
#: Total accounts for care costs and for premium revenue.
CARE_COSTS, PREMIUM_REVENUE = "41", "31"

#: An amount written with a decimal point, and one whose point parts thousands.
POINT_AMOUNT = r"^[+-]?[0-9]*\.[0-9]+$"
THOUSANDS_AMOUNT = r"^[+-]?[0-9]{1,3}\.[0-9]{3}$"


def _money(total: Column) -> Column:
    return F.coalesce(total, F.lit(0)).cast(MONEY)


def expense_overstatement_bridge(enriched: DataFrame) -> DataFrame:
    """What each operator's consolidated quarter total consists of.

    ``enriched`` comes from :func:`ledgerflow.operators.ledger.enrich_ledger_rows`. The total of
    a quarter is split into ``repeated`` (further copies of a line), ``other_accounts`` (accounts
    that aren't expenses, or missing), ``subtotals`` (expense accounts of which the same operator
    and quarter has a sub-account as well) and ``expenses``; the four add up to ``total``.

    Account codes form a hierarchy by their beginnings. Each distinct code is exploded into the
    codes above it, and one grouping tells which of those are in use themselves, so no accounts
    are compared in pairs.
    """
    kept = keep_positive(drop_unknown_entities(enriched))
    lines = kept.groupBy("source_file", "line_no", "entity_id", "period", "account", "amount").agg(F.count(F.lit(1)).alias("copies"))
    accounts = lines.groupBy("entity_id", "period", "account").agg(F.sum("amount").alias("once"), F.sum(F.col("amount") * F.col("copies")).alias("total"))
    expense = F.coalesce(F.startswith(F.col("account"), F.lit(EXPENSE_CLASS)), F.lit(False))
    above = F.transform(F.sequence(F.lit(1), F.length("account") - 1), lambda n: F.substring(F.col("account"), F.lit(1), n))
    own = F.struct(F.col("account").alias("code"), F.lit(False).alias("has_parts"), "once", "total")
    none = F.lit(None).cast(accounts.schema["once"].dataType), F.lit(None).cast(accounts.schema["total"].dataType)
    parents = F.transform(above, lambda code: F.struct(code.alias("code"), F.lit(True).alias("has_parts"), none[0].alias("once"), none[1].alias("total")))
    nodes = accounts.select("entity_id", "period", F.explode(F.when(expense & (F.length("account") > 1), F.concat(F.array(own), parents)).otherwise(F.array(own))).alias("node"))
    codes = nodes.groupBy("entity_id", "period", F.col("node.code").alias("account")).agg(
        F.max("node.has_parts").alias("has_parts"), F.sum("node.once").alias("once"), F.sum("node.total").alias("total")
    )
    part = lambda condition: _money(F.sum(F.when(condition, F.col("once"))))
    return codes.groupBy("entity_id", "period").agg(
        F.sum("total").cast(MONEY).alias("total"),
        _money(F.sum(F.col("total") - F.col("once"))).alias("repeated"),
        part(~expense).alias("other_accounts"),
        part(expense & F.col("has_parts")).alias("subtotals"),
        part(expense & ~F.col("has_parts")).alias("expenses"),
    ).filter("total IS NOT NULL")


def filing_gaps(registry_rows: DataFrame, typed: DataFrame) -> DataFrame:
    """Runs of successive quarters for which a registered operator filed no ledger rows.

    The calendar holds the quarters that any file covers. An operator is expected to file from
    the quarter of its registration on, or from the first one if that date is missing or can't
    be read. One row per run: entity_id, gap_start, gap_end, name, missing_quarters and whether
    the run is ``ongoing``, that is, lasts to the latest quarter.
    """
    operators = latest_per_key(keyed_registry(registry_rows), "entity_id", "row_seq", ["razao_social", "data_registro_ans"])
    calendar = typed.agg(F.sort_array(F.collect_set("period"))).scalar()
    filed = typed.groupBy("entity_id").agg(F.collect_set("period").alias("filed"))
    expected = operators.join(filed, "entity_id", "left").withColumn("since", quarter_start(parse_balance_date("data_registro_ans")))
    quarters = expected.select("entity_id", F.col("razao_social").alias("name"), "since", "filed", F.posexplode(calendar).alias("number", "quarter"))
    missing = quarters.filter(F.coalesce(F.col("quarter") >= F.col("since"), F.lit(True)) & ~F.coalesce(F.array_contains("filed", F.col("quarter")), F.lit(False)))
    # successive quarters keep the same distance to their rank
    rank = F.row_number().over(Window.partitionBy("entity_id").orderBy("number"))
    runs = missing.withColumn("run", F.col("number") - rank).groupBy("entity_id", "run")
    gaps = runs.agg(F.min("quarter").alias("gap_start"), F.max("quarter").alias("gap_end"), F.first("name").alias("name"), F.count(F.lit(1)).alias("missing_quarters"))
    return gaps.select("entity_id", "gap_start", "gap_end", "name", "missing_quarters", (F.col("gap_end") == F.element_at(calendar, -1)).alias("ongoing"))


def misread_amounts(enriched: DataFrame) -> DataFrame:
    """Consolidated rows whose amount has a decimal point, and what was likely meant.

    The amount rule takes every point for a thousands separator, so '1234.56' counts as
    123456.00. Forms such as '1.234' may well be thousands and are left out. Repeated rows stay.
    """
    text = strip_ws("raw_amount")
    rows = keep_positive(drop_unknown_entities(enriched)).filter(text.rlike(POINT_AMOUNT) & ~text.rlike(THOUSANDS_AMOUNT))
    rows = rows.withColumn("likely_amount", text.try_cast("decimal(15,2)"))
    return rows.select(
        "source_file", "line_no", "entity_id", "period", "raw_amount", "amount", "likely_amount",
        (F.col("amount") - F.col("likely_amount")).cast("decimal(15,2)").alias("excess"),
    )


def operator_loss_ratio(typed: DataFrame, entities: DataFrame) -> DataFrame:
    """Care costs as a share of premium revenue per operator and quarter.

    Both are total accounts, so their sub-accounts aren't added; copies of a line count once.
    ``loss_ratio_pct`` is null without revenue above zero.
    """
    rows = typed.filter(F.col("account").isin(CARE_COSTS, PREMIUM_REVENUE))
    lines = rows.select("source_file", "line_no", "entity_id", "period", "account", "amount").distinct()
    of = lambda account: _money(F.sum(F.when(F.col("account") == account, F.col("amount"))))
    totals = lines.groupBy("entity_id", "period").agg(of(CARE_COSTS).alias("care_costs"), of(PREMIUM_REVENUE).alias("revenue"))
    ratio = div_round_half_away(cents(F.col("care_costs")) * 100, cents(F.col("revenue"))).cast(MONEY)
    return totals.join(entities.select("entity_id", "name", "segment"), "entity_id").select(
        "entity_id", "period", "name", "segment", "care_costs", "revenue", ratio.alias("loss_ratio_pct")
    )


def reconcile_warehouse_quarters(expense_entries: DataFrame, consolidated: DataFrame) -> DataFrame:
    """Warehouse facts next to consolidated ledger rows, per operator, for the quarters both hold.

    Both sides go through one grouping, which keeps operators that only one side has and takes a
    missing key for a group of its own. ``status`` is 'equal', 'different', 'warehouse_only' or
    'ledger_only'.
    """
    facts = expense_entries.select(
        quarter_start("data_evento").alias("period"), strip_ws("registro_ans").alias("entity_id"), F.lit(True).alias("stored"), F.col("valor").alias("amount")
    )
    rows = facts.filter("period IS NOT NULL").unionByName(consolidated.select("period", "entity_id", F.lit(False).alias("stored"), "amount"))
    stored = F.col("stored")
    sides = rows.groupBy("period", "entity_id").agg(
        F.count_if(stored).alias("warehouse_count"),
        F.count_if(~stored).alias("ledger_count"),
        _money(F.sum(F.when(stored, F.col("amount")))).alias("warehouse_total"),
        _money(F.sum(F.when(~stored, F.col("amount")))).alias("ledger_total"),
    )
    shared = sides.groupBy("period").agg(F.max("warehouse_count").alias("w"), F.max("ledger_count").alias("l")).filter("w > 0 AND l > 0")
    difference = (F.col("ledger_total") - F.col("warehouse_total")).cast(MONEY)
    status = (
        F.when(F.col("ledger_count") == 0, "warehouse_only").when(F.col("warehouse_count") == 0, "ledger_only").when(difference == 0, "equal").otherwise("different")
    )
    return sides.join(shared.select("period"), "period").withColumns({"difference": difference, "status": status})


# ---- Reference SQL (DuckDB, over the input tables as views).

EXPENSE_OVERSTATEMENT_BRIDGE_SQL = _sql.ledger_ctes("consolidated") + """,
numbered AS (SELECT *, row_number() OVER (PARTITION BY source_file, line_no) AS copy FROM consolidated),
parts AS (
  SELECT entity_id, period, amount,
         CASE WHEN copy > 1 THEN 'repeated'
              WHEN account IS NULL OR NOT starts_with(account, '4') THEN 'other_accounts'
              WHEN EXISTS (SELECT 1 FROM consolidated s
                           WHERE s.entity_id = n.entity_id AND s.period IS NOT DISTINCT FROM n.period
                             AND length(s.account) > length(n.account) AND starts_with(s.account, n.account)) THEN 'subtotals'
              ELSE 'expenses' END AS part
  FROM numbered n)
SELECT entity_id, period, CAST(sum(amount) AS DECIMAL(20,2)) AS total,
       CAST(coalesce(sum(amount) FILTER (WHERE part = 'repeated'), 0) AS DECIMAL(20,2)) AS repeated,
       CAST(coalesce(sum(amount) FILTER (WHERE part = 'other_accounts'), 0) AS DECIMAL(20,2)) AS other_accounts,
       CAST(coalesce(sum(amount) FILTER (WHERE part = 'subtotals'), 0) AS DECIMAL(20,2)) AS subtotals,
       CAST(coalesce(sum(amount) FILTER (WHERE part = 'expenses'), 0) AS DECIMAL(20,2)) AS expenses
FROM parts GROUP BY entity_id, period"""

FILING_GAPS_SQL = _sql.ledger_ctes("typed") + f""",
registered AS (
  SELECT entity_id, razao_social AS name, date_trunc('quarter', {_sql.balance_date_sql('data_registro_ans')}) AS since
  FROM (SELECT *, {_sql.strip_sql('registro_ans')} AS entity_id FROM registry_rows) r
  WHERE entity_id <> '' QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY row_seq DESC) = 1),
quarters AS (SELECT period, row_number() OVER (ORDER BY period) AS number FROM (SELECT DISTINCT period FROM typed WHERE period IS NOT NULL) d),
missing AS (
  SELECT entity_id, name, period, number - row_number() OVER (PARTITION BY entity_id ORDER BY number) AS run
  FROM registered CROSS JOIN quarters
  WHERE (since IS NULL OR period >= since)
    AND NOT EXISTS (SELECT 1 FROM typed t WHERE t.entity_id = registered.entity_id AND t.period = quarters.period))
SELECT entity_id, min(period) AS gap_start, max(period) AS gap_end, any_value(name) AS name, count(*) AS missing_quarters,
       max(period) = (SELECT max(period) FROM quarters) AS ongoing
FROM missing GROUP BY entity_id, run"""

MISREAD_AMOUNTS_SQL = _sql.ledger_ctes("consolidated") + f""",
pointed AS (
  SELECT *, CAST({_sql.strip_sql('raw_amount')} AS DECIMAL(15,2)) AS likely_amount FROM consolidated
  WHERE regexp_full_match({_sql.strip_sql('raw_amount')}, '[+-]?[0-9]*\\.[0-9]+')
    AND NOT regexp_full_match({_sql.strip_sql('raw_amount')}, '[+-]?[0-9]{{1,3}}\\.[0-9]{{3}}'))
SELECT source_file, line_no, entity_id, period, raw_amount, amount, likely_amount, CAST(amount - likely_amount AS DECIMAL(15,2)) AS excess
FROM pointed"""

OPERATOR_LOSS_RATIO_SQL = _sql.ledger_ctes("typed") + f""",
totals AS (
  SELECT entity_id, period, CAST(coalesce(sum(amount) FILTER (WHERE account = '41'), 0) AS DECIMAL(20,2)) AS care_costs,
         CAST(coalesce(sum(amount) FILTER (WHERE account = '31'), 0) AS DECIMAL(20,2)) AS revenue
  FROM (SELECT * FROM typed WHERE account IN ('41', '31') QUALIFY row_number() OVER (PARTITION BY source_file, line_no) = 1) t
  GROUP BY entity_id, period)
SELECT entity_id, period, name, segment, care_costs, revenue, {_sql.div_round_sql('care_costs * 10000', 'revenue * 100')} AS loss_ratio_pct
FROM totals JOIN ops USING (entity_id)"""

RECONCILE_WAREHOUSE_QUARTERS_SQL = _sql.ledger_ctes("consolidated") + f""",
stored AS (
  SELECT CAST(date_trunc('quarter', data_evento) AS DATE) AS period, {_sql.strip_sql('registro_ans')} AS entity_id, count(*) AS n, coalesce(sum(valor), 0) AS total
  FROM expense_entries WHERE data_evento IS NOT NULL GROUP BY ALL),
fresh AS (SELECT period, entity_id, count(*) AS n, sum(amount) AS total FROM consolidated GROUP BY ALL),
both_sides AS (
  SELECT coalesce(s.period, f.period) AS period, coalesce(s.entity_id, f.entity_id) AS entity_id,
         coalesce(s.n, 0) AS warehouse_count, coalesce(f.n, 0) AS ledger_count,
         CAST(coalesce(s.total, 0) AS DECIMAL(20,2)) AS warehouse_total, CAST(coalesce(f.total, 0) AS DECIMAL(20,2)) AS ledger_total
  FROM stored s FULL JOIN fresh f ON s.period = f.period AND s.entity_id IS NOT DISTINCT FROM f.entity_id)
SELECT *, CAST(ledger_total - warehouse_total AS DECIMAL(20,2)) AS difference,
       CASE WHEN ledger_count = 0 THEN 'warehouse_only' WHEN warehouse_count = 0 THEN 'ledger_only'
            WHEN ledger_total = warehouse_total THEN 'equal' ELSE 'different' END AS status
FROM both_sides WHERE period IN (SELECT period FROM stored) AND period IN (SELECT period FROM fresh)"""

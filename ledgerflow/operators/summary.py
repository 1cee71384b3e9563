"""Expense statistics over consolidated ledger rows.

All aggregates here (sum, count, sample deviation, distinct count) combine partially
on the map side, so the hot operator's rows are pre-reduced in every task before the
shuffle and no single task receives a whole operator's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions import div_round_half_away, pct_change_round_half_away, strip_ws
from ledgerflow.operators.ranking import with_positions
from ledgerflow.session import checkpointed
from ledgerflow.functions import sql_rules as _sql

MONEY = "decimal(20,2)"


def group_stats(df: DataFrame, keys: list[str], value: str = "amount") -> DataFrame:
    """Sum, mean and sample deviation of ``value`` per group; null keys drop out.

    mean = total / rows rounded half away from zero to cents (exactly); stddev is the
    sample standard deviation rounded to cents, 0.00 for a one-row group.
    """
    present = df
    for k in keys:
        present = present.filter(F.col(k).isNotNull())
    grouped = present.groupBy(*keys).agg(
        F.sum(value).cast(MONEY).alias("total"),
        F.count(F.lit(1)).alias("_rows"),
        F.stddev_samp(value).alias("_sd"),
    )
    return grouped.select(
        *keys,
        "total",
        div_round_half_away(F.col("total"), F.col("_rows")).cast("decimal(15,2)").alias("mean"),
        F.round(F.coalesce(F.col("_sd"), F.lit(0.0)), 2).cast("decimal(15,2)").alias("stddev"),
    )


def expense_summary(consolidated: DataFrame) -> DataFrame:
    """Total, mean and deviation per (name, state), numbered by total descending.

    Rows with a null name or state drop out; namesakes in one state merge. position
    orders by total descending, then name and state ascending (code-point order).
    """
    stats = group_stats(consolidated, ["name", "state"])
    order = [F.col("total").desc_nulls_last(), F.col("name").asc(), F.col("state").asc()]
    return with_positions(stats, order).select("name", "state", "total", "mean", "stddev", "position")


def quarterly_expense_summary(consolidated: DataFrame) -> DataFrame:
    """Per operator: quarters with expenses, total, and mean and deviation over quarter totals."""
    per_quarter = consolidated.groupBy("entity_id", "period").agg(
        F.sum("amount").alias("q_total"), F.max("name").alias("name")
    )
    per_entity = per_quarter.groupBy("entity_id").agg(
        F.max("name").alias("name"),
        F.count(F.lit(1)).alias("quarters"),
        F.sum("q_total").cast(MONEY).alias("total"),
        F.stddev_samp("q_total").alias("_sd"),
    )
    return per_entity.select(
        "entity_id",
        "name",
        "quarters",
        "total",
        div_round_half_away(F.col("total"), F.col("quarters")).cast("decimal(15,2)").alias("quarterly_mean"),
        F.round(F.coalesce(F.col("_sd"), F.lit(0.0)), 2).cast("decimal(15,2)").alias("quarterly_stddev"),
    )


def state_quarter_totals(consolidated: DataFrame) -> DataFrame:
    """Consolidated total, rows and distinct operators per (state, period)."""
    return consolidated.groupBy("state", "period").agg(
        F.sum("amount").cast(MONEY).alias("total"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("entity_id").alias("entities"),
    )


def top_entities_by_state(consolidated: DataFrame, k: int = 5) -> DataFrame:
    """The k operators with the largest consolidated totals within each state.

    The filter on row_number lets Spark insert a partial per-task group limit before
    the shuffle, so a big state ships at most k candidates from each task.
    """
    per_entity = consolidated.groupBy("state", "entity_id").agg(
        F.sum("amount").cast(MONEY).alias("total"), F.max("name").alias("name")
    )
    w = Window.partitionBy("state").orderBy(F.col("total").desc_nulls_last(), F.col("entity_id").asc())
    return (
        per_entity.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("state", "rank", "entity_id", "name", "total")
    )


def invalid_tax_id_exposure(consolidated: DataFrame) -> DataFrame:
    """Consolidated rows and totals of operators whose tax ID fails validation."""
    return (
        consolidated.filter(~F.col("tax_id_valid"))
        .groupBy("entity_id")
        .agg(
            F.max("tax_id").alias("tax_id"),
            F.max("name").alias("name"),
            F.count(F.lit(1)).alias("rows"),
            F.sum("amount").cast(MONEY).alias("total"),
        )
    )



def operator_quarter_changes(consolidated: DataFrame) -> DataFrame:
    """Quarter-over-quarter change of each operator's consolidated expenses.

    Per (entity_id, period): the quarter total, the operator's previous quarter with
    rows and its total, the difference and the percent change (rounded half away from
    zero; null without a previous quarter or when the previous total is not positive).
    Totals are reduced per operator and quarter before the window, which is partitioned
    by operator and so holds at most one row per quarter.
    """
    per_quarter = (
        consolidated.filter(F.col("period").isNotNull())
        .groupBy("entity_id", "period")
        .agg(F.sum("amount").cast(MONEY).alias("total"), F.max("name").alias("name"))
    )
    w = Window.partitionBy("entity_id").orderBy("period")
    follows = F.add_months(F.lag("period").over(w), 3) == F.col("period")
    prev_total = F.when(follows, F.lag("total").over(w))
    return per_quarter.select(
        "entity_id",
        "name",
        "period",
        "total",
        F.when(follows, F.lag("period").over(w)).alias("previous_period"),
        prev_total.alias("previous_total"),
        (F.col("total") - prev_total).cast(MONEY).alias("change"),
        F.when(prev_total > 0, pct_change_round_half_away(prev_total, F.col("total"))).cast(MONEY).alias("change_pct"),
    )


def account_class_totals(consolidated: DataFrame) -> DataFrame:
    """Consolidated expenses per quarter and account class (first digit of the account code).

    Consolidation keeps every positive balance whatever its account (1/2 balance sheet,
    3 revenue, 4 expenses), so this shows how much of the consolidated total is real
    expense. A missing or blank account is its own (null) class.
    """
    code = strip_ws("account")
    account_class = F.when(code != "", F.substring(code, 1, 1))
    return (
        consolidated.withColumn("account_class", account_class)
        .groupBy("period", "account_class")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("entity_id").alias("entities"),
            F.sum("amount").cast(MONEY).alias("total"),
        )
    )



def state_segment_quarter_totals(consolidated: DataFrame) -> DataFrame:
    """Consolidated total, rows and distinct operators per (state, business type, period)."""
    return consolidated.groupBy("state", "segment", "period").agg(
        F.sum("amount").cast(MONEY).alias("total"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("entity_id").alias("entities"),
    )


def operator_expense_share(consolidated: DataFrame) -> DataFrame:
    """Each operator's consolidated total per (state, period) and its share of the state's total.

    Totals are reduced per operator first; the per-state totals (one row per state and
    quarter) join back on a null-safe key, so no window gathers a state in one task.
    """
    per_entity = consolidated.groupBy("state", "period", "entity_id").agg(
        F.sum("amount").cast(MONEY).alias("total"), F.max("name").alias("name")
    )
    per_state = per_entity.groupBy("state", "period").agg(F.sum("total").cast(MONEY).alias("state_total"))
    joined = per_entity.join(
        per_state.withColumnsRenamed({"state": "_s", "period": "_p"}),
        F.col("state").eqNullSafe(F.col("_s")) & F.col("period").eqNullSafe(F.col("_p")),
    )
    return joined.select(
        "state",
        "period",
        "entity_id",
        "name",
        "total",
        "state_total",
        (F.col("total").cast("double") / F.col("state_total").cast("double")).alias("share"),
    )


def _growth(totals: DataFrame, key: str) -> DataFrame:
    """First and last total and growth of each ``key``, from totals per key and period.

    first and last are the earliest and latest non-null periods of the whole table, which is
    small by now: one row per key and period. A key needs rows in both.
    """
    bounds = totals.agg(F.struct(F.min("period").alias("f"), F.max("period").alias("l"))).scalar()
    on_first, on_last = F.col("period") == bounds["f"], F.col("period") == bounds["l"]
    grown = totals.groupBy(key).agg(
        F.sum(F.when(on_first, F.col("total"))).cast(MONEY).alias("first_total"),
        F.sum(F.when(on_last, F.col("total"))).cast(MONEY).alias("last_total"),
        F.max(on_first).alias("_has_first"),
        F.max(on_last).alias("_has_last"),
    )
    growth = pct_change_round_half_away(F.col("first_total"), F.col("last_total")).cast(MONEY)
    return grown.filter("_has_first AND _has_last AND first_total > 0").select(key, "first_total", "last_total", growth.alias("growth_pct"))


def segment_growth(consolidated: DataFrame) -> DataFrame:
    """Growth of consolidated expenses per business type between the first and last quarter.

    A type needs rows in both quarters and a positive first total. growth_pct is rounded half
    away from zero once, on whole cents. Ranked by growth descending, then type.
    """
    totals = checkpointed(consolidated.groupBy("segment", "period").agg(F.sum("amount").alias("total")))
    order = [F.col("growth_pct").desc_nulls_last(), F.col("segment").asc_nulls_last()]
    return with_positions(_growth(totals, "segment"), order, "rank").select("rank", "segment", "first_total", "last_total", "growth_pct")


def state_growth(consolidated: DataFrame) -> DataFrame:
    """Growth of consolidated expenses per state between the first and last quarter.

    first_total and last_total cover all operators of the state; operators_both counts those with
    rows of that state in both quarters. A null state is a state of its own. Ranked by growth
    descending, then state.
    """
    per_operator = checkpointed(consolidated.groupBy("state", "period", "entity_id").agg(F.sum("amount").alias("total")))
    totals = per_operator.groupBy("state", "period").agg(F.sum("total").alias("total"))
    bounds = per_operator.agg(F.struct(F.min("period").alias("f"), F.max("period").alias("l"))).scalar()
    ends = per_operator.filter("entity_id IS NOT NULL").filter((F.col("period") == bounds["f"]) | (F.col("period") == bounds["l"]))
    spans = ends.groupBy("state", "entity_id").agg(((F.min("period") == bounds["f"]) & (F.max("period") == bounds["l"])).alias("both"))
    both = spans.groupBy(F.col("state").alias("_state")).agg(F.count_if("both").alias("operators_both"))
    grown = _growth(totals, "state").join(both, F.col("state").eqNullSafe(F.col("_state")), "left")
    grown = grown.withColumn("operators_both", F.coalesce("operators_both", F.lit(0).cast("long")))
    order = [F.col("growth_pct").desc_nulls_last(), F.col("state").asc_nulls_last()]
    return with_positions(grown, order, "rank").select("rank", "state", "first_total", "last_total", "growth_pct", "operators_both")


# ---- Reference SQL (DuckDB, over the input tables as views), one per summary query.

EXPENSE_SUMMARY_SQL = _sql.ledger_ctes("summary") + "\nSELECT name, state, total, mean, stddev, position FROM summary"

QUARTERLY_EXPENSE_SUMMARY_SQL = _sql.ledger_ctes("consolidated") + f""",
q AS (SELECT entity_id, period, sum(amount) AS q_total, max(name) AS name FROM consolidated GROUP BY entity_id, period),
e AS (SELECT entity_id, max(name) AS name, count(*) AS quarters, CAST(sum(q_total) AS DECIMAL(20,2)) AS total,
             stddev_samp(q_total) AS sd FROM q GROUP BY entity_id)
SELECT entity_id, name, quarters, total, {_sql.div_round_sql('total', 'quarters', 'DECIMAL(15,2)')} AS quarterly_mean,
       CAST(round(coalesce(sd, 0), 2) AS DECIMAL(15,2)) AS quarterly_stddev FROM e"""

STATE_QUARTER_TOTALS_SQL = _sql.ledger_ctes("consolidated") + """
SELECT state, period, CAST(sum(amount) AS DECIMAL(20,2)) AS total, count(*) AS rows, count(DISTINCT entity_id) AS entities
FROM consolidated GROUP BY state, period"""

TOP_ENTITIES_BY_STATE_SQL = _sql.ledger_ctes("consolidated") + """,
p AS (SELECT state, entity_id, CAST(sum(amount) AS DECIMAL(20,2)) AS total, max(name) AS name FROM consolidated GROUP BY state, entity_id),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY state ORDER BY total DESC NULLS LAST, entity_id) AS INTEGER) AS rank FROM p)
SELECT state, rank, entity_id, name, total FROM r WHERE rank <= 5"""

INVALID_TAX_ID_EXPOSURE_SQL = _sql.ledger_ctes("consolidated") + """
SELECT entity_id, max(tax_id) AS tax_id, max(name) AS name, count(*) AS rows, CAST(sum(amount) AS DECIMAL(20,2)) AS total
FROM consolidated WHERE NOT tax_id_valid GROUP BY entity_id"""

OPERATOR_QUARTER_CHANGES_SQL = _sql.ledger_ctes("consolidated") + f""",
q AS (SELECT entity_id, period, CAST(sum(amount) AS DECIMAL(20,2)) AS total, max(name) AS name
      FROM consolidated WHERE period IS NOT NULL GROUP BY entity_id, period),
l AS (SELECT q.*, p.period AS previous_period, p.total AS previous_total
      FROM q LEFT JOIN q p ON p.entity_id IS NOT DISTINCT FROM q.entity_id AND p.period + INTERVAL 3 MONTH = q.period)
SELECT entity_id, name, period, total, previous_period, previous_total,
       CAST(total - previous_total AS DECIMAL(20,2)) AS change,
       CASE WHEN previous_total > 0 THEN {_sql.pct_change_sql('previous_total', 'total')} END AS change_pct
FROM l"""

ACCOUNT_CLASS_TOTALS_SQL = _sql.ledger_ctes("consolidated") + f"""
SELECT period, CASE WHEN {_sql.strip_sql('account')} <> '' THEN substr({_sql.strip_sql('account')}, 1, 1) END AS account_class,
       count(*) AS rows, count(DISTINCT entity_id) AS entities, CAST(sum(amount) AS DECIMAL(20,2)) AS total
FROM consolidated GROUP BY 1, 2"""

STATE_SEGMENT_QUARTER_TOTALS_SQL = _sql.ledger_ctes("consolidated") + """
SELECT state, segment, period, CAST(sum(amount) AS DECIMAL(20,2)) AS total, count(*) AS rows, count(DISTINCT entity_id) AS entities
FROM consolidated GROUP BY state, segment, period"""

OPERATOR_EXPENSE_SHARE_SQL = _sql.ledger_ctes("consolidated") + """,
e AS (SELECT state, period, entity_id, CAST(sum(amount) AS DECIMAL(20,2)) AS total, max(name) AS name
      FROM consolidated GROUP BY state, period, entity_id),
s AS (SELECT state, period, CAST(sum(total) AS DECIMAL(20,2)) AS state_total FROM e GROUP BY state, period)
SELECT e.state, e.period, e.entity_id, e.name, e.total, s.state_total,
       CAST(e.total AS DOUBLE) / CAST(s.state_total AS DOUBLE) AS share
FROM e JOIN s ON e.state IS NOT DISTINCT FROM s.state AND e.period IS NOT DISTINCT FROM s.period"""

SEGMENT_GROWTH_SQL = _sql.ledger_ctes("consolidated") + f""",
b AS (SELECT min(period) AS f, max(period) AS l FROM consolidated),
g AS (SELECT c.segment, CAST(sum(CASE WHEN c.period = b.f THEN c.amount END) AS DECIMAL(20,2)) AS first_total,
             CAST(sum(CASE WHEN c.period = b.l THEN c.amount END) AS DECIMAL(20,2)) AS last_total,
             bool_or(c.period = b.f) AS hf, bool_or(c.period = b.l) AS hl
      FROM consolidated c, b WHERE c.period = b.f OR c.period = b.l GROUP BY c.segment),
q AS (SELECT segment, first_total, last_total, {_sql.pct_change_sql('first_total', 'last_total')} AS growth_pct
      FROM g WHERE hf AND hl AND first_total > 0)
SELECT CAST(row_number() OVER (ORDER BY growth_pct DESC NULLS LAST, segment ASC NULLS LAST) AS INTEGER) AS rank,
       segment, first_total, last_total, growth_pct FROM q"""

STATE_GROWTH_SQL = _sql.ledger_ctes("consolidated") + f""",
b AS (SELECT min(period) AS f, max(period) AS l FROM consolidated),
o AS (SELECT c.state, c.entity_id, bool_or(c.period = b.f) AND bool_or(c.period = b.l) AS both_ends
      FROM consolidated c, b GROUP BY c.state, c.entity_id),
n AS (SELECT state, count(entity_id) FILTER (both_ends) AS operators_both FROM o GROUP BY state),
g AS (SELECT c.state, CAST(sum(CASE WHEN c.period = b.f THEN c.amount END) AS DECIMAL(20,2)) AS first_total,
             CAST(sum(CASE WHEN c.period = b.l THEN c.amount END) AS DECIMAL(20,2)) AS last_total
      FROM consolidated c, b GROUP BY c.state),
q AS (SELECT g.state, first_total, last_total, {_sql.pct_change_sql('first_total', 'last_total')} AS growth_pct, operators_both
      FROM g JOIN n ON g.state IS NOT DISTINCT FROM n.state WHERE first_total > 0 AND last_total IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY growth_pct DESC NULLS LAST, state ASC NULLS LAST) AS INTEGER) AS rank,
       state, first_total, last_total, growth_pct, operators_both FROM q"""

"""Expense analytics over a star schema: a fact table of amounts per operator and date
joined to an operator dimension.

Every function takes the column names as parameters (defaults: the warehouse tables
``expense_entries`` and ``operators``), so the same code runs on the warehouse and on
the star tables written by the ledger job.

Scale notes: facts are always reduced per operator (and date) before they meet the
dimension, so joins see one row per operator, not one per fact, and the hot operator
is pre-aggregated inside every task. Dimension joins are plain equi-joins; Spark
broadcasts the dimension when its estimated size is under the broadcast threshold
and falls back to a shuffle join otherwise.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions import div_round_half_away, pct_change_round_half_away
from ledgerflow.operators.ranking import top_k, with_positions
from ledgerflow.functions import sql_rules as _sql

MONEY = "decimal(20,2)"


@dataclass(frozen=True)
class FactColumns:
    """Names of the fact table's key, date and amount columns."""

    key: str = "registro_ans"
    date: str = "data_evento"
    amount: str = "valor"


@dataclass(frozen=True)
class DimColumns:
    """Names of the dimension's key, legal name, state and business type columns."""

    key: str = "registro_ans"
    name: str = "razao_social"
    state: str = "uf"
    segment: str = "modalidade"


WAREHOUSE_FACTS = FactColumns()
WAREHOUSE_DIM = DimColumns()
LEDGER_FACTS = FactColumns(key="entity_id", date="period", amount="amount")
LEDGER_DIM = DimColumns(key="entity_id", name="name", state="state", segment="segment")


def _facts(facts: DataFrame, fc: FactColumns) -> DataFrame:
    return facts.select(
        F.col(fc.key).alias("entity_id"), F.col(fc.date).alias("event_date"), F.col(fc.amount).alias("amount")
    )


def _dim(dim: DataFrame, dc: DimColumns) -> DataFrame:
    return dim.select(
        F.col(dc.key).alias("entity_id"),
        F.col(dc.name).alias("name"),
        F.col(dc.state).alias("state"),
        F.col(dc.segment).alias("segment"),
    )


def entity_quarter_totals(facts: DataFrame, fc: FactColumns = WAREHOUSE_FACTS) -> DataFrame:
    """Sum and count of facts per exact (key, date); null key and null date form groups."""
    return (
        _facts(facts, fc)
        .groupBy("entity_id", "event_date")
        .agg(F.sum("amount").cast(MONEY).alias("total"), F.count(F.lit(1)).alias("facts"))
    )


def _date_means(totals: DataFrame) -> DataFrame:
    """Per date: number and sum of the non-null operator totals (one row per date)."""
    return (
        totals.filter(F.col("event_date").isNotNull() & F.col("total").isNotNull())
        .groupBy("event_date")
        .agg(F.count(F.lit(1)).alias("entity_totals"), F.sum("total").cast(MONEY).alias("sum_totals"))
    )


def quarter_mean_entity_total(facts: DataFrame, fc: FactColumns = WAREHOUSE_FACTS) -> DataFrame:
    """Per event date, the mean of the per-operator totals, rounded half away from zero."""
    means = _date_means(entity_quarter_totals(facts, fc))
    return means.withColumn(
        "mean_total", div_round_half_away(F.col("sum_totals"), F.col("entity_totals")).cast(MONEY)
    )


def _above_mean_totals(facts: DataFrame, fc: FactColumns) -> DataFrame:
    """(entity_id, event_date) totals strictly above their date's mean, compared exactly.

    total > sum / n is tested as total * n > sum, with no rounded mean. The per-date
    table has one row per date and joins back by broadcast; no window puts a whole
    date in one task.
    """
    totals = entity_quarter_totals(facts, fc).filter(F.col("event_date").isNotNull())
    means = _date_means(totals)
    return totals.join(F.broadcast(means), "event_date").filter(
        F.col("total") * F.col("entity_totals") > F.col("sum_totals")
    )


def above_mean_entities(
    facts: DataFrame,
    dim: DataFrame,
    fc: FactColumns = WAREHOUSE_FACTS,
    dc: DimColumns = WAREHOUSE_DIM,
    min_periods: int = 2,
) -> DataFrame:
    """Legal names whose totals beat their date's mean at least ``min_periods`` times.

    Namesakes add up; a null name is one group. Ranked by periods_above descending,
    then name ascending with null last.
    """
    above = _above_mean_totals(facts, fc)
    named = above.join(_dim(dim, dc), "entity_id")
    counts = named.groupBy("name").agg(F.count(F.lit(1)).alias("periods_above"))
    kept = counts.filter(F.col("periods_above") >= min_periods)
    order = [F.col("periods_above").desc(), F.col("name").asc_nulls_last()]
    return with_positions(kept, order, "rank").select("rank", "name", "periods_above")


def above_mean_by_entity(
    facts: DataFrame,
    dim: DataFrame,
    fc: FactColumns = WAREHOUSE_FACTS,
    dc: DimColumns = WAREHOUSE_DIM,
    min_periods: int = 2,
) -> DataFrame:
    """Operators (by key, namesakes apart) whose totals beat their date's mean at least twice."""
    above = _above_mean_totals(facts, fc)
    counts = above.groupBy("entity_id").agg(F.count(F.lit(1)).alias("periods_above"))
    named = counts.filter(F.col("periods_above") >= min_periods).join(_dim(dim, dc), "entity_id")
    order = [F.col("periods_above").desc(), F.col("entity_id").asc()]
    return with_positions(named, order, "rank").select("rank", "entity_id", "name", "periods_above")


def growth_first_last(
    facts: DataFrame, dim: DataFrame, fc: FactColumns = WAREHOUSE_FACTS, dc: DimColumns = WAREHOUSE_DIM
) -> DataFrame:
    """Per qualifying operator: totals on the global first and last dates and the growth.

    first and last are the minimum and maximum non-null date over all facts (a scalar
    subquery, computed once and inlined). Facts are filtered to those two dates and
    reduced per operator before the dimension join. An operator qualifies with facts
    on both dates, a dimension row and first_total > 0.
    """
    f = _facts(facts, fc)
    bounds = f.agg(F.struct(F.min("event_date").alias("first"), F.max("event_date").alias("last"))).scalar()
    first, last = bounds.getField("first"), bounds.getField("last")
    on_first = F.col("event_date") == first
    on_last = F.col("event_date") == last
    per_key = (
        f.filter(on_first | on_last)
        .groupBy("entity_id")
        .agg(
            F.sum(F.when(on_first, F.col("amount"))).cast(MONEY).alias("first_total"),
            F.sum(F.when(on_last, F.col("amount"))).cast(MONEY).alias("last_total"),
            F.max(on_first).alias("_has_first"),
            F.max(on_last).alias("_has_last"),
        )
        .filter(F.col("_has_first") & F.col("_has_last") & (F.col("first_total") > 0))
    )
    named = per_key.join(_dim(dim, dc).select("entity_id", "name"), "entity_id")
    return named.select(
        "entity_id",
        "name",
        "first_total",
        "last_total",
        pct_change_round_half_away(F.col("first_total"), F.col("last_total")).cast(MONEY).alias("growth_pct"),
    )


def growth_order() -> list:
    """Growth descending (null last), ties by entity_id ascending."""
    return [F.col("growth_pct").desc_nulls_last(), F.col("entity_id").asc()]
GROWTH_COLUMNS = ["rank", "entity_id", "name", "first_total", "last_total", "growth_pct"]


def top_growth(
    facts: DataFrame,
    dim: DataFrame,
    fc: FactColumns = WAREHOUSE_FACTS,
    dc: DimColumns = WAREHOUSE_DIM,
    k: int = 5,
) -> DataFrame:
    """Top ``k`` operators by percent change between the first and last dates."""
    return top_k(growth_first_last(facts, dim, fc, dc), growth_order(), k).select(*GROWTH_COLUMNS)


def growth_first_last_all(
    facts: DataFrame, dim: DataFrame, fc: FactColumns = WAREHOUSE_FACTS, dc: DimColumns = WAREHOUSE_DIM
) -> DataFrame:
    """Every qualifying operator's growth, fully ranked (the first k rows equal top_growth)."""
    return with_positions(growth_first_last(facts, dim, fc, dc), growth_order(), "rank").select(*GROWTH_COLUMNS)


def _state_groups(
    facts: DataFrame, dim: DataFrame, fc: FactColumns, dc: DimColumns, group: list[str]
) -> DataFrame:
    """Per group of dimension attributes: total, exact distinct operators, mean per operator.

    Facts are reduced to one row per operator first (map-side partial sums), so the
    dimension join and the distinct count work on operators, not on facts.
    """
    per_key = _facts(facts, fc).groupBy("entity_id").agg(F.sum("amount").alias("total"))
    joined = per_key.join(_dim(dim, dc), "entity_id")
    grouped = joined.groupBy(*group).agg(
        F.sum("total").cast(MONEY).alias("total"), F.count(F.lit(1)).alias("entity_count")
    )
    return grouped.withColumn(
        "mean_per_entity", div_round_half_away(F.col("total"), F.col("entity_count")).cast(MONEY)
    )


def state_distribution(
    facts: DataFrame,
    dim: DataFrame,
    fc: FactColumns = WAREHOUSE_FACTS,
    dc: DimColumns = WAREHOUSE_DIM,
    k: int = 5,
) -> DataFrame:
    """Top ``k`` states by total, with distinct operators having facts and the mean per operator."""
    groups = _state_groups(facts, dim, fc, dc, ["state"])
    order = [F.col("total").desc_nulls_last(), F.col("state").asc_nulls_last()]
    return top_k(groups, order, k).select("rank", "state", "total", "entity_count", "mean_per_entity")


def state_segment_distribution(
    facts: DataFrame, dim: DataFrame, fc: FactColumns = WAREHOUSE_FACTS, dc: DimColumns = WAREHOUSE_DIM
) -> DataFrame:
    """Total, distinct operators and mean per operator for every (state, business type)."""
    return _state_groups(facts, dim, fc, dc, ["state", "segment"]).select(
        "state", "segment", "total", "entity_count", "mean_per_entity"
    )


def approx_state_distribution(
    facts: DataFrame,
    dim: DataFrame,
    fc: FactColumns = WAREHOUSE_FACTS,
    dc: DimColumns = WAREHOUSE_DIM,
    rsd: float = 0.01,
) -> DataFrame:
    """Per-state exact total with a HyperLogLog++ estimate of distinct operators.

    For very large fact tables: facts join the dimension directly and one aggregation
    by state merges partial sums and sketches, with no per-operator shuffle. With
    rsd=0.01 the estimate stays well within 10% of the exact count.
    """
    joined = _facts(facts, fc).join(_dim(dim, dc).select("entity_id", "state"), "entity_id")
    grouped = joined.groupBy("state").agg(
        F.sum("amount").cast(MONEY).alias("total"),
        F.approx_count_distinct("entity_id", rsd).cast("double").alias("entity_count"),
    )
    return grouped.withColumn("mean_per_entity", F.col("total").cast("double") / F.col("entity_count"))


# ---- Reference SQL (DuckDB, over the warehouse tables as views), one per analytics query.

ENTITY_QUARTER_TOTALS_SQL = """
SELECT registro_ans AS entity_id, data_evento AS event_date, CAST(sum(valor) AS DECIMAL(20,2)) AS total, count(*) AS facts
FROM expense_entries GROUP BY registro_ans, data_evento"""

QUARTER_MEAN_ENTITY_TOTAL_SQL = f"""
WITH t AS (SELECT registro_ans, data_evento, sum(valor) AS total FROM expense_entries GROUP BY 1, 2),
m AS (SELECT data_evento AS event_date, count(total) AS entity_totals, CAST(sum(total) AS DECIMAL(20,2)) AS sum_totals
      FROM t WHERE data_evento IS NOT NULL AND total IS NOT NULL GROUP BY 1)
SELECT event_date, entity_totals, sum_totals, {_sql.div_round_sql('sum_totals', 'entity_totals')} AS mean_total FROM m"""

def growth_sql(facts: str, key: str, date: str, amount: str, dim: str, dim_key: str, name: str, k: int | None) -> str:
    """Reference SQL for the growth ranking over any fact/dimension pair."""
    limit = f" WHERE rank <= {k}" if k else ""
    return f"""
WITH b AS (SELECT min({date}) AS f, max({date}) AS l FROM {facts}),
per AS (SELECT e.{key} AS entity_id,
               CAST(sum(CASE WHEN e.{date} = b.f THEN e.{amount} END) AS DECIMAL(20,2)) AS first_total,
               CAST(sum(CASE WHEN e.{date} = b.l THEN e.{amount} END) AS DECIMAL(20,2)) AS last_total,
               bool_or(e.{date} = b.f) AS hf, bool_or(e.{date} = b.l) AS hl
        FROM {facts} e, b WHERE e.{date} = b.f OR e.{date} = b.l GROUP BY e.{key}),
q AS (SELECT p.entity_id, o.{name} AS name, p.first_total, p.last_total,
             {_sql.pct_change_sql('p.first_total', 'p.last_total')} AS growth_pct
      FROM per p JOIN {dim} o ON p.entity_id = o.{dim_key} WHERE hf AND hl AND first_total > 0),
r AS (SELECT CAST(row_number() OVER (ORDER BY growth_pct DESC NULLS LAST, entity_id) AS INTEGER) AS rank, * FROM q)
SELECT rank, entity_id, name, first_total, last_total, growth_pct FROM r{limit}"""


def state_distribution_sql(facts: str, key: str, amount: str, dim: str, dim_key: str, state: str, k: int = 5) -> str:
    """Reference SQL for the top-k state distribution over any fact/dimension pair."""
    return f"""
WITH j AS (SELECT o.{state} AS state, e.{key} AS entity_id, e.{amount} AS amount
           FROM {facts} e JOIN {dim} o ON e.{key} = o.{dim_key}),
g AS (SELECT state, CAST(sum(amount) AS DECIMAL(20,2)) AS total, count(DISTINCT entity_id) AS entity_count FROM j GROUP BY state),
r AS (SELECT CAST(row_number() OVER (ORDER BY total DESC NULLS LAST, state ASC NULLS LAST) AS INTEGER) AS rank, state, total,
             entity_count, {_sql.div_round_sql('total', 'entity_count')} AS mean_per_entity FROM g)
SELECT * FROM r WHERE rank <= {k}"""


def above_mean_sql(facts: str, key: str, date: str, amount: str, dim: str, dim_key: str, name: str, by_entity: bool = False) -> str:
    """Reference SQL for the above-the-date-mean counts over any fact/dimension pair."""
    base = f"""
WITH t AS (SELECT {key} AS entity_id, {date} AS d, sum({amount}) AS total FROM {facts}
           WHERE {date} IS NOT NULL GROUP BY 1, 2),
m AS (SELECT d, sum(total) AS s, count(total) AS n FROM t WHERE total IS NOT NULL GROUP BY 1),
a AS (SELECT t.entity_id FROM t JOIN m USING (d) WHERE t.total * m.n > m.s)"""
    if by_entity:
        return base + f""",
c AS (SELECT o.{dim_key} AS entity_id, o.{name} AS name, count(*) AS periods_above
      FROM a JOIN {dim} o ON a.entity_id = o.{dim_key} GROUP BY o.{dim_key}, o.{name} HAVING count(*) >= 2)
SELECT CAST(row_number() OVER (ORDER BY periods_above DESC, entity_id) AS INTEGER) AS rank, entity_id, name, periods_above FROM c"""
    return base + f""",
c AS (SELECT o.{name} AS name, count(*) AS periods_above FROM a JOIN {dim} o ON a.entity_id = o.{dim_key}
      GROUP BY o.{name} HAVING count(*) >= 2)
SELECT CAST(row_number() OVER (ORDER BY periods_above DESC, name ASC NULLS LAST) AS INTEGER) AS rank, name, periods_above FROM c"""


_WAREHOUSE = dict(facts="expense_entries", key="registro_ans", amount="valor", dim="operators", dim_key="registro_ans")

TOP_GROWTH_SQL = growth_sql(date="data_evento", name="razao_social", k=5, **_WAREHOUSE)
GROWTH_FIRST_LAST_ALL_SQL = growth_sql(date="data_evento", name="razao_social", k=None, **_WAREHOUSE)
STATE_DISTRIBUTION_SQL = state_distribution_sql(state="uf", **_WAREHOUSE)
ABOVE_MEAN_ENTITIES_SQL = above_mean_sql(date="data_evento", name="razao_social", **_WAREHOUSE)
ABOVE_MEAN_BY_ENTITY_SQL = above_mean_sql(date="data_evento", name="razao_social", by_entity=True, **_WAREHOUSE)

STATE_SEGMENT_DISTRIBUTION_SQL = f"""
WITH j AS (SELECT o.uf AS state, o.modalidade AS segment, e.registro_ans, e.valor
           FROM expense_entries e JOIN operators o ON e.registro_ans = o.registro_ans),
g AS (SELECT state, segment, CAST(sum(valor) AS DECIMAL(20,2)) AS total, count(DISTINCT registro_ans) AS entity_count
      FROM j GROUP BY state, segment)
SELECT state, segment, total, entity_count, {_sql.div_round_sql('total', 'entity_count')} AS mean_per_entity FROM g"""

# The same queries on the star tables written from the ledgers: facts are the
# consolidated rows, the dimension is the current registry.
_LEDGER = dict(facts="consolidated", key="entity_id", amount="amount", dim="ops", dim_key="entity_id")
TOP_GROWTH_FROM_LEDGERS_SQL = _sql.ledger_ctes("consolidated") + growth_sql(date="period", name="name", k=5, **_LEDGER).replace("\nWITH ", ",\n", 1)
STATE_DISTRIBUTION_FROM_LEDGERS_SQL = _sql.ledger_ctes("consolidated") + state_distribution_sql(state="state", **_LEDGER).replace("\nWITH ", ",\n", 1)
ABOVE_MEAN_FROM_LEDGERS_SQL = _sql.ledger_ctes("consolidated") + above_mean_sql(date="period", name="name", **_LEDGER).replace("\nWITH ", ",\n", 1)

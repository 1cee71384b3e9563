"""Jobs over the warehouse star schema: ``operators`` (dimension) and ``expense_entries`` (facts)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators import analytics, warehouse
from ledgerflow.plans.inputs import table


def _star(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return table(spark, tables_dir, "expense_entries"), table(spark, tables_dir, "operators")


def top_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top five operators by percent change between the fact table's first and last dates."""
    facts, dim = _star(spark, tables_dir)
    return analytics.top_growth(facts, dim)


def growth_first_last_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percent change between first and last dates for every qualifying operator, ranked."""
    facts, dim = _star(spark, tables_dir)
    return analytics.growth_first_last_all(facts, dim)


def state_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top five states by total expenses, with operator count and mean per operator."""
    facts, dim = _star(spark, tables_dir)
    return analytics.state_distribution(facts, dim)


def state_segment_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals, operator counts and mean per operator for every (state, business type)."""
    facts, dim = _star(spark, tables_dir)
    return analytics.state_segment_distribution(facts, dim)


def approx_state_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-state totals with an approximate distinct operator count."""
    facts, dim = _star(spark, tables_dir)
    return analytics.approx_state_distribution(facts, dim)


def above_mean_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legal names beating their quarter's mean operator total at least twice."""
    facts, dim = _star(spark, tables_dir)
    return analytics.above_mean_entities(facts, dim)


def above_mean_by_entity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Operators, by key, beating their quarter's mean operator total at least twice."""
    facts, dim = _star(spark, tables_dir)
    return analytics.above_mean_by_entity(facts, dim)


def entity_quarter_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum and count of facts per operator key and event date."""
    return analytics.entity_quarter_totals(table(spark, tables_dir, "expense_entries"))


def quarter_mean_entity_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event date, the mean of the per-operator totals."""
    return analytics.quarter_mean_entity_total(table(spark, tables_dir, "expense_entries"))


def audit_key_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Primary- and foreign-key violations in the warehouse tables."""
    facts, dim = _star(spark, tables_dir)
    return warehouse.audit_key_constraints(dim, facts)

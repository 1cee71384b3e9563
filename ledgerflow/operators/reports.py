"""Read-side reports over the expense summary: paging and search, dashboard totals,
currency text, JSON records and a Pareto view.

The summary has one row per (legal name, state), so these operate on a table the
size of the registry. Paging is an ordered top-k with an offset; totals are plain
aggregations; running totals use the distributed positions helper.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions import format_brl
from ledgerflow.functions import sql_rules as _sql
from ledgerflow.operators.ranking import with_positions

MONEY = "decimal(20,2)"
MAX_PAGE_LIMIT = 100


def validate_page(page: int, page_limit: int) -> None:
    """Reject a page below 1 or a page size outside 1-100."""
    if not isinstance(page, int) or page < 1:
        raise ValueError(f"page must be an integer >= 1, got {page!r}")
    if not isinstance(page_limit, int) or not 1 <= page_limit <= MAX_PAGE_LIMIT:
        raise ValueError(f"page_limit must be an integer in 1-{MAX_PAGE_LIMIT}, got {page_limit!r}")


def check_search_pattern(spark: SparkSession, search: str) -> None:
    """Fail early, with Spark's own (Java) regex engine, on an invalid search pattern."""
    spark.range(1).select(F.lit("").rlike("(?iu)" + search)).collect()


def search_by_name(summary: DataFrame, search: str | None, literal: bool = False) -> DataFrame:
    """Rows whose name matches ``search``: unanchored, case-insensitive over Unicode.

    'saúde' matches 'SAÚDE' but not 'SAUDE' (accents count); '.' is a wildcard unless
    ``literal``. An empty or absent term keeps every row.
    """
    if not search:
        return summary
    if literal:
        return summary.filter(F.lower(F.col("name")).contains(search.lower()))
    return summary.filter(F.col("name").rlike("(?iu)" + search))


def list_entities(
    summary: DataFrame, page: int = 1, page_limit: int = 10, search: str | None = None, literal: bool = False
) -> DataFrame:
    """One page of the (optionally searched) summary in position order, with its counts.

    Rows (page-1)*limit+1 .. page*limit of the kept rows; an empty page past the end.
    Each row carries matches, page, page_limit and pages_total = ceil(matches / limit).

    Without a search the summary's own positions number the rows, so a page is a range
    filter, however deep. With a search the kept rows are renumbered with distributed
    positions first; no task ever holds more than its share of the rows.
    """
    validate_page(page, page_limit)
    if search and not literal:
        check_search_pattern(summary.sparkSession, search)
    kept = search_by_name(summary, search, literal)
    matches = kept.agg(F.count(F.lit(1))).scalar()
    first = (page - 1) * page_limit + 1
    if search:
        numbered = with_positions(kept, [F.col("position").asc()], "_kept_position")
    else:
        numbered = kept.withColumn("_kept_position", F.col("position"))
    rows = numbered.filter(F.col("_kept_position").between(first, first + page_limit - 1))
    return rows.select(
        (F.col("_kept_position") - first + 1).cast("int").alias("row_number"),
        "name",
        "state",
        "total",
        "mean",
        "stddev",
        matches.alias("matches"),
        F.lit(page).alias("page"),
        F.lit(page_limit).alias("page_limit"),
        F.floor((matches + page_limit - 1) / page_limit).cast("long").alias("pages_total"),
    )


def page_metadata(
    summary: DataFrame, page: int = 1, page_limit: int = 10, search: str | None = None, literal: bool = False
) -> DataFrame:
    """The page's one-row metadata (matches, page, page_limit, pages_total), even for an empty page."""
    validate_page(page, page_limit)
    kept = search_by_name(summary, search, literal)
    return kept.agg(F.count(F.lit(1)).alias("matches")).select(
        "matches",
        F.lit(page).alias("page"),
        F.lit(page_limit).alias("page_limit"),
        F.floor((F.col("matches") + page_limit - 1) / page_limit).cast("long").alias("pages_total"),
    )


def expense_statistics(summary: DataFrame) -> DataFrame:
    """Grand total and the total per state, largest state first; no rows for an empty summary."""
    grand = summary.agg(F.coalesce(F.sum("total"), F.lit(0)).cast(MONEY)).scalar()
    per_state = summary.groupBy("state").agg(F.sum("total").cast(MONEY).alias("state_total"))
    order = [F.col("state_total").desc_nulls_last(), F.col("state").asc_nulls_last()]
    ranked = with_positions(per_state, order, "rank")
    return ranked.select("rank", "state", "state_total", grand.alias("grand_total"))


def state_totals_json(statistics: DataFrame) -> DataFrame:
    """State totals as one ordered JSON object, largest first: {"SP": 123.45, ...}.

    The object is bounded by the number of states; the entries are sorted by rank.
    """
    entries = F.array_sort(F.collect_list(F.struct("rank", "state", "state_total")))
    as_map = F.map_from_entries(F.transform(entries, lambda e: F.struct(e["state"], e["state_total"])))
    return statistics.agg(F.to_json(as_map).alias("state_totals"))


def state_chart_top10(statistics: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest states of :func:`expense_statistics`, for a bar chart."""
    return statistics.filter(F.col("rank") <= k).select("rank", "state", "state_total")


def formatted_summary_report(summary: DataFrame) -> DataFrame:
    """The summary with total and mean as Brazilian currency text ('R$ 1.234.567,50')."""
    return summary.select(
        "position",
        "name",
        "state",
        format_brl("total").alias("total_brl"),
        format_brl("mean").alias("mean_brl"),
    )


def json_records(summary: DataFrame) -> DataFrame:
    """One JSON object per summary row (name, state, total, mean, stddev), with its position."""
    return summary.select(
        "position", F.to_json(F.struct("name", "state", "total", "mean", "stddev")).alias("json")
    )


def pareto_summary(summary: DataFrame) -> DataFrame:
    """Summary in position order with the running total and its share of the grand total."""
    grand = summary.agg(F.sum("total")).scalar()
    running = with_positions(
        summary.select("position", "name", "state", "total"),
        [F.col("position").asc()],
        "_pos",
        running={"cumulative_total": F.col("total")},
    )
    return running.select(
        "position",
        "name",
        "state",
        "total",
        F.col("cumulative_total").cast(MONEY).alias("cumulative_total"),
        (F.col("cumulative_total").cast("double") / grand.cast("double")).alias("cumulative_share"),
    )


# ---- Reference SQL (DuckDB, over the raw tables as views), one per report over the summary.
_SUMMARY = _sql.ledger_ctes("summary")

_STATS = _SUMMARY + """,
st AS (SELECT state, CAST(sum(total) AS DECIMAL(20,2)) AS state_total FROM summary GROUP BY state),
ranked AS (SELECT CAST(row_number() OVER (ORDER BY state_total DESC NULLS LAST, state ASC NULLS LAST) AS INTEGER) AS rank,
                  state, state_total, (SELECT CAST(coalesce(sum(total), 0) AS DECIMAL(20,2)) FROM summary) AS grand_total FROM st)"""

EXPENSE_STATISTICS_SQL = _STATS + "\nSELECT rank, state, state_total, grand_total FROM ranked"

STATE_CHART_TOP10_SQL = _STATS + "\nSELECT rank, state, state_total FROM ranked WHERE rank <= 10"

LIST_ENTITIES_SQL = _SUMMARY + """
SELECT CAST(position AS INTEGER) AS row_number, name, state, total, mean, stddev,
       (SELECT count(*) FROM summary) AS matches, 1 AS page, 10 AS page_limit,
       CAST(ceil((SELECT count(*) FROM summary) / 10.0) AS BIGINT) AS pages_total
FROM summary WHERE position <= 10"""

FORMATTED_SUMMARY_REPORT_SQL = _SUMMARY + """
SELECT position, name, state,
       'R$ ' || translate(format('{:,.2f}', total), ',.', '.,') AS total_brl,
       'R$ ' || translate(format('{:,.2f}', mean), ',.', '.,') AS mean_brl
FROM summary"""

PARETO_SUMMARY_SQL = _SUMMARY + """
SELECT position, name, state, total,
       CAST(sum(total) OVER (ORDER BY position ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(20,2)) AS cumulative_total,
       CAST(sum(total) OVER (ORDER BY position ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE)
         / CAST(sum(total) OVER () AS DOUBLE) AS cumulative_share
FROM summary"""

SEARCH_ENTITIES_SQL = _sql.ledger_ctes("summary") + """
SELECT name, state, total, mean, stddev, position FROM summary
WHERE lower(name) LIKE '%saude%' OR lower(name) LIKE '%saúde%'"""

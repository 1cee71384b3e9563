"""The column rules of this package written as DuckDB SQL, for reference queries.

Each helper returns a SQL expression over the given SQL expression(s); they mirror
``strip_ws``, ``parse_amount``, ``is_valid_cnpj``, ``period_from_path``,
``parse_balance_date`` and ``div_round_half_away``.
"""

from __future__ import annotations

from ledgerflow.functions.amounts import NUMBER_PATTERN
from ledgerflow.functions.tax_id import FIRST_WEIGHTS, SECOND_WEIGHTS
from ledgerflow.functions.text import WHITESPACE


def strip_sql(expr: str) -> str:
    return f"trim({expr}, '{WHITESPACE}')"


def amount_sql(expr: str) -> str:
    n = f"replace(replace({strip_sql(expr)}, '.', ''), ',', '.')"
    pattern = NUMBER_PATTERN.strip("^$")
    return (
        f"(CASE WHEN regexp_full_match({n}, '{pattern}') "
        f"THEN coalesce(try_cast({n} AS DECIMAL(15,2)), 0::DECIMAL(15,2)) "
        f"ELSE 0::DECIMAL(15,2) END)"
    )


def _digit(d: str, pos: int) -> str:
    return f"(ascii(substr({d}, {pos}, 1)) - 48)"


def _check(d: str, weights: tuple[int, ...]) -> str:
    total = " + ".join(f"{_digit(d, i + 1)} * {w}" for i, w in enumerate(weights))
    return f"(CASE WHEN ({total}) % 11 < 2 THEN 0 ELSE 11 - ({total}) % 11 END)"


def cnpj_valid_sql(expr: str) -> str:
    d = f"regexp_replace(coalesce({expr}, ''), '[^0-9]', '', 'g')"
    return (
        f"coalesce(length({d}) = 14 AND {d} <> repeat(substr({d}, 1, 1), 14) "
        f"AND {_digit(d, 13)} = {_check(d, FIRST_WEIGHTS)} AND {_digit(d, 14)} = {_check(d, SECOND_WEIGHTS)}, false)"
    )


def period_sql(expr: str) -> str:
    pat = "^.*([1-4])T([0-9]{4})"
    return (
        f"(CASE WHEN regexp_matches({expr}, '{pat}') THEN "
        f"try_cast(regexp_extract({expr}, '{pat}', 2) || '-' || lpad(CAST(CAST(regexp_extract({expr}, '{pat}', 1) AS INT) * 3 - 2 AS VARCHAR), 2, '0') || '-01' AS DATE) END)"
    )


def balance_date_sql(expr: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN CAST(try_strptime({expr}, '%Y-%m-%d') AS DATE) "
        f"WHEN regexp_full_match({expr}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') THEN CAST(try_strptime({expr}, '%d/%m/%Y') AS DATE) END)"
    )


def div_round_sql(num: str, den: str, out: str = "DECIMAL(20,2)") -> str:
    """num / den rounded half away from zero to cents, exactly, with HUGEINT arithmetic."""
    n = f"CAST(({num}) * 100 AS HUGEINT)"
    d = f"CAST({den} AS HUGEINT)"
    q = f"(sign({n}) * ((2 * abs({n}) + {d}) // (2 * {d})))"
    return f"(CASE WHEN {d} > 0 THEN CAST(CAST({q} AS DECIMAL(38,2)) * 0.01 AS {out}) END)"


def pct_change_sql(first: str, last: str) -> str:
    """(last - first) / first * 100 rounded half away from zero to 2 places."""
    n = f"((CAST(({last}) * 100 AS HUGEINT) - CAST(({first}) * 100 AS HUGEINT)) * 10000)"
    d = f"CAST(({first}) * 100 AS HUGEINT)"
    q = f"(sign({n}) * ((2 * abs({n}) + {d}) // (2 * {d})))"
    return f"(CASE WHEN {d} > 0 THEN CAST(CAST({q} AS DECIMAL(38,2)) * 0.01 AS DECIMAL(20,2)) END)"


def current_operators_cte() -> str:
    """CTE 'ops': one current registry row per stripped key (last row_seq wins)."""
    key = strip_sql("registro_ans")
    return f"""ops AS (
  SELECT entity_id, cnpj AS tax_id, razao_social AS name, modalidade AS segment, uf AS state,
         {cnpj_valid_sql('cnpj')} AS tax_id_valid
  FROM (SELECT *, {key} AS entity_id,
               row_number() OVER (PARTITION BY {key} ORDER BY row_seq DESC) AS rn
        FROM registry_rows) r
  WHERE rn = 1 AND entity_id IS NOT NULL AND entity_id <> '')"""


def typed_ledger_cte() -> str:
    """CTE 'typed': every ledger row typed."""
    return f"""typed AS (
  SELECT source_file, line_no, {strip_sql('reg_ans')} AS entity_id, cd_conta_contabil AS account,
         {amount_sql('vl_saldo_final')} AS amount, {period_sql('source_file')} AS period,
         {balance_date_sql('data')} AS balance_date, vl_saldo_final AS raw_amount, descricao AS description
  FROM ledger_rows)"""


def enriched_cte() -> str:
    """CTE 'enriched' (needs 'typed' and 'ops'): left lookup with defaults for unknown keys."""
    return """enriched AS (
  SELECT t.source_file, t.line_no, t.entity_id, t.account, t.amount, t.period, t.balance_date,
         t.raw_amount, t.description, o.entity_id IS NOT NULL AS matched,
         CASE WHEN o.entity_id IS NOT NULL THEN o.tax_id ELSE '00000000000000' END AS tax_id,
         CASE WHEN o.entity_id IS NOT NULL THEN o.name ELSE 'DESCONHECIDO' END AS name,
         CASE WHEN o.entity_id IS NOT NULL THEN o.segment ELSE 'ND' END AS segment,
         CASE WHEN o.entity_id IS NOT NULL THEN o.state ELSE 'ND' END AS state,
         coalesce(o.tax_id_valid, false) AS tax_id_valid
  FROM typed t LEFT JOIN ops o ON t.entity_id = o.entity_id)"""


def consolidated_cte() -> str:
    """CTE 'consolidated' (needs 'enriched'): sentinel name dropped (null kept), amount > 0."""
    return """consolidated AS (
  SELECT * FROM enriched WHERE name IS DISTINCT FROM 'DESCONHECIDO' AND amount > 0)"""


def ledger_ctes(upto: str = "consolidated") -> str:
    parts = [current_operators_cte(), typed_ledger_cte()]
    if upto in ("enriched", "consolidated", "summary"):
        parts.append(enriched_cte())
    if upto in ("consolidated", "summary"):
        parts.append(consolidated_cte())
    if upto == "summary":
        parts.append(summary_cte())
    return "WITH " + ",\n".join(parts)


def summary_cte() -> str:
    """CTE 'summary' (needs 'consolidated'): stats per (name, state) with positions."""
    return f"""stats AS (
  SELECT name, state, CAST(sum(amount) AS DECIMAL(20,2)) AS total, count(*) AS n, stddev_samp(amount) AS sd
  FROM consolidated WHERE name IS NOT NULL AND state IS NOT NULL GROUP BY name, state),
summary AS (
  SELECT name, state, total, {div_round_sql('total', 'n', 'DECIMAL(15,2)')} AS mean,
         CAST(round(coalesce(sd, 0), 2) AS DECIMAL(15,2)) AS stddev,
         CAST(row_number() OVER (ORDER BY total DESC NULLS LAST, name, state) AS INTEGER) AS position
  FROM stats)"""

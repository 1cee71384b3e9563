"""Plan checks over every job: Python runs only where archives are unzipped, and every
window either has a partition key or runs over a bounded input (a top-k result or the
one-row-per-partition offsets table)."""

from __future__ import annotations

import contextlib
import io
import os
import re

import pytest

from ledgerflow.plans import downloads, ledgers, outputs, reports, steps, warehouse

JOBS = [
    getattr(module, name)
    for module in (warehouse, ledgers, outputs, reports, downloads, steps)
    for name in dir(module)
    if not name.startswith("_")
    and callable(getattr(module, name))
    and getattr(getattr(module, name), "__module__", "") == module.__name__
    and getattr(getattr(module, name), "__code__", None) is not None
    and getattr(module, name).__code__.co_varnames[:2] == ("spark", "tables_dir")
]
PYTHON_ALLOWED = {"archive_status", "discover_ledger_archives", "ingest_ledger_archives", "consolidate_latest_archives"}


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("extended")
    return buf.getvalue()


def window_specs(plan: str) -> list[str]:
    """The argument text of every windowspecdefinition(...) in a plan, nesting included."""
    specs = []
    start = plan.find("windowspecdefinition(")
    while start >= 0:
        i = start + len("windowspecdefinition(")
        depth = 1
        j = i
        while j < len(plan) and depth:
            depth += {"(": 1, ")": -1}.get(plan[j], 0)
            j += 1
        specs.append(plan[i : j - 1])
        start = plan.find("windowspecdefinition(", j)
    return specs


def unpartitioned_windows(plan: str) -> list[str]:
    """Window specs whose first argument is a sort order, i.e. with no partition key."""
    return [s for s in window_specs(plan) if re.match(r"[^,(]*(\([^)]*\))?[^,]*\b(ASC|DESC)\b", s)]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plan_shape(spark, data_root, job):
    df = job(spark, os.path.join(data_root, "sf0.001"))
    plan = plan_text(df)
    if job.__name__ not in PYTHON_ALLOWED:
        assert "MapInPandas" not in plan and "EvalPython" not in plan
    assert "BatchEvalPython" not in plan
    for spec in unpartitioned_windows(plan):
        bounded = spec.startswith("_part") or "TakeOrderedAndProject" in plan or "GlobalLimit" in plan
        assert bounded, spec

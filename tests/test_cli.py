"""The command line."""

from __future__ import annotations

import os

from ledgerflow.__main__ import main


def test_cli_writes_a_result(spark, sf001, scratch):
    out = os.path.join(scratch, "top_growth")
    main(["top_growth", "--tables", sf001, "--show", "0", "--output", out])
    rows = spark.read.parquet(out).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == [1, 2, 3, 4, 5]


def test_cli_finds_jobs_not_library_forms():
    from ledgerflow.__main__ import find_job

    assert find_job("write_star_tables").__name__ == "write_star_tables_job"
    assert find_job("refresh_expense_warehouse").__name__ == "refresh_expense_warehouse_job"
    assert find_job("latest_directories").__module__ == "ledgerflow.plans.steps"
    assert find_job("top_growth").__module__ == "ledgerflow.plans.warehouse"

"""Command line: run one job over a tables folder and show or save its result.

    python -m ledgerflow expense_summary --tables /data/ledgers --show 20
    python -m ledgerflow top_growth --tables /data/warehouse --output /shared/out/top_growth

Jobs that write tables put them below ``spark.checkpoint.dir``; pass --checkpoint-dir
when the cluster does not set it.
"""

from __future__ import annotations

import argparse

from ledgerflow.plans import downloads, ledgers, outputs, reports, steps, streams, warehouse
from ledgerflow.session import build_session

JOB_MODULES = (warehouse, ledgers, outputs, reports, downloads, streams, steps)


def _is_job(fn, module) -> bool:
    code = getattr(fn, "__code__", None)
    return (
        callable(fn)
        and getattr(fn, "__module__", "") == module.__name__
        and code is not None
        and code.co_varnames[:2] == ("spark", "tables_dir")
    )


def find_job(name: str):
    """The (spark, tables_dir) job called ``name`` (or ``name_job``) in the plans modules."""
    for candidate in (f"{name}_job", name):
        for module in JOB_MODULES:
            fn = getattr(module, candidate, None)
            if _is_job(fn, module):
                return fn
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ledgerflow", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="job name, e.g. consolidate_expenses, expense_summary, top_growth")
    parser.add_argument("--tables", required=True, help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default: from spark-submit")
    parser.add_argument("--checkpoint-dir", default=None, help="shared folder for checkpoints and written tables")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0: none)")
    parser.add_argument("--output", default=None, help="also write the result here as Parquet")
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    if args.checkpoint_dir and not spark.conf.get("spark.checkpoint.dir", None):
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    result = find_job(args.job)(spark, args.tables)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()

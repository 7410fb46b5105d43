"""Command line: run one job over a folder of tables and write its result.

    spark-submit --py-files ledgerlens.zip ledgerlens/cli.py \\
        monthly_gross_profit /data/erp --out /data/out/monthly_gross_profit

Without ``--out`` the first rows are printed.  ``--list`` names every job.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.plans import (
    booking,
    buying,
    checks,
    churn,
    collecting,
    customers,
    demand,
    inventory,
    jobs,
    models,
    purchasing,
    receivables,
    recommending,
    reconciliation,
    reports,
    sales,
    service,
    stockouts,
)
from ledgerlens.session import build_session
from ledgerlens.sources import extract
from ledgerlens.streaming import ledger, monthly_profit, order_history, stock, unpaid

Job = Callable[[SparkSession, str], DataFrame]


def available_jobs() -> dict[str, Job]:
    """Every job taking (spark, tables_dir), by name."""
    found: dict[str, Job] = {}
    for module in (booking, buying, checks, churn, collecting, customers, demand, inventory, jobs, models,
                   purchasing, receivables, recommending, reconciliation, reports, sales, service, stockouts,
                   extract, ledger, monthly_profit, order_history, stock, unpaid):
        for attr in dir(module):
            if attr.endswith("_job") and not attr.startswith("_"):
                found[attr[: -len("_job")]] = getattr(module, attr)
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ledgerlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name, for example monthly_gross_profit")
    parser.add_argument("tables_dir", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("--out", help="write the result here as Parquet (replacing it)")
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = available_jobs()
    if args.list:
        print("\n".join(registry))
        return 0
    if args.job not in registry or not args.tables_dir:
        parser.error(f"choose a job from: {', '.join(registry)} and give a tables folder")
    spark = build_session(app_name=f"ledgerlens-{args.job}")
    result = registry[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

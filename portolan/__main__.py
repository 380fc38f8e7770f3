"""Command line: build, validate or audit a warehouse, or run one job and write its result.

    spark-submit --py-files portolan.zip -m portolan build    RAW OUT
    spark-submit ... -m portolan validate OUT [--raise]
    spark-submit ... -m portolan audit    OUT
    spark-submit ... -m portolan run JOB  RAW OUT      (writes the job's result as new Parquet)
    spark-submit ... -m portolan jobs                  (lists the job names)
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from portolan.plans import analysis, arrivals, deliveries, incremental, linkage, loads, models, places, publish, quality, records

MODULES = (analysis, arrivals, deliveries, incremental, linkage, loads, models, places, publish, quality, records)


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every `run_<name>` function of the plan modules, by name."""
    found = {}
    for module in MODULES:
        for attr in dir(module):
            if attr.startswith("run_"):
                found[attr[len("run_"):]] = getattr(module, attr)
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="portolan", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    b = sub.add_parser("build", help="load the four raw sources into the nine warehouse tables")
    b.add_argument("raw")
    b.add_argument("out")
    v = sub.add_parser("validate", help="schema and emptiness checks of a built warehouse")
    v.add_argument("out")
    v.add_argument("--raise", dest="raise_on_failure", action="store_true")
    a = sub.add_parser("audit", help="row counts of every table folder under a warehouse root")
    a.add_argument("out")
    r = sub.add_parser("run", help="run one job over the raw sources and write its result to a new folder")
    r.add_argument("job")
    r.add_argument("raw")
    r.add_argument("out")
    sub.add_parser("jobs", help="list job names")
    args = parser.parse_args(argv)

    if args.command == "jobs":
        print("\n".join(sorted(jobs())))
        return 0
    spark = SparkSession.builder.appName(f"portolan-{args.command}").getOrCreate()
    if args.command == "build":
        loads.build_warehouse(spark, args.raw, args.out).show(truncate=False)
    elif args.command == "validate":
        report = quality.validate_warehouse(spark, args.out, args.raise_on_failure)
        report.show(truncate=False)
        return 0 if all(r.passed for r in report.collect()) else 1
    elif args.command == "audit":
        quality.audit_lake_tables(spark, args.out).show(truncate=False)
    elif args.command == "run":
        jobs()[args.job](spark, args.raw).write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())

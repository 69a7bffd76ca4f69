"""Command line: batch build, dry run and the refresh stream.

    python -m cashloom build   --tables DIR --out DIR
    python -m cashloom check   --tables DIR
    python -m cashloom refresh --tables DIR --csv-landing DIR --out DIR --checkpoint DIR [--continuous]

``--tables`` names the folder of the six input tables (for ``refresh`` only the
household and rule tables are read from it).  ``--csv-landing DIR`` reads the
exports from a landing folder of CSV files instead of the two export tables;
``refresh --landing DIR`` reads landed Parquet files.
Stored intermediates go under ``spark.checkpoint.dir``, which must name a
shared folder on a cluster.
"""

from __future__ import annotations

import argparse
import sys

from cashloom.plans import build
from cashloom.plans.ledger import LedgerPlan
from cashloom.session import build_session, new_work_dir
from cashloom.sources.csv_landing import read_landing
from cashloom.sources.tables import LedgerInputs
from cashloom.streaming.landing import csv_folder_stream
from cashloom.streaming.refresh import start_csv_refresh, start_refresh


def _inputs(spark, args) -> LedgerInputs:
    inputs = LedgerInputs.from_folder(spark, args.tables)
    if args.csv_landing:
        files, lines = read_landing(spark, args.csv_landing)
        inputs = inputs.replace(export_files=files, export_lines=lines)
    return inputs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cashloom")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("build", "check", "refresh"):
        p = sub.add_parser(name)
        p.add_argument("--tables", required=True)
        p.add_argument("--master")
        if name in ("build", "refresh"):
            p.add_argument("--out", required=True)
        if name != "refresh":
            p.add_argument("--csv-landing")
            p.add_argument("--strict-dates", action="store_true", help="fail on a Date no format can read")
        else:
            landing = p.add_mutually_exclusive_group(required=True)
            landing.add_argument("--landing")
            landing.add_argument("--csv-landing")
            p.add_argument("--checkpoint", required=True)
            p.add_argument("--continuous", action="store_true")
    args = parser.parse_args(argv)
    spark = build_session(args.master)

    if args.command == "build":
        plan = LedgerPlan(
            spark, _inputs(spark, args), work_dir=new_work_dir(spark, "ledger"), strict_dates=args.strict_dates
        )
        sizes = build.build_reports(plan, args.out)
        missing = build.households_without_snapshot(plan).count()
        print(f"wrote {sizes.count()} result sizes; households without a qualifying export: {missing}")
        build.stage_counts(plan).where("empty_scope").show(truncate=False)
    elif args.command == "check":
        plan = LedgerPlan(spark, _inputs(spark, args), work_dir=None, strict_dates=args.strict_dates)
        build.check_run(plan).show(truncate=False)
    else:
        rules = LedgerInputs.from_folder(spark, args.tables)
        settings = (rules, args.out, args.checkpoint, build.report_tables, not args.continuous)
        if args.csv_landing:
            query = start_csv_refresh(csv_folder_stream(spark, args.csv_landing), *settings)
        else:
            query = start_refresh(spark, args.landing, *settings)
        query.awaitTermination()
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())

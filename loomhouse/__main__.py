"""Command line: run a warehouse load or write a report.

    python -m loomhouse load --sources DIR --warehouse DIR [--initial DIR] [--run-ts ISO]
    python -m loomhouse report --tables DIR --out DIR [--as-of YYYY-MM-DD]

``load`` reads the six source tables under ``--sources`` and the newest
complete warehouse version under ``--warehouse`` (or, before the first run,
the warehouse tables under ``--initial``), and writes a new version.
"""

from __future__ import annotations

import argparse
from datetime import date, datetime

from loomhouse.functions import run_clock
from loomhouse.plans.load import run_load
from loomhouse.plans.report import craftsman_monthly_report_job
from loomhouse.schemas import WAREHOUSE_SCHEMAS
from loomhouse.session import build_session
from loomhouse.sources.store import ROOT_CONF, WarehouseStore
from loomhouse.sources.tables import Tables, table_path


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="loomhouse")
    sub = parser.add_subparsers(dest="command", required=True)
    load = sub.add_parser("load", help="load the sources into a new warehouse version")
    load.add_argument("--sources", required=True)
    load.add_argument("--warehouse", required=True)
    load.add_argument("--initial", help="warehouse tables that precede the first run")
    load.add_argument("--run-ts", help="load stamp, ISO 8601 (default: now)")
    load.add_argument("--null-safe", action="store_true", help="match NULL keys, and count changes to or from NULL")
    load.add_argument("--strict-new-keys", action="store_true", help="reject new keys with several candidates")
    report = sub.add_parser("report", help="compute the monthly report")
    report.add_argument("--tables", required=True)
    report.add_argument("--as-of", help="age reference date (default: today, UTC)")
    report.add_argument("--out", required=True, help="write the report as Parquet here")
    args = parser.parse_args(argv)

    spark = build_session()
    if args.command == "load":
        if not spark.conf.get(ROOT_CONF, None) and not spark.conf.get("spark.checkpoint.dir", None):
            # Intermediate tables go beside the warehouse unless a shared folder is set.
            spark.conf.set(ROOT_CONF, args.warehouse.rstrip("/") + "/_scratch")
        run_ts, as_of = run_clock(spark, datetime.fromisoformat(args.run_ts) if args.run_ts else None)
        initial = ({n: table_path(args.initial, n) for n in WAREHOUSE_SCHEMAS} if args.initial else None)
        store = WarehouseStore(spark, args.warehouse, initial)
        paths = run_load(spark, Tables.at(spark, args.sources), store, run_ts, as_of,
                         null_safe=args.null_safe, strict_new_keys=args.strict_new_keys)
        for table, path in sorted(paths.items()):
            print(f"{table}\t{path}")
    else:
        as_of = date.fromisoformat(args.as_of) if args.as_of else None
        df = craftsman_monthly_report_job(spark, args.tables, as_of)
        df.write.parquet(args.out)
    spark.stop()


if __name__ == "__main__":
    main()

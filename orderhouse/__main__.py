"""Command line: load landed exports into a stored warehouse.

    python -m orderhouse refresh LANDING_FOLDER WAREHOUSE_FOLDER [--csv]
    python -m orderhouse compact WAREHOUSE_FOLDER

``LANDING_FOLDER`` holds ``feed_manifest`` and the three feed tables as
Parquet or, with ``--csv``, one folder of CSV files per export, named by
its date. Exports already recorded as complete in ``WAREHOUSE_FOLDER`` are
skipped, so rerunning after new exports land loads just those, and
rerunning after a failure resumes where the load stopped. Prints one line
per run. If runs failed or left a broken mart, the command ends with an error
that names each one's export, file or table, rule and number of rows.
``compact`` folds the stored changes into whole tables.
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import SparkSession

from orderhouse.plans.runner import WarehouseRunner, failures
from orderhouse.schemas import WAREHOUSE_TABLES
from orderhouse.sources.csv_files import read_csv_landing
from orderhouse.sources.feeds import read_landing
from orderhouse.sources.tables import TableStore


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="orderhouse")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="run every landed export not yet loaded")
    refresh.add_argument("landing")
    refresh.add_argument("warehouse")
    refresh.add_argument("--csv", action="store_true", help="the landing folder holds CSV files")
    compact = sub.add_parser("compact", help="fold stored changes into whole tables")
    compact.add_argument("warehouse")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("orderhouse-refresh").getOrCreate()
    if args.command == "compact":
        store = TableStore(spark, args.warehouse)
        for spec in WAREHOUSE_TABLES:
            store.compact(spec)
        return
    landing = (read_csv_landing if args.csv else read_landing)(spark, args.landing)
    records = WarehouseRunner(spark, args.warehouse, landing).run_all()
    for record in records:
        print(json.dumps(record.as_dict(), sort_keys=True))
    if failures(records):
        raise SystemExit("\n".join(failures(records)))


if __name__ == "__main__":
    main()

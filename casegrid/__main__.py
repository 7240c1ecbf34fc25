"""Command line entry point for scheduled runs.

    python -m casegrid daily --sources DIR --work DIR --date YYYY-MM-DD
    python -m casegrid daily --jdbc-url URL --jdbc-property user=... --work DIR --date YYYY-MM-DD
    python -m casegrid backfill --sources DIR --warehouse DIR --from D1 --to D2 --run NAME
    python -m casegrid reload --sources DIR --warehouse DIR

``--sources`` is a folder of ``<table>.parquet`` sources (for example the
landed copy of the operational database); ``--work``/``--warehouse`` should be
shared storage on a cluster. Spark settings come from spark-submit.
"""

from __future__ import annotations

import argparse
import datetime as dt

from casegrid.session import build_session
from casegrid.sources.schemas import OPERATIONAL_TABLES
from casegrid.sources.tables import read_jdbc_sources, read_tables


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="casegrid")
    sub = parser.add_subparsers(dest="command", required=True)
    daily_p = sub.add_parser("daily", help="the daily run for one date")
    source = daily_p.add_mutually_exclusive_group(required=True)
    source.add_argument("--sources", help="folder of <table>.parquet sources")
    source.add_argument("--jdbc-url", help="read the sources from the operational database")
    daily_p.add_argument("--jdbc-property", action="append", default=[], metavar="KEY=VALUE",
                         help="JDBC connection property (driver, user, ...), repeatable")
    daily_p.add_argument("--jdbc-slices", type=int, default=64)
    daily_p.add_argument("--work", required=True)
    daily_p.add_argument("--date", default=dt.date.today().isoformat())
    daily_p.add_argument("--invalid-phones", choices=["drop", "fail"], default="drop")
    daily_p.add_argument("--no-landing", action="store_true",
                         help="the sources are an immutable snapshot; do not copy them first")
    back_p = sub.add_parser("backfill", help="dimension loads for a date range")
    back_p.add_argument("--sources", required=True)
    back_p.add_argument("--warehouse", required=True)
    back_p.add_argument("--from", dest="first", required=True)
    back_p.add_argument("--to", dest="last", required=True)
    back_p.add_argument("--run", required=True, help="name of the backfill; a restart under it resumes")
    reload_p = sub.add_parser("reload", help="load every day of the dimensions again with strict checks")
    reload_p.add_argument("--sources", required=True)
    reload_p.add_argument("--warehouse", required=True)
    args = parser.parse_args(argv)

    from casegrid.plans import daily

    spark = build_session(app_name=f"casegrid-{args.command}")
    if getattr(args, "jdbc_url", None):
        props = dict(p.split("=", 1) for p in args.jdbc_property)
        tables = read_jdbc_sources(spark, args.jdbc_url, props, args.jdbc_slices)
    else:
        tables = read_tables(spark, args.sources, OPERATIONAL_TABLES)
    if args.command == "daily":
        report = daily.daily_load(spark, tables, args.work, args.date, args.invalid_phones,
                                  land=not args.no_landing, raise_rejections=True)
    elif args.command == "backfill":
        report = daily.day_range_backfill(spark, tables, args.warehouse, args.first, args.last, args.run)
    else:
        report = daily.warehouse_reload(spark, tables, args.warehouse, raise_rejections=True)
    for row in report.collect():
        print("\t".join(str(v) for v in row))


if __name__ == "__main__":
    main()

"""Command line: run the daily jobs or write out a named query.

    python -m scarcity daily-run  --tables DIR --store DIR [--run-date YYYY-MM-DD]
    python -m scarcity backfill   --tables DIR --store DIR [--reload YYYY-MM-DD ...]
    python -m scarcity alerts     --tables DIR --store DIR [--as-of YYYY-MM-DD]
    python -m scarcity query NAME --tables DIR --out DIR [--format parquet|csv]
    python -m scarcity sql STATEMENT  --tables DIR [--store DIR]

``--tables`` is a folder holding ``medical_products.parquet``, ``alert_log.parquet``,
``archive_rows.parquet`` and ``listing_pages.parquet``. ``--store`` is where the history,
alert log and CSV archive are written; the folder's history and alert log are read as its
base and never modified. Run it with ``spark-submit`` on a cluster, where the session's
``spark.checkpoint.dir`` must name a shared folder.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from scarcity import labels
from scarcity.plans import jobs, queries
from scarcity.plans.store import ShortageStore
from scarcity.session import build_session
from scarcity.sources import tables


def _date(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def _store(spark, args) -> ShortageStore:
    return ShortageStore(spark, args.store,
                         base_history=tables.table_path(args.tables, labels.HISTORY_TABLE),
                         base_alerts=tables.table_path(args.tables, labels.ALERT_TABLE))


def _named_queries() -> dict:
    named = {n: f for n, f in vars(queries).items()
             if callable(f) and not n.startswith("_") and getattr(f, "__module__", "") == queries.__name__}
    for n in ("run_daily_ingest", "backfill_archive", "daily_alert_run", "append_alerts", "append_snapshots",
              "write_snapshot_csv", "fill_row_defaults", "read_snapshot_csv", "validate_archive_rows",
              "catch_up_history", "csv_files_to_archive"):
        named[n] = getattr(jobs, n)
    return named


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="scarcity", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    daily = sub.add_parser("daily-run", help="extract, archive, load and alert for one fetch date")
    daily.add_argument("--run-date", type=_date)
    backfill = sub.add_parser("backfill", help="load the CSV archive into the history")
    backfill.add_argument("--reload", type=_date, nargs="*", default=None)
    alerts = sub.add_parser("alerts", help="raise and store one date's alerts")
    alerts.add_argument("--as-of", type=_date)
    for p in (daily, backfill, alerts):
        p.add_argument("--tables", required=True)
        p.add_argument("--store", required=True)
    query = sub.add_parser("query", help="write a named query's result")
    query.add_argument("name", choices=sorted(_named_queries()))
    query.add_argument("--tables", required=True)
    query.add_argument("--out", required=True)
    query.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    statement = sub.add_parser("sql", help="run a statement over medical_products and alert_log")
    statement.add_argument("statement")
    statement.add_argument("--tables", required=True)
    statement.add_argument("--store", help="a store of earlier runs to read as well")
    args = parser.parse_args(argv)

    spark = build_session()
    if args.command == "daily-run":
        result = jobs.run_daily_ingest_on(_store(spark, args), tables.listing_pages(spark, args.tables), args.run_date)
    elif args.command == "backfill":
        result = jobs.backfill_archive_on(_store(spark, args), tables.archive_lines(spark, args.tables), args.reload)
    elif args.command == "alerts":
        result = jobs.daily_alert_run_on(_store(spark, args), args.as_of)
    elif args.command == "sql":
        result = (_store(spark, args).sql(args.statement) if args.store
                  else jobs.sql_query(spark, args.tables, args.statement))
    else:
        frame = _named_queries()[args.name](spark, args.tables)
        writer = frame.write.mode("overwrite")
        if args.format == "csv":
            writer = writer.option("header", "true")
        writer.format(args.format).save(args.out)
        print(f"{args.name}: wrote {args.out}")
        return 0
    result.show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

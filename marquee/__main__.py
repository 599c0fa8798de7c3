"""Command line for the service's scheduled jobs.

    python -m marquee bootstrap (--tables DIR | --csv DIR) --store ROOT
    python -m marquee ingest    --tables DIR --store ROOT [--inbox DIR] [--max-files N] [--every TIME]
    python -m marquee refresh   --tables DIR --store ROOT [--inbox DIR] [--max-files N] [--every TIME]
    python -m marquee evaluate  --tables DIR --store ROOT
    python -m marquee retrain   --tables DIR --store ROOT
    python -m marquee run       --tables DIR --store ROOT
    python -m marquee uptake    --store ROOT --out PATH
    python -m marquee lookup USER [USER ...] --store ROOT
    python -m marquee report NAME --tables DIR --out PATH

``--store`` is the deployment's shared folder (ratings table, snapshot,
history, logs, checkpoints). ``run`` evaluates, retrains, publishes and reports under one
run time; ``--blocks`` spreads the fits of a large model. ``report`` runs any batch job by name and writes
its result as Parquet. On a cluster, submit this module with spark-submit;
the session's own settings are kept and only the library's defaults added.
"""

from __future__ import annotations

import argparse
import os

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from marquee.operators.cleaning import valid_ratings
from marquee.operators.model import NUM_BLOCKS
from marquee.plans import audience, cleaning, evaluation, loading, modeling, monitoring, patterns, reports
from marquee.session import configure
from marquee.sources import tables
from marquee.sources.jdbc import JdbcTarget
from marquee.sources.store import open_store
from marquee.streaming import ingest, refresh
from marquee.streaming.sources import inbox_lines, landed_lines

REPORT_MODULES = (cleaning, evaluation, reports, monitoring, patterns, audience)
# The reporting database's password comes from the environment, as other users see arguments.
PASSWORD_VARIABLE = "MARQUEE_REPORTING_PASSWORD"


def _report(name: str):
    for module in REPORT_MODULES:
        job = getattr(module, name, None)
        if callable(job):
            return job
    raise SystemExit(f"unknown report: {name}")


def _reporting(args: argparse.Namespace) -> JdbcTarget | None:
    """The reporting database named on the command line, if any."""
    if not args.reporting_url:
        return None
    given = {"user": args.reporting_user, "password": os.environ.get(PASSWORD_VARIABLE),
             "driver": args.reporting_driver}
    return JdbcTarget(args.reporting_url, {k: v for k, v in given.items() if v})


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="marquee")
    sub = parser.add_subparsers(dest="command", required=True)
    for command in ("bootstrap", "ingest", "refresh", "evaluate", "retrain", "run", "uptake", "lookup"):
        p = sub.add_parser(command)
        p.add_argument("--store", required=True)
        if command == "lookup":
            p.add_argument("users", type=int, nargs="+", help="ids of the users to look up")
            continue
        if command == "uptake":
            p.add_argument("--out", required=True)
            continue
        source = p.add_mutually_exclusive_group(required=True)
        source.add_argument("--tables")
        if command == "bootstrap":
            source.add_argument("--csv", help="folder of the six tables as CSV files")
        if command in ("bootstrap", "evaluate", "retrain", "run"):
            p.add_argument("--blocks", type=int, default=NUM_BLOCKS, help="user and title blocks of a fit")
        p.add_argument("--reporting-url", help="JDBC URL of the reporting database")
        p.add_argument("--reporting-user")
        p.add_argument("--reporting-driver", help="class name of the JDBC driver")
        if command in ("ingest", "refresh"):
            p.add_argument("--every", help="keep running and look for new files at this interval")
            p.add_argument("--inbox", help="read header CSV files from this inbox instead")
            p.add_argument("--max-files", type=int, default=None,
                           help="landed files per micro-batch (bounds batch size)")
    p = sub.add_parser("report")
    p.add_argument("name")
    p.add_argument("--tables", required=True)
    p.add_argument("--out", required=True)
    args = parser.parse_args(argv)

    spark = configure(SparkSession.builder.appName(f"marquee-{args.command}").getOrCreate())
    if args.command == "report":
        _report(args.name)(spark, args.tables).write.mode("overwrite").parquet(args.out)
        return
    if args.command == "uptake":
        audience.published_uptake(spark, open_store(args.store)).write.mode("overwrite").parquet(args.out)
        return
    if args.command == "lookup":
        for row in reports.lookup_users(spark, open_store(args.store), args.users).collect():
            print(row.userId, row.pos, row.label, sep="\t")
        return
    store = open_store(args.store, _reporting(args))
    if args.command == "bootstrap":
        if args.csv:
            loading.load_csv_dataset(spark, args.csv, store).show(truncate=False)
            loading.publish_first(spark, store, num_blocks=args.blocks)
        else:
            loading.bootstrap_ratings_store(spark, args.tables, store, num_blocks=args.blocks)
    elif args.command in ("ingest", "refresh"):
        lines = (inbox_lines(spark, args.inbox, args.max_files) if args.inbox
                 else landed_lines(spark, args.tables, args.max_files))
        if args.command == "ingest":
            ingest.ingest_stream(lines, store, every=args.every).awaitTermination()
            return

        def start() -> StreamingQuery:
            refresh.seed_user_equations(spark, valid_ratings(ingest.bulk_ratings(spark, store)), store)
            return refresh.refresh_stream(lines, store, tables.film_catalog(spark, args.tables), every=args.every)

        if args.every:
            refresh.serve_refresh(spark, store, start)
        else:
            start()
    elif args.command == "evaluate":
        modeling.evaluate_from_store(spark, store, num_blocks=args.blocks)
    elif args.command == "run":
        valid = valid_ratings(ingest.ratings_table(spark, store))
        modeling.scheduled_run(spark, valid, tables.film_catalog(spark, args.tables), store,
                               num_blocks=args.blocks).show(truncate=False)
    elif args.command == "retrain":
        published = modeling.retrain_from_store(spark, store, tables.film_catalog(spark, args.tables),
                                                num_blocks=args.blocks)
        modeling.record_published(spark, published, store)


if __name__ == "__main__":
    main()

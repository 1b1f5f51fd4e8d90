"""Command line: run the pipeline's jobs with ``python -m saleslake`` or ``spark-submit``.

    create     empty Bronze and Silver tables, where they are absent
    publish    till lines -> JSON messages, long-running (or --available-now)
    bronze     messages -> Bronze, long-running (or --available-now for one bounded run)
    silver     Bronze -> Silver, long-running (or --available-now)
    dashboard  the five reports over one Silver snapshot, written as Parquet tables
    replay     Silver recomputed from Bronze for some day keys, into a separate table

Every stream keeps its progress in its checkpoint folder; run the same command again to
resume.  Paths should be on storage shared by all executors.
"""

from __future__ import annotations

import argparse
from datetime import datetime

from saleslake.plans.dashboard import store_reports
from saleslake.plans.silver import replay
from saleslake.schemas import CUSTOMER_PROFILE, ORDER_LINE, PRODUCT
from saleslake.session import builder
from saleslake.sources.messages import read_messages
from saleslake.sources.tables import Table, bronze_table, silver_table
from saleslake.streaming.jobs import (
    AVAILABLE_NOW,
    LATENESS,
    WINDOW,
    run_forever,
    run_until_done,
    start_bronze,
    start_counted_bronze,
    start_publish,
    start_silver,
)


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="saleslake", description=__doc__.split("\n\n")[0])
    p.add_argument("--fmt", default="parquet", help="table format (parquet or delta)")
    p.add_argument("--day-folders", action="store_true",
                   help="Bronze keeps dated keys in their own folders and all others in one")
    sub = p.add_subparsers(dest="job", required=True)

    c = sub.add_parser("create", help="create absent tables empty; existing ones keep their rows")
    c.add_argument("--bronze", required=True)
    c.add_argument("--silver", required=True)

    u = sub.add_parser("publish", help="assemble till lines into sales and publish them")
    u.add_argument("--lines", required=True, help="folder of order lines (parquet)")
    u.add_argument("--customers", required=True)
    u.add_argument("--products", required=True)
    u.add_argument("--out", help="folder for text messages; omit for Kafka")
    u.add_argument("--servers", help="Kafka bootstrap servers")
    u.add_argument("--topic", help="Kafka topic")
    u.add_argument("--checkpoint", required=True)
    u.add_argument("--available-now", action="store_true", help="process what is there, stop")

    b = sub.add_parser("bronze", help="decode every message into Bronze")
    b.add_argument("--source", help="message folder (text or parquet); omit for Kafka")
    b.add_argument("--source-format", choices=["text", "parquet", "kafka"],
                   help="default: text with --source, else kafka")
    b.add_argument("--servers", help="Kafka bootstrap servers")
    b.add_argument("--topic", help="Kafka topic")
    b.add_argument("--starting-offsets", default="latest", help="Kafka start position")
    b.add_argument("--max-per-trigger", help="rate limit: files (or offsets) per micro-batch")
    b.add_argument("--without-retries", action="store_true",
                   help="keep one row per sale of a keyed topic, however often it was sent")
    b.add_argument("--bronze", required=True)
    b.add_argument("--checkpoint", required=True)
    b.add_argument("--available-now", action="store_true", help="process what is there, stop")

    s = sub.add_parser("silver", help="roll Bronze into per-customer windows")
    s.add_argument("--bronze", required=True)
    s.add_argument("--silver", required=True)
    s.add_argument("--checkpoint", required=True)
    s.add_argument("--window", default=WINDOW)
    s.add_argument("--lateness", default=LATENESS)
    s.add_argument("--state-partitions", type=int)
    s.add_argument("--state-store", choices=["rocksdb", "memory"])
    s.add_argument("--available-now", action="store_true")

    d = sub.add_parser("dashboard", help="write the five reports from one Silver snapshot")
    d.add_argument("--silver", required=True)
    d.add_argument("--out", required=True, help="folder for the reports; each refresh adds a folder")
    d.add_argument("--as-of", type=datetime.fromisoformat, help="reporting instant (UTC)")

    r = sub.add_parser("replay", help="recompute Silver for some day keys")
    r.add_argument("--bronze", required=True)
    r.add_argument("--out", required=True)
    r.add_argument("--days", required=True, nargs="+")
    return p


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = builder(app_name=f"saleslake-{args.job}").getOrCreate()
    trigger = AVAILABLE_NOW if getattr(args, "available_now", False) else None

    if args.job == "create":
        bronze_table(args.bronze, args.fmt, day_folders=args.day_folders).create(spark)
        silver_table(args.silver, args.fmt).create(spark)
        return
    if args.job == "publish":
        query = start_publish(Table(args.lines, ORDER_LINE).stream(spark),
                              Table(args.customers, CUSTOMER_PROFILE).read(spark),
                              Table(args.products, PRODUCT).read(spark), args.checkpoint, path=args.out,
                              fmt="text" if args.out else "kafka", servers=args.servers, topic=args.topic,
                              trigger=trigger, query_name="publish")
    elif args.job == "bronze":
        args.source_format = args.source_format or ("text" if args.source else "kafka")
        options = {}
        if args.max_per_trigger:
            key = "maxOffsetsPerTrigger" if args.source_format == "kafka" else "maxFilesPerTrigger"
            options[key] = args.max_per_trigger
        messages = read_messages(spark, args.source, fmt=args.source_format, streaming=True,
                                 servers=args.servers, topic=args.topic,
                                 starting_offsets=args.starting_offsets,
                                 keyed=args.without_retries, **options)
        start = start_counted_bronze if args.without_retries else start_bronze
        query = start(messages, bronze_table(args.bronze, args.fmt, day_folders=args.day_folders),
                      args.checkpoint, trigger=trigger, query_name="bronze")
    elif args.job == "silver":
        bronze = bronze_table(args.bronze, args.fmt, day_folders=args.day_folders)
        query = start_silver(bronze.stream(spark), silver_table(args.silver, args.fmt),
                             args.checkpoint, size=args.window, lateness=args.lateness,
                             trigger=trigger, query_name="silver",
                             state_partitions=args.state_partitions,
                             state_store=args.state_store)
    elif args.job == "dashboard":
        silver = silver_table(args.silver, args.fmt).read(spark)
        store_reports(silver, args.out, args.as_of, args.fmt)
        return
    else:
        replay(spark, bronze_table(args.bronze, args.fmt, day_folders=args.day_folders),
               args.days,
               silver_table(args.out, args.fmt))
        return

    if trigger:
        run_until_done(query)
    else:
        run_forever(query)


if __name__ == "__main__":
    main()

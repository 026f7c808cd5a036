"""Command-line entry point for the scheduled jobs.

    spark-submit --py-files vitalflow.zip vitalflow/__main__.py bronze  --landing PATH --catalog NAME --env NAME
    spark-submit --py-files vitalflow.zip vitalflow/__main__.py check   --landing PATH --catalog NAME --env NAME
    spark-submit --py-files vitalflow.zip vitalflow/__main__.py counts  --landing PATH --catalog NAME --env NAME --expected registrations=N ...
    spark-submit --py-files vitalflow.zip vitalflow/__main__.py silver  --landing PATH --catalog NAME --env NAME [--as-of YYYY-MM-DD]
    spark-submit --py-files vitalflow.zip vitalflow/__main__.py run     --landing PATH --catalog NAME --env NAME
    spark-submit --py-files vitalflow.zip vitalflow/__main__.py refresh --landing PATH --catalog NAME --env NAME --checkpoints PATH
    spark-submit --py-files vitalflow.zip vitalflow/__main__.py erase   --landing PATH --catalog NAME --env NAME
    spark-submit --py-files vitalflow.zip vitalflow/__main__.py export  --landing PATH --catalog NAME --env NAME --target PATH [--users ID ...]

``python -m vitalflow ...`` works the same with a local session.  Each command
prints the row count of every object it wrote and exits non-zero on failure,
so a scheduler can stop the next stage.  ``check`` stores a report on every
delivered file in table ``delivery_report``, prints the number of files per status
and exits with 1 when a file is missing from the raw tables or from the folder.
``counts`` compares the raw tables' row counts with those that the sender expects, stores the
result in table ``count_report``, prints it and exits with 1 when a count differs.
``erase`` removes users who deleted their profile and builds the other tables again.
``export`` writes all raw records of each user (or of ``--users`` only) to a folder of their own under
``--target``, a new folder.
"""

from __future__ import annotations

import argparse
import sys

from vitalflow.session import builder


def parse(argv=None) -> argparse.Namespace:
    p = argparse.ArgumentParser(prog="vitalflow")
    p.add_argument("command", choices=["bronze", "check", "counts", "silver", "run", "refresh", "erase", "export"])
    p.add_argument("--landing", required=True, help="landing folder holding the feed files")
    p.add_argument("--catalog", required=True)
    p.add_argument("--env", required=True)
    p.add_argument("--location", default=None, help="storage location for a new database")
    p.add_argument("--checkpoints", default=None, help="checkpoint folder for the incremental run")
    p.add_argument("--expected", nargs="+", default=[], metavar="CHECK=ROWS", help="counts: rows that each check expects")
    p.add_argument("--target", default=None, help="export: the new folder to write to")
    p.add_argument("--users", nargs="+", type=int, default=None, metavar="ID", help="export: user ids (default: all)")
    p.add_argument("--as-of", default=None, help="reference date for ages (default: today, UTC)")
    return p.parse_args(argv)


def main(argv=None) -> int:
    args = parse(argv)
    from vitalflow.operators.audit import FAILED_DELIVERY
    from vitalflow.plans import jobs
    from vitalflow.sources.landing import list_landing
    from vitalflow.sources.tables import database_name

    spark = builder("vitalflow-" + args.command).getOrCreate()
    db = database_name(args.catalog, args.env)
    if args.command == "check":
        report = jobs.check_delivery(spark, list_landing(spark, args.landing), db)
        counts = {row.status: row["count"] for row in report.groupBy("status").count().collect()}
        for status, files in sorted(counts.items()):
            print(f"{status}\t{files}")
        return int(any(status in counts for status in FAILED_DELIVERY))
    if args.command == "counts":
        expected = {check: int(rows) for check, _, rows in (item.partition("=") for item in args.expected)}
        report = jobs.check_counts(spark, expected, db).collect()
        for row in sorted(report):
            print(f"{row.check_name}\t{row.expected}\t{row.actual}\t{'passed' if row.passed else 'failed'}")
        return int(not all(row.passed for row in report))
    if args.command == "erase":
        for row in jobs.erase_deleted_users(spark, db, args.landing, as_of=args.as_of).collect():
            print(f"{row.table_name}\t{row.topic or ''}\t{row.rows_erased}\t{row.rows_kept}")
        return 0
    if args.command == "export":
        if not args.target:
            raise SystemExit("--target is required for export")
        report = jobs.export_user_data(spark, db, args.target, args.users)
        for row in report.groupBy("table_name").agg({"record_count": "sum"}).collect():
            print(f"{row[0]}\t{row[1]}")
        return 0
    if args.command == "bronze":
        out = jobs.load_bronze(spark, args.landing, db, location=args.location)
    elif args.command == "silver":
        out = jobs.build_silver_gold(spark, db, args.landing, as_of=args.as_of)
    elif args.command == "run":
        out = jobs.run(spark, args.landing, args.catalog, args.env, location=args.location, as_of=args.as_of)
    else:
        if not args.checkpoints:
            raise SystemExit("--checkpoints is required for refresh")
        out = jobs.refresh_incremental(spark, args.landing, db, args.checkpoints, as_of=args.as_of,
                                       location=args.location)
    for row in out.collect():
        print(f"{row.table_name}\t{row.row_count}")
    return 0


if __name__ == "__main__":
    sys.exit(main())

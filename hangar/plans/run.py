"""Command-line entry for schedulers: ``spark-submit hangar/plans/run.py <job> ...``.

Jobs:

* ``ingest --data DIR``           land every source of DIR as a raw table; ``--tables`` names some of them only
* ``ingest --jdbc URL --documents DIR --attendance DIR``  land them from the database, JSON documents and CSV files
* ``build --run 2026-06-30 ...``  ingest, staging, checks and marts in one release; the same run goes on after a stop
* ``staging [--no-fail]``         publish views over the raw tables and run the checks
* ``marts [--seeds DIR]``         rebuild every mart from the raw tables
* ``report NAME --data DIR [--out PATH]``  run one report; print it or write Parquet
"""

from __future__ import annotations

import argparse
import json
import sys

from hangar import schemas
from hangar.plans import jobs, reports
from hangar.session import build_session
from hangar.sources.files import read_json_documents, read_object_csv
from hangar.sources.jdbc import AS_OF, read_jdbc_snapshot
from hangar.sources.tables import ALL_SCHEMAS, discard_staged, path_exists, read_table, table_path

FEEDS = ("negotiations", "employee_attendance")


def ingest_sources(spark, args) -> dict:
    """The tables to land, from the places that the command line names."""
    names = args.tables or list(ALL_SCHEMAS)
    sources = {}
    if args.jdbc:
        properties = {}
        if args.jdbc_properties:
            with open(args.jdbc_properties) as file:
                properties = json.load(file)
        flat = {n: ALL_SCHEMAS[n] for n in names if n not in FEEDS}
        sources |= read_jdbc_snapshot(spark, args.jdbc, flat, properties=properties, as_of=args.as_of)
    if args.documents:
        sources["negotiations"] = read_json_documents(spark, args.documents, schemas.NEGOTIATIONS)
    if args.attendance:
        sources["employee_attendance"] = read_object_csv(spark, args.attendance, schemas.EMPLOYEE_ATTENDANCE)
    if args.data:
        rest = [n for n in names if n not in sources]
        absent = [n for n in rest if not args.tables and not path_exists(spark, table_path(args.data, n))]
        if absent:
            print(f"Not in {args.data}, so not landed: {', '.join(absent)}", file=sys.stderr)
        sources |= {n: read_table(spark, args.data, n) for n in rest if n not in absent}
    return sources


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="hangar")
    sub = parser.add_subparsers(dest="job", required=True)
    for job in ("ingest", "build"):
        load = sub.add_parser(job)
        load.add_argument("--data", help="folder of Parquet tables, for all that no other option provides")
        load.add_argument("--tables", nargs="+", choices=sorted(ALL_SCHEMAS), metavar="TABLE")
        load.add_argument("--jdbc", metavar="URL")
        load.add_argument("--jdbc-properties", metavar="FILE", help="JSON object with user, password, driver and the like")
        load.add_argument("--as-of", choices=sorted(AS_OF), help="kind of database, to read all tables as of one moment")
        load.add_argument("--documents", metavar="DIR")
        load.add_argument("--attendance", metavar="DIR")
    load.add_argument("--run", help="name of the build; a build that was stopped goes on under the same name")
    staging = sub.add_parser("staging")
    staging.add_argument("--no-fail", action="store_true")
    mart = sub.add_parser("marts")
    mart.add_argument("--seeds")
    report = sub.add_parser("report")
    report.add_argument("name")
    report.add_argument("--data", required=True)
    report.add_argument("--out")
    args = parser.parse_args(argv)
    if args.job in ("ingest", "build") and not (args.data or args.jdbc or args.documents or args.attendance):
        parser.error(f"{args.job} needs --data, --jdbc, --documents or --attendance")

    spark = build_session(f"hangar-{args.job}")
    if args.job == "ingest":
        jobs.ingest_all(spark, ingest_sources(spark, args)).show(truncate=False)
    elif args.job == "build":
        jobs.build_warehouse(spark, ingest_sources(spark, args), args.run).show(100, truncate=False)
    elif args.job == "staging":
        try:
            jobs.refresh_staging(spark, jobs.raw_tables(spark), fail=not args.no_fail).show(100, truncate=False)
        except jobs.QualityCheckFailed as failed:
            failed.report.show(100, truncate=False)
            print(failed, file=sys.stderr)
            return 1
    elif args.job == "marts":
        jobs.refresh_marts(spark, jobs.raw_tables(spark), seeds_folder=args.seeds).show(truncate=False)
    else:
        df = getattr(reports, args.name)(spark, args.data)
        if args.out:
            df.write.mode("overwrite").parquet(args.out)
        else:
            df.show(50, truncate=False)
    discard_staged(spark)
    return 0


if __name__ == "__main__":
    sys.exit(main())

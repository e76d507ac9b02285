"""Run one job from the command line.

    python -m aidlens payments_national /data/aid/raw --show 20
    spark-submit --py-files aidlens.zip aidlens/__main__.py dashboard_refresh /data/aid/raw
    python -m aidlens all_territories_report /data/aid/raw --out /data/aid/exports/report-2021-10-01
    python -m aidlens payments_national /data/aid/csv-exports --csv
    python -m aidlens territory_report /data/aid/raw --level regional --code 84

The session comes from the environment (``spark-submit`` settings or
``spark-defaults.conf``); set ``spark.checkpoint.dir`` to a shared folder. With
``--out`` the result is written as Parquet to a new folder (an existing folder
is an error, nothing is replaced); otherwise its row count is printed. With
``--csv`` the folder holds CSV exports (``<table>.csv``), which are first landed
as Parquet tables in a new folder under the shared folder.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from aidlens.jobs import JOBS
from aidlens.session import job_folder
from aidlens.sources.raw import land_csv_exports
from aidlens.sources.store import new_version


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="aidlens", description="Run one aidlens job on a folder of raw tables.")
    parser.add_argument("job", choices=sorted(JOBS), metavar="job", help="job name (see aidlens.jobs.JOBS)")
    parser.add_argument("tables_dir", help="folder holding the raw tables")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument(
        "--csv", action="store_true", help="tables_dir holds CSV exports; land them as Parquet first"
    )
    parser.add_argument("--level", choices=("national", "regional", "departemental"), help="level of territory_report")
    parser.add_argument("--code", help="region or department code of territory_report")
    args = parser.parse_args(argv)
    territory = {}
    if args.level or args.code:
        if args.job != "territory_report":
            parser.error("--level and --code belong to territory_report")
        if not args.level or (args.level == "national") != (args.code is None):
            parser.error("give --level with the --code of a region or department, or --level national alone")
        territory = {"level": args.level, "code": args.code}

    spark = SparkSession.builder.appName(f"aidlens-{args.job}").getOrCreate()
    tables_dir = args.tables_dir
    if args.csv:
        landed = f"{job_folder(spark, tables_dir, 'landed')}/{new_version()}"
        tables_dir = land_csv_exports(spark, tables_dir, landed)
    result = JOBS[args.job](spark, tables_dir, **territory)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        print(f"{args.job}: {result.count()} rows")
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

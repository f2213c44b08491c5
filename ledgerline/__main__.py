"""Run one job from the command line, e.g. under ``spark-submit``.

    spark-submit --py-files ledgerline.zip ledgerline/__main__.py \
        open_order_backlog hdfs:///shop/current --out hdfs:///reports/backlog
    python -m ledgerline revenue_by_month /data/shop --as-of "2026-09-15 12:00:00" --show 20

The job's result is written as Parquet to ``--out`` (a new folder) or printed with ``--show``.
The session takes its master and resources from the submitting environment; this module only
pins the settings the library relies on (UTC calendar, adaptive execution).
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from ledgerline import jobs


def job_names() -> list[str]:
    return sorted(
        name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_") and name != "run_sql"
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ledgerline", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=job_names())
    parser.add_argument("tables", help="folder holding the shop tables and request batches")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--as-of", help="report instant for jobs that take one (UTC)")
    parser.add_argument("--limit", type=int, help="rows of a report that takes a limit")
    parser.add_argument("--months", type=int, help="months that a report looks back")
    parser.add_argument("--days", type=int, help="days that a report looks back")
    parser.add_argument("--to", dest="out_tables",
                        help="new folder for the tables that a change or streaming job writes")
    args = parser.parse_args(argv)

    job = getattr(jobs, args.job)
    given = {"as_of": args.as_of, "limit": args.limit, "months": args.months, "days": args.days,
             "out": args.out_tables}
    kwargs = {name: value for name, value in given.items() if value is not None}
    if unknown := kwargs.keys() - inspect.signature(job).parameters.keys():
        parser.error(f"{args.job} doesn't take {', '.join(sorted(unknown))}")
    spark = (
        SparkSession.builder.appName(f"ledgerline-{args.job}")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .getOrCreate()
    )
    result = job(spark, args.tables, **kwargs)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    if args.show or not args.out:
        result.show(args.show or 20, truncate=False)


if __name__ == "__main__":
    main()

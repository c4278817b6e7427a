"""Run the end-to-end medallion job from the command line.

    python -m brewlake --url https://api.example.com/breweries --root /shared/brewlake
    python -m brewlake --pages /data/landed_pages.parquet --root /shared/brewlake

Takes the pages from the live source at a URL or from a table, lands each one under
``<root>/bronze``, writes silver and gold under ``<root>/silver`` and ``<root>/gold``,
prints the validation report, and exits with status 1 when a layer is empty or the
source reports no total.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from brewlake.plans import jobs, raw_layers
from brewlake.plans.bronze import EmptySource


def main(argv=None) -> int:
    p = argparse.ArgumentParser(prog="python -m brewlake", description="Land raw pages, build silver and gold, validate.")
    given = p.add_mutually_exclusive_group(required=True)
    given.add_argument("--url", help="base URL of a paged source; its total is read from <url>/meta")
    given.add_argument("--pages", help="Parquet table of landed pages: path, run_id, ingest_date, page, landed_at, body")
    p.add_argument("--root", required=True, help="folder for the bronze, silver and gold layers")
    p.add_argument("--required", default="id,name,city,state,country", help="comma-separated required columns")
    p.add_argument("--key", default="id", help="column that identifies a record")
    p.add_argument("--dims", default="brewery_type,state,country", help="comma-separated gold dimensions")
    p.add_argument("--source", default="catalogue", help="with --url: folder below bronze for the pages of this source")
    p.add_argument("--per-page", type=int, default=200, help="with --url: records to ask for in one page")
    p.add_argument("--retry-statuses", default="", help="with --url: comma-separated statuses to try again besides timeouts, such as 429,503")
    args = p.parse_args(argv)
    spark = SparkSession.builder.appName("brewlake").getOrCreate()
    layout = jobs.Layout.under(args.root.rstrip("/"))
    columns = dict(required=args.required.split(","), key=args.key, dims=args.dims.split(","))
    try:
        if args.url:
            statuses = [int(s) for s in args.retry_statuses.split(",") if s]
            report = raw_layers.live_source_to_report(spark, args.url, layout, args.source, per_page=args.per_page, retry_statuses=statuses, **columns)
        else:
            report = jobs.end_to_end(spark, spark.read.parquet(args.pages), layout, **columns)
    except (jobs.ValidationFailed, EmptySource) as e:
        print(e, file=sys.stderr)
        return 1
    print(report.first().asDict())
    return 0


if __name__ == "__main__":
    sys.exit(main())

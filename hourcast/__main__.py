"""Command line: run the whole forecast run, or one job, over a folder of tables.

    python -m hourcast run DATA_DIR [--run NAME]
    python -m hourcast job NAME DATA_DIR [--out PATH] [--show N]
    python -m hourcast publish DATA_DIR STORE [--features NAME] [--model NAME]

``spark.checkpoint.dir`` (set through ``spark-submit --conf`` or the defaults
file) names the shared folder for stored results.
"""

from __future__ import annotations

import argparse
import sys

from hourcast.plans import dashboard, evaluation, features, forecast_run, ingest, models, reports
from hourcast.sources.store import Store
from hourcast.streaming import jobs as streaming

MODULES = (features, evaluation, ingest, models, reports, dashboard, streaming)


def find_job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"no job named {name!r}")


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="hourcast")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run", help="every stage from trip files to the evaluation report (resumable)")
    run.add_argument("data_dir")
    run.add_argument("--run", default="latest", help="run name; the same name resumes a stopped run")
    job = sub.add_parser("job", help="one job, e.g. hourly_feature_table or wape_by_zone")
    job.add_argument("name")
    job.add_argument("data_dir")
    job.add_argument("--out", help="write the result as Parquet to this path")
    job.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    publish = sub.add_parser("publish", help="store feature table and joint model under names that later applications open")
    publish.add_argument("data_dir")
    publish.add_argument("store", help="folder of the named results")
    publish.add_argument("--features", default="features")
    publish.add_argument("--model", default="joint_model")
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName("hourcast").getOrCreate()
    if args.command == "run":
        forecast_run.end_to_end_forecast_run(spark, args.data_dir, run=args.run).show(truncate=False)
    elif args.command == "publish":
        dashboard.publish_results(Store(spark, args.store), args.data_dir, args.features, args.model)
    else:
        df = find_job(args.name)(spark, args.data_dir)
        if args.out:
            df.write.mode("overwrite").parquet(args.out)
        else:
            df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

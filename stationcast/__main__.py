"""Run one job from the command line and write or show its result.

    python -m stationcast <job> <tables folder> [--out <folder>] [--show N]
    python -m stationcast <job> <text files> --text [--classes K]

`<job>` is any function of `stationcast.plans.jobs` (for example `forecast_end_to_end`,
`station_day_upsert`, `decision_tree_tuning_report`). The session comes from the usual Spark
configuration (`spark-submit`, `spark-defaults.conf`); jobs that keep tables or models write them
under its `spark.checkpoint.dir`.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from stationcast.plans import jobs
from stationcast.sources.text_delivery import land_station_files


def available_jobs() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__
    }


def main(argv: list[str] | None = None) -> int:
    known = available_jobs()
    parser = argparse.ArgumentParser(prog="stationcast", description=__doc__.split("\n")[0])
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("tables", help="folder holding day_records, deliveries, stations as Parquet")
    parser.add_argument("--out", help="write the result as Parquet to this folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--text", action="store_true", help="read the folder as station text files")
    parser.add_argument("--classes", dest="k", type=int, help="number of classes of the target")
    parser.add_argument("--supervised", help="supervised table written earlier, for jobs that train")
    parser.add_argument("--model", dest="model_path", help="saved model, for jobs that score")
    parser.add_argument("--store", help="folder of the station-day table to merge into, for station_day_upsert")
    args = parser.parse_args(argv)
    options = {name: getattr(args, name) for name in ("k", "supervised", "model_path", "store") if getattr(args, name) is not None}
    unknown = set(options) - set(inspect.signature(known[args.job]).parameters)
    if unknown:
        parser.error(f"{args.job} does not take {', '.join(sorted(unknown))}")

    spark = SparkSession.builder.appName(f"stationcast-{args.job}").getOrCreate()
    folder = land_station_files(spark, args.tables) if args.text else args.tables
    result = known[args.job](spark, folder, **options)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

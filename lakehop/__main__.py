"""Command line: run a named job, refresh a control table, or start control-row streams.

    python -m lakehop job weather_daily_rollup /data/lake --output /data/out/daily
    python -m lakehop refresh-controls silver prd /conf/silver_metadata.csv /lake/control/silver
    python -m lakehop run-streams /data/lake --group-id 1 --env prd
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from lakehop.plans import (
    bronze, controls, forecasts, freshness, merges, offsets, pages, rebuild, reconcile, recorded, streams, weather,
)


def jobs() -> dict:
    """Every job function of the plans modules, by name."""
    found = {}
    for module in (weather, bronze, offsets, controls, merges, pages, streams, recorded, freshness,
                   forecasts, rebuild, reconcile):
        for name, fn in vars(module).items():
            if not (inspect.isfunction(fn) and fn.__module__ == module.__name__ and not name.startswith("_")):
                continue
            params = list(inspect.signature(fn).parameters.values())
            if ([p.name for p in params[:2]] == ["spark", "data_dir"]
                    and all(p.default is not inspect.Parameter.empty for p in params[2:])):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="lakehop")
    sub = parser.add_subparsers(dest="command", required=True)
    job = sub.add_parser("job", help="run a named job over a data folder")
    job.add_argument("name", choices=sorted(jobs()))
    job.add_argument("data_dir")
    job.add_argument("--output", help="write the result as Parquet here instead of showing it")
    refresh = sub.add_parser("refresh-controls", help="refresh a control table from a CSV")
    refresh.add_argument("layer", choices=["bronze", "silver"])
    refresh.add_argument("env")
    refresh.add_argument("csv")
    refresh.add_argument("table")
    run = sub.add_parser("run-streams", help="start the streams of selected control rows and drain them")
    run.add_argument("data_dir")
    run.add_argument("--group-id")
    run.add_argument("--pipeline-id")
    run.add_argument("--env", default="prd")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"lakehop {args.command}").getOrCreate()
    if args.command == "job":
        result = jobs()[args.name](spark, args.data_dir)
        if args.output:
            result.write.mode("overwrite").parquet(args.output)
        else:
            result.show(50, truncate=False)
    elif args.command == "refresh-controls":
        from lakehop.operators.control import refresh_control_table

        refresh_control_table(spark, args.layer, args.env, args.csv, args.table)
    else:
        streams.run_selected_streams(spark, args.data_dir, args.group_id, args.pipeline_id, args.env).show(
            truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

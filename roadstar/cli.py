"""Command line: refresh a warehouse from raw files, or write a report from it.

    python -m roadstar refresh --counts 'in/mainData*.csv' --authorities in/authorities.csv \\
        --regions in/regions.csv --weather in/weather.txt --warehouse /warehouse [--corrected]
    python -m roadstar report vehicles_by_weather --warehouse /warehouse --out /reports/weather
    python -m roadstar request --warehouse /warehouse --out /answers vehicles_by_weather=2013-7 \\
        vehicles_by_direction=8 'motor_trend_by_weather_monthly=Southdown Vale' [--chart]
    python -m roadstar load --landing /landing/counts --warehouse /warehouse --checkpoint /ckpt/load
    python -m roadstar ingest-counts --landing /landing/counts --table /typed/counts --checkpoint /ckpt/counts

Run it with ``spark-submit`` on a cluster; the session comes from the
submitting environment.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from roadstar.plans import reports as R
from roadstar.plans import requests as Q
from roadstar.plans.warehouse import Warehouse, build_warehouse
from roadstar.sources.readers import SourcePaths, Sources
from roadstar.streaming.deliveries import start_deliveries
from roadstar.streaming.fact_stream import start_fact_stream
from roadstar.streaming.ingest import start_counts_ingest, start_weather_ingest

# Reports that need only the stored warehouse.
REPORTS = {
    "vehicles_by_weather": R.vehicles_by_weather,
    "trucks_by_road_category": R.trucks_by_road_category,
    "vehicles_by_direction": R.vehicles_by_direction,
    "vehicles_by_weather_long": R.vehicles_by_weather_long,
    "trucks_by_road_category_long": R.trucks_by_road_category_long,
    "vehicles_by_direction_long": R.vehicles_by_direction_long,
    "vehicle_mix_by_region_month": R.vehicle_mix_by_region_month,
}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="roadstar", description=__doc__.splitlines()[0])
    commands = parser.add_subparsers(dest="command", required=True)
    refresh = commands.add_parser("refresh", help="rebuild every warehouse table from the raw inputs")
    for name in ("counts", "authorities", "regions", "weather"):
        refresh.add_argument(f"--{name}", required=True, help=f"path or glob of the {name} input")
    refresh.add_argument("--input-format", default="csv", help="csv (with a text weather file) or parquet")
    refresh.add_argument("--warehouse", required=True, help="warehouse root folder")
    refresh.add_argument("--format", default="parquet", help="table format of the warehouse")
    refresh.add_argument("--corrected", action="store_true", help="match roads by type and weather by nearest time")
    refresh.add_argument("--repair", action="store_true", help="repair lost codes and measures of the counts first")
    for name, what in (("ingest-counts", "count files"), ("ingest-weather", "weather text files")):
        ingest = commands.add_parser(name, help=f"append new {what} from a landing folder to a table")
        ingest.add_argument("--landing", required=True)
        ingest.add_argument("--table", required=True)
        ingest.add_argument("--checkpoint", required=True)
        ingest.add_argument("--once", action="store_true", help="process what has arrived, then stop")
    stream = commands.add_parser("stream-fact", help="keep a fact current as count files arrive")
    stream.add_argument("--landing", required=True)
    stream.add_argument("--fact", required=True)
    stream.add_argument("--checkpoint", required=True)
    stream.add_argument("--warehouse", required=True, help="warehouse whose dimensions the counts join")
    stream.add_argument("--folder", default="year_month", choices=["year_month", "count_day"])
    stream.add_argument("--once", action="store_true", help="process what has arrived, then stop")
    stream.add_argument("--format", default="parquet", help="table format of the warehouse")
    load = commands.add_parser("load", help="extend a stored warehouse by new count files, dimensions included")
    load.add_argument("--landing", required=True)
    load.add_argument("--checkpoint", required=True)
    load.add_argument("--once", action="store_true", help="process what has arrived, then stop")
    request = commands.add_parser("request", help="answer report requests, each for a month, an hour or a region")
    request.add_argument("requests", nargs="+", metavar="REPORT=CHOICE", help=f"reports: {', '.join(Q.REPORTS)}")
    request.add_argument("--chart", action="store_true", help="write chart series: totals per region and value column")
    request.add_argument("--out", required=True, help="output folder (Parquet)")
    for command in (load, request):
        command.add_argument("--warehouse", required=True)
        command.add_argument("--format", default="parquet", help="table format of the warehouse")
        command.add_argument("--corrected", action="store_true", help="the warehouse was refreshed with --corrected")
    report = commands.add_parser("report", help="write one report of a stored warehouse")
    report.add_argument("name", choices=sorted(REPORTS))
    report.add_argument("--warehouse", required=True)
    report.add_argument("--format", default="parquet", help="table format of the warehouse")
    report.add_argument("--corrected", action="store_true", help="the warehouse was refreshed with --corrected")
    report.add_argument("--out", required=True, help="output folder (Parquet)")
    return parser


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"roadstar-{args.command}").getOrCreate()
    if args.command in ("ingest-counts", "ingest-weather"):
        start = start_counts_ingest if args.command == "ingest-counts" else start_weather_ingest
        start(spark, args.landing, args.table, args.checkpoint, available_now=args.once).awaitTermination()
        return
    if args.command == "stream-fact":
        dims = Warehouse(args.warehouse, args.format, fact_by_month=True).tables(spark)
        query = start_fact_stream(
            spark, args.landing, args.fact, args.checkpoint, dims, available_now=args.once, folder=args.folder
        )
        query.awaitTermination()
        return
    warehouse = Warehouse(args.warehouse, args.format, nearest_weather=args.corrected, fact_by_month=True)
    if args.command == "load":
        start_deliveries(spark, args.landing, warehouse, args.checkpoint, available_now=args.once).awaitTermination()
    elif args.command == "request":
        pairs = [tuple(request.split("=", 1)) for request in args.requests]
        if any(len(pair) < 2 for pair in pairs):
            raise SystemExit("each request is written REPORT=CHOICE")
        answers = Q.answer(spark, warehouse.tables(spark), pairs, nearest=args.corrected)
        (Q.chart_series(answers) if args.chart else answers).write.mode("overwrite").parquet(args.out)
    elif args.command == "refresh":
        fmt = args.input_format
        paths = SourcePaths(
            args.counts, args.authorities, args.regions, args.weather, fmt, "text" if fmt == "csv" else fmt
        )
        build_warehouse(
            spark,
            Sources.read(spark, paths, every_column=args.repair),
            warehouse,
            road_match="category_type" if args.corrected else "category",
            weather_match="nearest" if args.corrected else "end_hour",
            partition_fact=True,
            repair=args.repair,
        ).show()
    else:
        tables = warehouse.tables(spark)
        report = REPORTS[args.name]
        df = report(tables, nearest=True) if args.name == "vehicles_by_weather" and args.corrected else report(tables)
        df.write.mode("overwrite").parquet(args.out)

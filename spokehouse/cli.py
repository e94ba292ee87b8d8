"""Command-line interface. Run `python -m spokehouse <command>`, or pass the same arguments via `spark-submit`."""

import argparse
import dataclasses
import datetime
import importlib
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from spokehouse import schemas
from spokehouse.operators.manifest import archive_manifest
from spokehouse.operators.selection import Selection
from spokehouse.operators.weather import (
    WeatherSource,
    describe_columns,
    get_earliest_readings,
    with_weather_flags,
)
from spokehouse.plans.dashboard import PANEL_QUERIES, Dashboard
from spokehouse.plans.full_run import run_all
from spokehouse.plans.ingest import ingest_archives
from spokehouse.plans.refresh import apply_deliveries, refresh_summary
from spokehouse.plans.warehouse import Warehouse, publish_views
from spokehouse.scratch import Scratch
from spokehouse.session import build_session
from spokehouse.sources.dataset import build_file_stream_reader
from spokehouse.sources.objects import list_objects, stream_objects
from spokehouse.sources.tables import StoredTable
from spokehouse.sources.uniform import UniformStore
from spokehouse.streaming import rollups
from spokehouse.streaming.archives import ingest_object_stream
from spokehouse.streaming.batches import StreamOptions
from spokehouse.streaming.loads import load_uniform_files, merge_deliveries

Args = argparse.Namespace

_QUERY_MODULES = (
    "ingestion",
    "unpacked",
    "cleaning",
    "warehouse",
    "dashboard",
    "weather",
    "rollups",
    "quality",
    "streams",
    "models",
)
_PATHS = {
    "archives": "folder of ZIP archives",
    "outputs": "folder that holds uniform/",
    "warehouse": "folder of the stored tables",
    "weather": "Parquet table of daily weather",
    "trips": "folder of Parquet files of raw trips",
    "deliveries": "folder of Parquet files of late trips",
    "data_dir": "folder of input tables",
    "checkpoint": "shared folder for the stream's progress",
}


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all predefined queries, keyed by name."""
    modules = [
        importlib.import_module(f"spokehouse.queries.{name}") for name in _QUERY_MODULES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _save_or_show(result: DataFrame, args: Args) -> None:
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.rows, truncate=60)


def _build_weather_source(args: Args) -> WeatherSource:
    return WeatherSource(
        **{
            field.name: getattr(args, field.name)
            for field in dataclasses.fields(WeatherSource)
        }
    )


def _build_stream_options(args: Args) -> StreamOptions:
    return StreamOptions(args.checkpoint, args.interval)


def _manifest(spark: SparkSession, args: Args) -> None:
    """List the archives in a folder, without opening them."""
    _save_or_show(
        archive_manifest(list_objects(spark, args.archives)).orderBy("name_order"), args
    )


def _ingest(spark: SparkSession, args: Args) -> None:
    """Write a uniform output for every archive that has none, and report on each archive."""
    _save_or_show(
        ingest_archives(spark, args.archives, args.outputs).orderBy(
            "status", "object_name"
        ),
        args,
    )


def _build(spark: SparkSession, args: Args) -> None:
    """Load the uniform outputs and replace the raw table and the daily summary."""
    Warehouse(spark, args.warehouse).build(UniformStore(spark, args.outputs))


def _adopt(spark: SparkSession, args: Args) -> None:
    """Start the warehouse from existing raw trips without copying them, and build the daily summary."""
    warehouse = Warehouse(spark, args.warehouse)
    warehouse.raw.adopt(args.trips)
    warehouse.summarize()


def _inspect_weather(spark: SparkSession, args: Args) -> None:
    """Show a weather table's columns and earliest rows."""
    readings = spark.read.parquet(args.weather)
    describe_columns(readings).show(len(readings.columns), truncate=False)
    get_earliest_readings(readings, _build_weather_source(args)).show()


def _add_weather(spark: SparkSession, args: Args) -> None:
    """Replace the serving table with the stored summary and its weather."""
    Warehouse(spark, args.warehouse).add_weather(
        spark.read.parquet(args.weather), _build_weather_source(args)
    )


def _run(spark: SparkSession, args: Args) -> None:
    """Run ingest, build and add-weather in one go."""
    warehouse = Warehouse(spark, args.warehouse)
    readings = spark.read.parquet(args.weather)
    report = run_all(
        args.archives, args.outputs, warehouse, readings, _build_weather_source(args)
    )
    _save_or_show(report.archives.orderBy("status", "object_name"), args)


def _dashboard(spark: SparkSession, args: Args) -> None:
    """Answer all dashboard questions for one selection."""
    selection = Selection(args.start, args.end, args.systems, args.rider_types)
    dashboard = Dashboard(Warehouse(spark, args.warehouse).serving, selection)
    if args.save:
        dashboard.export(args.save)
    elif not dashboard.is_empty:
        for name in PANEL_QUERIES:
            print(name)
            dashboard.answer(name).show(args.rows)


def _merge(spark: SparkSession, args: Args) -> None:
    """Merge late deliveries, refresh the summary, and list the counts that changed."""
    deliveries = spark.read.schema(schemas.DELIVERIES).parquet(args.deliveries)
    refreshed = apply_deliveries(Warehouse(spark, args.warehouse), deliveries)
    _save_or_show(refreshed.where("num_trips IS DISTINCT FROM previous_trips"), args)


def _refresh(spark: SparkSession, args: Args) -> None:
    """Bring the summary up to date with whatever the raw table has taken in since."""
    refresh_summary(Warehouse(spark, args.warehouse))


def _compact(spark: SparkSession, args: Args) -> None:
    """Rewrite the raw table without the rows that later deliveries have replaced."""
    Warehouse(spark, args.warehouse).raw.compact()


def _quarantine(spark: SparkSession, args: Args) -> None:
    """Replace the table of raw rows that cleaning drops."""
    Warehouse(spark, args.warehouse).set_aside_unparsed()


def _export(spark: SparkSession, args: Args) -> None:
    """Write the raw table as uniform outputs, one per archive."""
    UniformStore(spark, args.outputs).create().export(
        Warehouse(spark, args.warehouse).raw.read()
    )


def _sql(spark: SparkSession, args: Args) -> None:
    """Run SQL over the views trips_unified and daily_summary."""
    publish_views(Warehouse(spark, args.warehouse).raw.read())
    _save_or_show(spark.sql(args.statement), args)


def _watch_archives(spark: SparkSession, args: Args) -> None:
    """Ingest archives as they land. The ledger is kept in _ledger/ beside uniform/."""
    store = UniformStore(spark, args.outputs).create()
    ledger = StoredTable(spark, f"{args.outputs}/_ledger", schemas.ARCHIVE_LEDGER)
    object_stream = stream_objects(spark, args.archives, args.files_per_batch)
    ingest_object_stream(
        object_stream, args.archives, store, ledger, _build_stream_options(args)
    ).awaitTermination()


def _watch_outputs(spark: SparkSession, args: Args) -> None:
    """Append uniform outputs to the raw table as they appear."""
    records = UniformStore(spark, args.outputs).read_stream(args.files_per_batch)
    load_uniform_files(
        records, Warehouse(spark, args.warehouse).raw, _build_stream_options(args)
    ).awaitTermination()


def _watch_deliveries(spark: SparkSession, args: Args) -> None:
    """Merge late deliveries into the raw table as they appear."""
    deliveries = build_file_stream_reader(
        spark, schemas.DELIVERIES, args.files_per_batch
    ).parquet(args.deliveries)
    merge_deliveries(
        deliveries, Warehouse(spark, args.warehouse).raw, _build_stream_options(args)
    ).awaitTermination()


def _read_trip_stream(spark: SparkSession, args: Args) -> DataFrame:
    return build_file_stream_reader(
        spark, schemas.RAW_TRIPS, args.files_per_batch
    ).parquet(args.trips)


def _live_serving(spark: SparkSession, args: Args) -> None:
    """Keep daily counts and means current, with weather, as raw trips appear."""
    weather = with_weather_flags(
        spark.read.parquet(args.weather), _build_weather_source(args)
    )
    serving = rollups.LiveTables(spark, args.warehouse).serving
    rollups.maintain_serving_table(
        _read_trip_stream(spark, args), weather, serving, _build_stream_options(args)
    ).awaitTermination()


def _live_trend(spark: SparkSession, args: Args) -> None:
    """Keep each system's 28-day trend current as raw trips appear."""
    raw_trips = _read_trip_stream(spark, args)
    live_tables = rollups.LiveTables(spark, args.warehouse)
    rollups.maintain_ridership_trend(
        raw_trips, live_tables.days, live_tables.trend, _build_stream_options(args)
    ).awaitTermination()


def _live_rides(spark: SparkSession, args: Args) -> None:
    """Keep the daily count of distinct rides current as raw trips appear."""
    rides = rollups.LiveTables(spark, args.warehouse).rides
    rollups.maintain_distinct_rides(
        _read_trip_stream(spark, args), rides, _build_stream_options(args)
    ).awaitTermination()


def _query(spark: SparkSession, args: Args) -> None:
    """Run a ready-made query over a folder of input tables."""
    _save_or_show(get_named_queries()[args.name](spark, args.data_dir), args)


def _build_parser() -> argparse.ArgumentParser:
    output_opts, weather_opts, stream_opts = (
        argparse.ArgumentParser(add_help=False) for _ in range(3)
    )
    output_opts.add_argument(
        "--save", metavar="FOLDER", help="write the whole result to this new folder"
    )
    output_opts.add_argument(
        "--rows", type=int, default=20, help="rows to show if the result is not saved"
    )
    for name in schemas.WEATHER_DAILY.names:
        weather_opts.add_argument(
            f"--{name}",
            default=name,
            metavar="COLUMN",
            help=f"the weather table's name for {name}",
        )
    weather_opts.add_argument(
        "--celsius", action="store_true", help="temperatures are in Celsius"
    )
    stream_opts.add_argument(
        "--interval",
        help='keep running and look for input this often, such as "5 minutes"',
    )
    stream_opts.add_argument("--files-per-batch", type=int)

    parser = argparse.ArgumentParser(
        prog="spokehouse", description="Bike-share trip and weather analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str,
        handler: Callable,
        path_args: Sequence[str],
        *parents: argparse.ArgumentParser,
    ):
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        for path_arg in path_args:
            subparser.add_argument(path_arg, help=_PATHS[path_arg])
        subparser.set_defaults(run=handler)
        return subparser

    add_command(
        "run",
        _run,
        ["archives", "outputs", "warehouse", "weather"],
        weather_opts,
        output_opts,
    )
    add_command("manifest", _manifest, ["archives"], output_opts)
    add_command("ingest", _ingest, ["archives", "outputs"], output_opts)
    add_command("build", _build, ["outputs", "warehouse"])
    add_command("adopt", _adopt, ["trips", "warehouse"])
    add_command("inspect-weather", _inspect_weather, ["weather"], weather_opts)
    add_command("add-weather", _add_weather, ["warehouse", "weather"], weather_opts)
    dashboard_parser = add_command("dashboard", _dashboard, ["warehouse"], output_opts)
    dashboard_parser.add_argument("--start", type=datetime.date.fromisoformat)
    dashboard_parser.add_argument("--end", type=datetime.date.fromisoformat)
    dashboard_parser.add_argument("--systems", nargs="*")
    dashboard_parser.add_argument("--rider-types", nargs="*")
    add_command("merge", _merge, ["warehouse", "deliveries"], output_opts)
    add_command("refresh", _refresh, ["warehouse"])
    add_command("compact", _compact, ["warehouse"])
    add_command("quarantine", _quarantine, ["warehouse"])
    add_command("export", _export, ["warehouse", "outputs"])
    add_command("sql", _sql, ["warehouse"], output_opts).add_argument("statement")
    add_command(
        "watch-archives",
        _watch_archives,
        ["archives", "outputs", "checkpoint"],
        stream_opts,
    )
    add_command(
        "watch-outputs",
        _watch_outputs,
        ["outputs", "warehouse", "checkpoint"],
        stream_opts,
    )
    add_command(
        "watch-deliveries",
        _watch_deliveries,
        ["deliveries", "warehouse", "checkpoint"],
        stream_opts,
    )
    add_command(
        "live-serving",
        _live_serving,
        ["trips", "weather", "warehouse", "checkpoint"],
        stream_opts,
        weather_opts,
    )
    add_command(
        "live-trend", _live_trend, ["trips", "warehouse", "checkpoint"], stream_opts
    )
    add_command(
        "live-rides", _live_rides, ["trips", "warehouse", "checkpoint"], stream_opts
    )
    query_parser = add_command("query", _query, ["data_dir"], output_opts)
    query_parser.add_argument(
        "name",
        choices=sorted(get_named_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a single command with job report logging enabled, and clean up scratch directories on exit."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("spokehouse").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    with Scratch(spark):
        args.run(spark, args)

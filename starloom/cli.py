"""The command line: one command per job."""

import argparse
import json
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from starloom.errors import StarloomError
from starloom.maintenance import deletes, history, revisions
from starloom.maintenance.reconciliation import reconcile_fact
from starloom.maintenance.weather import backfill_weather
from starloom.plans import loads, model, warehouse
from starloom.plans.incidents import YEARS
from starloom.plans.inputs import CsvInputs, Inputs, LoadOptions, TableInputs
from starloom.plans.publish import publish_sources, publish_star
from starloom.plans.star import CONSTRAINT_REPORT
from starloom.plans.typed_load import UNCONVERTIBLE_FILES, load_typed_records
from starloom.queries import catalogue
from starloom.runtime.scratch import scratch_scope
from starloom.runtime.session import create_session
from starloom.sources import bulk, layouts
from starloom.sources.jdbc import Database
from starloom.sources.parquet import read_input, stream_input
from starloom.sources.store import TableStore
from starloom.streaming import reports as report_streams
from starloom.streaming import revisions as revision_streams
from starloom.streaming import weather as weather_streams
from starloom.streaming.warehouse import stream_warehouse

MAX_DISPLAY_ROWS = 40

FEEDS = {
    "reports": layouts.INCIDENT_REPORTS,
    "revisions": layouts.INCIDENT_REVISIONS,
    "readings": layouts.HOURLY_READINGS,
    "requests": layouts.DELETE_REQUESTS,
}

# Each streaming job with the options that name its inputs, in the order in which it takes them.
STREAMS = {
    "warehouse": (stream_warehouse, tuple(FEEDS)),
    "incidents": (report_streams.stream_clean_incidents, ("reports",)),
    "daily": (report_streams.stream_daily_crime_weather, ("reports", "readings")),
    "revisions": (revision_streams.stream_clean_revisions, ("revisions",)),
    "staged-revisions": (
        revision_streams.stream_stage_revisions,
        ("revisions", "warehouse"),
    ),
    "monthly-counts": (
        revision_streams.stream_monthly_counts,
        ("revisions", "warehouse"),
    ),
    "feed-quality": (revision_streams.stream_feed_quality, ("revisions",)),
    "stations": (weather_streams.stream_station_days, ("readings",)),
    "weather-folder": (weather_streams.stream_weather_folder, ("folder",)),
}


def build(spark: SparkSession, args: Namespace) -> None:
    """Build, check and publish the thirteen warehouse tables."""
    store = TableStore(spark, args.location)
    inputs = _read_inputs(spark, args)
    options = _build_load_options(args)
    if args.load_id:
        warehouse.build_resumably(store, inputs, args.load_id, options)
    elif args.settle:
        warehouse.build_valid_warehouse(store, inputs, options)
    else:
        warehouse.build_warehouse(store, inputs, options)
    _show(store.read(CONSTRAINT_REPORT))


def stage(spark: SparkSession, args: Namespace) -> None:
    """Load the two source tables and the staging table only."""
    load = loads.load_keyed_staging if args.keyed else loads.load_staging
    load(
        TableStore(spark, args.location),
        _read_inputs(spark, args),
        _build_load_options(args),
    )


def validate(spark: SparkSession, args: Namespace) -> None:
    """Check the primary and foreign keys of a published warehouse."""
    _show(
        warehouse.validate_warehouse(
            TableStore(spark, args.location), strict=args.strict
        )
    )


def revise(spark: SparkSession, args: Namespace) -> None:
    """Merge revisions into the incidents and refresh the tables built on them."""
    apply = (
        revisions.append_new_incidents if args.only_new else revisions.upsert_incidents
    )
    apply(
        TableStore(spark, args.location),
        read_input(spark, args.revisions, layouts.INCIDENT_REVISIONS),
    )


def record_history(spark: SparkSession, args: Namespace) -> None:
    """Add revisions to the incident history. The first run starts it from the incidents, so do that before 'revise'."""
    store = TableStore(spark, args.location)
    if history.HISTORY not in store.snapshot():
        history.initialize_history(store, store.read(model.INCIDENTS))
    history.record_revisions(
        store, read_input(spark, args.revisions, layouts.INCIDENT_REVISIONS)
    )


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Merge a folder of late weather files and refresh the tables built on the weather."""
    _show(backfill_weather(TableStore(spark, args.location), args.folder))


def delete(spark: SparkSession, args: Namespace) -> None:
    """Apply delete requests: first those that cascade, then those that facts can block."""
    store = TableStore(spark, args.location)
    requests = read_input(spark, args.requests, layouts.DELETE_REQUESTS)
    deletes.delete_cascade(store, requests)
    _show(
        deletes.delete_restrict(store, requests)
        .groupBy("dimension_name", "outcome")
        .count()
    )
    if args.recount:
        deletes.refresh_crime_number(store)


def create_table(spark: SparkSession, args: Namespace) -> None:
    """Declare an empty table."""
    with TableStore(spark, args.location).edit() as draft:
        draft.declare(args.table, args.columns)


def bulk_load(spark: SparkSession, args: Namespace) -> None:
    """Append CSV files to an existing table by column position."""
    store = TableStore(spark, args.location)
    bulk.bulk_load(store, args.table, args.files, strict=args.strict)
    _show(store.read(bulk.REFUSED_FILES))


def bulk_load_database(spark: SparkSession, args: Namespace) -> None:
    """Append CSV files to an existing table of a relational database by column position."""
    with scratch_scope(spark):
        options = {"schema": args.schema, "strict": args.strict}
        _show(
            bulk.bulk_load_database(
                spark, _load_database_config(args), args.table, args.files, **options
            )
        )


def typed_load(spark: SparkSession, args: Namespace) -> None:
    """Load the integer columns of incident and weather files, refusing each file in which one does not convert."""
    store = TableStore(spark, args.location)
    load_typed_records(
        store, CsvInputs(args.incidents, args.weather), LoadOptions(strict=args.strict)
    )
    _show(store.read(UNCONVERTIBLE_FILES))


def reconcile(spark: SparkSession, args: Namespace) -> None:
    """Compare the fact with an incident table, and store the lost, surplus and wrongly linked rows."""
    incidents = TableStore(spark, args.against or args.location).read(model.INCIDENTS)
    _show(
        reconcile_fact(TableStore(spark, args.location), incidents)
        .groupBy("finding")
        .count()
    )


def publish(spark: SparkSession, args: Namespace) -> None:
    """Copy the source and staging tables, or the whole star, to a relational database."""
    deliver = publish_star if args.star else publish_sources
    deliver(TableStore(spark, args.location).snapshot(), _load_database_config(args))


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on what has arrived since its last run or, with --interval, keep it running."""
    start, needed = STREAMS[args.job]

    def open_input(name: str):
        path = getattr(args, name)
        if path is None:
            raise StarloomError(f"the stream {args.job} needs --{name}")
        if name == "warehouse":
            return TableStore(spark, path).snapshot()
        return stream_input(spark, path, FEEDS[name]) if name in FEEDS else path

    start(
        TableStore(spark, args.location),
        *map(open_input, needed),
        interval=args.interval,
    ).awaitTermination()


def sql(spark: SparkSession, args: Namespace) -> None:
    """Run a Spark SQL query over the published tables."""
    published = TableStore(spark, args.location).snapshot()
    for name in published.names():
        published.read(name).createOrReplaceTempView(name)
    _save_or_show(spark.sql(args.statement), args)


def tables(spark: SparkSession, args: Namespace) -> None:
    """Print, as JSON, the Parquet paths that make up each published table."""
    published = TableStore(spark, args.location).snapshot()
    print(
        json.dumps(
            {name: published.paths(name) for name in published.names()}, indent=2
        )
    )


def query(spark: SparkSession, args: Namespace) -> None:
    """Run one of the ready-made queries over a data folder."""
    with scratch_scope(spark):
        _save_or_show(catalogue()[args.name].run(spark, args.data), args)


def _read_inputs(spark: SparkSession, args: Namespace) -> Inputs:
    if args.format == "csv":
        return CsvInputs(args.incidents, args.weather)
    reports = read_input(spark, args.incidents, layouts.INCIDENT_REPORTS)
    return TableInputs(
        reports, read_input(spark, args.weather, layouts.HOURLY_READINGS)
    )


def _load_database_config(args: Namespace) -> Database:
    return Database(**json.loads(Path(args.connection).read_text(encoding="utf-8")))


def _build_load_options(args: Namespace) -> LoadOptions:
    first, last = args.years
    return LoadOptions(
        years=range(first, last + 1), fill_labels=args.fill_labels, strict=args.strict
    )


def _show(rows: DataFrame) -> None:
    rows.show(MAX_DISPLAY_ROWS, truncate=False)


def _save_or_show(rows: DataFrame, args: Namespace) -> None:
    if args.save:
        rows.write.parquet(args.save)
    else:
        _show(rows)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="starloom", description="Load, maintain and query the incident warehouse."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable, *shared: argparse.ArgumentParser, **settings
    ) -> argparse.ArgumentParser:
        name = run.__name__.replace("_", "-")
        added = commands.add_parser(
            name, parents=shared, help=run.__doc__, description=run.__doc__, **settings
        )
        added.set_defaults(run=run)
        return added

    location, connection, strict, load, result = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    connection.add_argument(
        "connection", help='a JSON file with "url" and JDBC "options"'
    )
    location.add_argument("location", help="the folder of the stored tables")
    strict.add_argument(
        "--strict", action="store_true", help="fail on bad data instead of reporting it"
    )
    result.add_argument(
        "--save",
        metavar="PATH",
        help="write all rows to a new Parquet folder instead of showing some",
    )
    load.add_argument(
        "--incidents", required=True, help="the incident export: a file or a folder"
    )
    load.add_argument(
        "--weather", required=True, help="the hourly weather export: a file or a folder"
    )
    load.add_argument("--format", choices=("csv", "parquet"), default="csv")
    load.add_argument(
        "--years",
        type=int,
        nargs=2,
        metavar=("FIRST", "LAST"),
        default=(YEARS[0], YEARS[-1]),
    )
    load.add_argument(
        "--fill-labels",
        action="store_true",
        help="let unlabelled days borrow a near day's weather",
    )

    variant = command(build, location, load, strict).add_mutually_exclusive_group()
    variant.add_argument(
        "--load-id",
        help="record finished stages under this id, and skip those recorded before",
    )
    variant.add_argument(
        "--settle",
        action="store_true",
        help="hold back or settle whatever would break a key",
    )
    command(stage, location, load, strict).add_argument(
        "--keyed", action="store_true", help="add date and event keys"
    )
    command(validate, location, strict)

    revising = command(revise, location)
    revising.add_argument("revisions", help="a Parquet file or folder")
    revising.add_argument(
        "--only-new",
        action="store_true",
        help="add unseen incidents but change no stored one",
    )
    command(record_history, location).add_argument(
        "revisions", help="a Parquet file or folder"
    )
    command(backfill, location).add_argument(
        "folder", help="a folder of weather CSV files"
    )
    deleting = command(delete, location)
    deleting.add_argument("requests", help="a Parquet file or folder")
    deleting.add_argument(
        "--recount",
        action="store_true",
        help="correct the fact's daily counts afterwards",
    )

    creating = command(create_table, location)
    creating.add_argument("table")
    creating.add_argument("columns", help="such as 'town string, mean_temp double'")
    to_database = command(bulk_load_database, connection, strict)
    to_database.add_argument("--schema", default="public")
    for loading in (command(bulk_load, location, strict), to_database):
        loading.add_argument("table")
        loading.add_argument("files", help="a CSV file or a folder of them")
    typing = command(typed_load, location, strict)
    for export in ("--incidents", "--weather"):
        typing.add_argument(
            export, required=True, help="a CSV file or a folder of them"
        )
    command(reconcile, location).add_argument(
        "--against", metavar="LOCATION", help="another location's incidents"
    )
    command(publish, location, connection).add_argument(
        "--star", action="store_true", help="all tables, with keys"
    )

    streaming = command(stream, location)
    streaming.add_argument("job", choices=STREAMS)
    for feed in FEEDS:
        streaming.add_argument(
            f"--{feed}", metavar="FOLDER", help=f"where Parquet files of {feed} arrive"
        )
    streaming.add_argument("--folder", help="where weather CSV files arrive")
    streaming.add_argument(
        "--warehouse", metavar="LOCATION", help="the warehouse that the job starts from"
    )
    streaming.add_argument("--interval", help="such as '1 minute'")

    command(sql, location, result).add_argument("statement")
    command(tables, location)
    listing = "queries:\n" + "\n".join(
        f"  {name}: {entry.summary}" for name, entry in catalogue().items()
    )
    querying = command(
        query,
        result,
        epilog=listing,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    querying.add_argument("name", choices=catalogue(), metavar="name")
    querying.add_argument(
        "data", help="the folder that holds the inputs as <name>.parquet"
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(arguments)
    try:
        args.run(create_session(args.master), args)
    except StarloomError as error:
        print(f"starloom: {error}", file=sys.stderr)
        return 1
    return 0

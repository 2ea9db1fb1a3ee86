"""Run the fare jobs from the command line. Secrets are read from the environment, never from arguments."""

import argparse
import datetime
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fareloom.functions.routes import route_label
from fareloom.jobs import gold, silver, training
from fareloom.jobs.current_fares import merge_latest_quotes
from fareloom.jobs.full_run import run_all_layers, run_end_to_end
from fareloom.jobs.ingest import PriceService, ingest_fares
from fareloom.jobs.lake import Lake
from fareloom.jobs.migration import convert_tables
from fareloom.jobs.restatement import (
    get_corrected_rows,
    restate_holidays,
    restate_star_schema,
)
from fareloom.models.forecast import Forecaster, ForecastRules
from fareloom.models.forest import ForestSettings
from fareloom.operators.cleansing import conform_quotes
from fareloom.operators.holidays import BuiltinLookups, enrich_holidays
from fareloom.operators.paging import recorded_pages
from fareloom.operators.quality import find_schema_mismatches
from fareloom.plans.catalog import named_queries
from fareloom.schema import HISTORY_YEARS, ROUTE, TICKET
from fareloom.session import build_session
from fareloom.sources.inputs import SCHEMAS, Inputs
from fareloom.sources.jdbc import Database
from fareloom.sources.literals import create_literal_table
from fareloom.sources.lookups import Lookups
from fareloom.sources.price_service import HttpPriceClient, create_live_fetcher
from fareloom.sources.route_folders import (
    STRICT_PATH_PATTERN,
    LENIENT_PATH_PATTERN,
    RouteFolders,
)
from fareloom.sources.tables import RouteTable, read_table, select_routes
from fareloom.streaming import prices, quotes, requests
from fareloom.streaming.feeds import read_parquet_stream, read_bronze_stream

TABLE_FORMATS = ["parquet", "orc"]

# Streaming jobs and their input feeds, in the order expected by --inbox.
STREAM_JOBS = {
    "flatten": (quotes.flatten_arriving_lines, ["bronze_lines"]),
    "enrich": (quotes.enrich_arriving_quotes, ["fare_quotes"]),
    "quality": (quotes.track_route_quality, ["fare_quotes"]),
    "price-board": (prices.keep_price_board, ["fare_observations"]),
    "price-drops": (prices.alert_on_price_drops, ["fare_observations"]),
    "monthly-averages": (prices.keep_monthly_averages, ["fare_observations"]),
    "weeks": (prices.summarise_weeks, ["fare_observations"]),
    "cheaper-offers": (
        requests.match_cheaper_offers,
        ["deal_requests", "fare_observations"],
    ),
    "score": (requests.score_arriving_requests, ["deal_requests"]),
}

OPTIONS = {
    "lake": {"required": True, "help": "root folder of the lake"},
    "routes": {
        "nargs": "+",
        "metavar": "AAA-BBB",
        "help": "routes to process (default: all)",
    },
    "years": {
        "nargs": "+",
        "type": int,
        "default": HISTORY_YEARS,
        "help": "folder years (default: %(default)s)",
    },
    "route-folders": {
        "help": "load bare responses from <year>/route=AAA-BBB/month=MM folders under this one"
    },
    "exact-folders": {
        "action": "store_true",
        "help": "accept only raw/fares-YYYY/route:AAA-BBB/Month=MM",
    },
    "table-format": {
        "choices": TABLE_FORMATS,
        "default": "parquet",
        "help": "file format of new route tables",
    },
    "tables": {
        "required": True,
        "nargs": "+",
        "help": "folders of stored route tables",
    },
    "formats": {
        "required": True,
        "nargs": 2,
        "choices": TABLE_FORMATS,
        "metavar": ("OLD", "NEW"),
    },
    "reprice-seed": {
        "type": int,
        "help": "replace the real fares by made-up ones drawn with this seed",
    },
    "lookups": {
        "help": "folder with airports.parquet and holiday_dates.parquet (default: five built-in airports)"
    },
    "run-id": {"help": "name of the run; that of a stopped run resumes it"},
    "watches": {"help": "table of routes and date ranges to ask for"},
    "dates": {
        "nargs": 2,
        "type": datetime.date.fromisoformat,
        "help": "first and last departure for --routes",
    },
    "calls": {
        "help": "table of recorded calls to answer from, in place of a live service"
    },
    "prices-url": {"help": "address of the live service"},
    "token-url": {
        "help": "its sign-in address; set FARELOOM_CLIENT_ID and FARELOOM_CLIENT_SECRET"
    },
    "connections": {
        "type": int,
        "default": 8,
        "help": "connections open at once (default: %(default)s)",
    },
    "quotes": {"required": True, "help": "table of flat quotes"},
    "format": {
        "default": "parquet",
        "help": "any format that the session can read (default: %(default)s)",
    },
    "jdbc-url": {
        "required": True,
        "help": "database; set FARELOOM_DB_USER and FARELOOM_DB_PASSWORD if it needs them",
    },
    "table": {"required": True, "help": "database table"},
    "history": {
        "required": True,
        "help": "table of price observations, or of wide quotes with --as-of",
    },
    "as-of": {
        "type": datetime.date.fromisoformat,
        "help": "day on which the wide quotes were on offer",
    },
    "models": {"help": "model folder"},
    "max-depth": {
        "type": int,
        "default": ForestSettings.max_depth,
        "help": "tree depth (default: %(default)s)",
    },
    "requests": {"required": True, "help": "table of tickets to judge"},
    "optimal": {
        "choices": ["cheapest", "nearest"],
        "default": "cheapest",
        "help": "which horizon's price to beat",
    },
    "ticket": {
        "required": True,
        "nargs": 6,
        "metavar": ("FROM", "TO", "DEPARTURE", "CLASS", "BOOKED", "PRICE"),
    },
    "job": {"required": True, "choices": list(STREAM_JOBS)},
    "inbox": {
        "required": True,
        "nargs": "+",
        "help": "each feed's folder of Parquet files, or the bronze folder",
    },
    "folder": {"required": True, "help": "folder for the job's tables and checkpoints"},
    "every": {
        "help": "keep running at this interval, such as '1 minute' (default: catch up and stop)"
    },
    "name": {
        "required": True,
        "choices": list(named_queries()),
        "metavar": "NAME",
        "help": "see the list command",
    },
    "data": {"required": True, "help": "folder of input tables"},
    "output": {
        "help": "new Parquet folder for the result (default: print its first rows)"
    },
}

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]


def ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Fetch fares for the watched routes and land the responses in the bronze layer."""
    request_log = ingest_fares(
        _open_lake(spark, args),
        _load_watched_routes(spark, args),
        _build_price_service(spark, args),
    )
    return request_log.groupBy("status", "error").count()


def verify(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Merge, flatten and validate raw responses, and write the routes that pass."""
    lake = _open_lake(spark, args)
    silver.build_verified(
        lake, args.routes, args.years, _get_route_folders(args), args.reprice_seed
    )
    return lake.gate_report.read(args.routes).groupBy("status", "reason").count()


def import_quotes(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Validate flat quotes from an external source, and write the routes that pass to the verified table."""
    lake = _open_lake(spark, args)
    imported_df = conform_quotes(read_table(spark, args.quotes, fmt=args.format))
    silver.verify_quotes(
        lake, imported_df.select(route_label().alias("route_label"), "*")
    )
    return lake.gate_report.read().groupBy("status", "reason").count()


def enrich(spark: SparkSession, args: argparse.Namespace) -> None:
    """Enrich the verified quotes with holiday data."""
    silver.build_enriched(_open_lake(spark, args), _lookups(spark, args), args.routes)


def star(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load the dimension tables and the flight fact table."""
    lake = _open_lake(spark, args)
    gold.build_gold(lake, _lookups(spark, args).airports, args.routes)
    return gold.check_star_schema(lake)


def export(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Export the fact table to plain Parquet and validate the export."""
    lake = _open_lake(spark, args)
    return gold.export_fact(lake, lake.fact.read(args.routes) if args.routes else None)


def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run every layer from raw responses to the export."""
    lake = _open_lake(spark, args)
    return run_all_layers(
        lake,
        _lookups(spark, args),
        args.routes,
        args.years,
        _get_route_folders(args),
        args.run_id,
    )


def run_all(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Ingest the watched routes, run every layer, train on the fact table and score a table of tickets."""
    if not args.as_of:
        raise SystemExit("give --as-of")
    tickets = _read_input(spark, args.requests, "deal_requests", "submitted_at")
    lookups = _lookups(spark, args)
    watches = _load_watched_routes(spark, args)
    service = _build_price_service(spark, args)
    return run_end_to_end(
        _open_lake(spark, args),
        watches,
        service,
        tickets,
        args.as_of,
        lookups,
        args.years,
        args.run_id,
    )


def restate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Restate the enriched and gold tables using the holiday rules, one-off dates and substitute days in --data."""
    inputs = Inputs(spark, args.data)
    lake = _open_lake(spark, args)
    lookups = restate_holidays(
        lake, *map(inputs.table, ("airports", "holiday_rules", "holiday_dates"))
    )
    if lake.fact.exists():
        restate_star_schema(lake, lookups)
    return get_corrected_rows(lake, lookups)


def convert(spark: SparkSession, args: argparse.Namespace) -> None:
    """Convert existing route tables to another file format."""
    convert_tables([RouteTable(spark, path) for path in args.tables], *args.formats)


def merge_quotes(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert refetched quotes into the current fares table."""
    merge_latest_quotes(
        _open_lake(spark, args), _read_input(spark, args.quotes, "fare_quotes")
    )


def load_database(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append the fact table export to a database table."""
    gold.load_export(
        _open_lake(spark, args), _get_database(spark, args), args.table, args.routes
    )


def extract(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Extract the training history from a database table."""
    return training.extract_history(
        _open_lake(spark, args), _get_database(spark, args), args.table
    )


def train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train and save one model per fare class."""
    settings = ForestSettings(max_depth=args.max_depth)
    lookups = _lookups(spark, args)
    model_dir = _get_model_dir(args)
    if args.as_of:
        fact_df = enrich_holidays(
            conform_quotes(read_table(spark, args.history)), lookups
        )
        training.train_on_fact(fact_df, args.as_of, model_dir, settings)
    else:
        history_df = _read_input(
            spark, args.history, "fare_observations", "received_at"
        )
        training.train_models(history_df, lookups, model_dir, settings)


def score(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Score a table of tickets with the saved models."""
    tickets = _read_input(spark, args.requests, "deal_requests", "submitted_at")
    rules = ForecastRules(optimal=args.optimal)
    return training.score_requests(
        tickets, _get_model_dir(args), _lookups(spark, args), rules
    )


def check_ticket(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show the forecast prices and deal verdict for a single ticket."""
    fields = dict(zip(TICKET, args.ticket))
    dates = {
        name: datetime.date.fromisoformat(fields[name])
        for name in ("departure_date", "booking_date")
    }
    ticket = create_literal_table(
        spark,
        SCHEMAS["deal_requests"],
        [fields | dates | {"price": Decimal(fields["price"])}],
    )
    forecaster = _forecaster(spark, args)
    forecaster.curves(ticket).drop("request_id").orderBy("horizon_days").show()
    return forecaster.verdicts(ticket).select(
        "price", "optimal_price", "best_horizon", "verdict", "reason"
    )


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job on incoming files."""
    build_job, feeds = STREAM_JOBS[args.job]
    if len(args.inbox) != len(feeds):
        raise SystemExit(f"--inbox needs one folder for each of {feeds}")
    loaders = {"lookups": _lookups, "forecaster": _forecaster}
    job_kwargs = {
        name: load(spark, args)
        for name, load in loaders.items()
        if name in inspect.signature(build_job).parameters
    }
    streams = (
        (
            read_bronze_stream(spark, path)
            if feed == "bronze_lines"
            else read_parquet_stream(spark, path, SCHEMAS[feed])
        )
        for path, feed in zip(args.inbox, feeds)
    )
    job = build_job(*streams, folder=args.folder, **job_kwargs)
    if args.every:
        job.start(args.every)
        spark.streams.awaitAnyTermination()
    else:
        job.drain()


def query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a named query on a directory of input tables."""
    return named_queries()[args.name](spark, args.data)


COMMANDS: dict[Command, str] = {
    ingest: "lake watches routes dates calls prices-url token-url connections",
    verify: "lake routes years route-folders exact-folders reprice-seed table-format",
    import_quotes: "lake quotes format table-format",
    enrich: "lake routes lookups table-format",
    star: "lake routes lookups table-format",
    export: "lake routes",
    run: "lake routes years route-folders exact-folders lookups run-id table-format",
    run_all: "lake watches routes dates calls prices-url token-url connections requests as-of years lookups run-id",
    restate: "lake data output",
    convert: "tables formats",
    merge_quotes: "lake quotes table-format",
    load_database: "lake jdbc-url table routes connections",
    extract: "lake jdbc-url table connections",
    train: "history as-of models lookups max-depth",
    score: "requests models lookups optimal output",
    check_ticket: "ticket models lookups optimal",
    stream: "job inbox folder every lookups models optimal",
    query: "name data output",
}


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command is None:
        for name, query_fn in named_queries().items():
            print(f"{name}: {inspect.getdoc(query_fn)}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("fareloom").setLevel(logging.INFO)
    result = args.command(build_session(args.master), args)
    if getattr(args, "output", None):
        result.write.parquet(args.output)
    elif result is not None:
        result.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="fareloom", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master (default: that of spark-submit, else local)"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, options in COMMANDS.items():
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
        )
        subparser.set_defaults(command=command)
        for option in options.split():
            subparser.add_argument(f"--{option}", **OPTIONS[option])
    subparsers.add_parser("list", help="List the named queries.").set_defaults(
        command=None
    )
    return parser


def _read_input(
    spark: SparkSession, path: str, table_name: str, *excluded_cols: str
) -> DataFrame:
    """Read a table and select the columns of ``SCHEMAS[table_name]``, except ``excluded_cols``.

    Exit with a readable error message on a schema mismatch.
    """
    df = read_table(spark, path)
    expected_schema = StructType(
        [
            field
            for field in StructType.fromDDL(SCHEMAS[table_name])
            if field.name not in excluded_cols
        ]
    )
    if mismatches := find_schema_mismatches(df, expected_schema):
        raise SystemExit(f"{path} is no table of {table_name}: {'; '.join(mismatches)}")
    return df.select(*expected_schema.names)


def _load_watched_routes(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.watches:
        return select_routes(
            _read_input(spark, args.watches, "watched_routes", "watch_id"), args.routes
        )
    if not (
        args.routes
        and args.dates
        and all(route.count("-") == 1 for route in args.routes)
    ):
        raise SystemExit("give --watches, or both --routes (as AAA-BBB) and --dates")
    col_names = (*ROUTE, "start_date", "end_date")
    watches = (
        dict(zip(col_names, [*route.split("-"), *args.dates])) for route in args.routes
    )
    return create_literal_table(spark, SCHEMAS["watched_routes"], watches)


def _build_price_service(spark: SparkSession, args: argparse.Namespace) -> PriceService:
    if args.calls:
        return partial(
            recorded_pages, calls=_read_input(spark, args.calls, "api_calls")
        )
    if not (args.prices_url and args.token_url):
        raise SystemExit("give --calls, or both --prices-url and --token-url")
    client = HttpPriceClient(
        args.prices_url,
        args.token_url,
        _require_secret("CLIENT_ID"),
        _require_secret("CLIENT_SECRET"),
    )
    return create_live_fetcher(client, connections=args.connections)


def _open_lake(spark: SparkSession, args: argparse.Namespace) -> Lake:
    return Lake(spark, args.lake, getattr(args, "table_format", "parquet"))


def _get_route_folders(args: argparse.Namespace) -> RouteFolders | None:
    pattern = STRICT_PATH_PATTERN if args.exact_folders else LENIENT_PATH_PATTERN
    return RouteFolders(args.route_folders, pattern) if args.route_folders else None


def _get_model_dir(args: argparse.Namespace) -> str:
    if not args.models:
        raise SystemExit("give --models")
    return args.models


def _forecaster(spark: SparkSession, args: argparse.Namespace) -> Forecaster:
    rules = ForecastRules(optimal=args.optimal)
    return training.saved_forecaster(_get_model_dir(args), _lookups(spark, args), rules)


def _lookups(spark: SparkSession, args: argparse.Namespace) -> Lookups | BuiltinLookups:
    return (
        Inputs(spark, args.lookups).lookups if args.lookups else BuiltinLookups(spark)
    )


def _get_database(spark: SparkSession, args: argparse.Namespace) -> Database:
    credentials = {
        "user": os.environ.get("FARELOOM_DB_USER"),
        "password": os.environ.get("FARELOOM_DB_PASSWORD"),
    }
    return Database(
        spark,
        args.jdbc_url,
        {key: value for key, value in credentials.items() if value},
        args.connections,
    )


def _require_secret(name: str) -> str:
    if value := os.environ.get(f"FARELOOM_{name}"):
        return value
    raise SystemExit(f"set FARELOOM_{name}")

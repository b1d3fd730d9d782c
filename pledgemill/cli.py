"""Run the jobs from the command line."""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from pledgemill import queries
from pledgemill.errors import PledgemillError, SettingsError
from pledgemill.operators.scope import DEFAULT_SCOPE, Scope
from pledgemill.plans import predict
from pledgemill.plans.clean import CleaningSettings, run_cleaning
from pledgemill.plans.explore import run_exploration
from pledgemill.plans.sql_report import run_sql_report
from pledgemill.plans.store import DEFAULT_TABLE, publish_campaigns, store_campaigns
from pledgemill.plans.study import run_study
from pledgemill.plans.upsert import CampaignStore
from pledgemill.plans.workflow import run_workflow
from pledgemill.session import build_session
from pledgemill.sources import catalog, storage
from pledgemill.sources.cleaned_csv import open_cleaned_csv, write_csv
from pledgemill.sources.exports import read_exports, validate_files
from pledgemill.sources.landing import DEFAULT_NAMING, ExportNaming, open_landing
from pledgemill.sources.warehouse import WarehouseTable
from pledgemill.streaming.landing import ExportLoader

ANY = "any"


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and show or save its result. On an expected error, print it and return 1."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("pledgemill").setLevel(logging.INFO)
    try:
        result = args.command(build_session(args.master, dict(args.conf)), args)
        if getattr(args, "save_as", None):
            _write_result(result, args.save_as)
        elif result is not None:
            result.show(args.rows, truncate=False)
    except (PledgemillError, AnalysisException) as error:
        print(f"error: {str(error).strip()}", file=sys.stderr)
        return 1
    return 0


def check_files(spark: SparkSession, args: Namespace) -> DataFrame:
    """Validate every CSV file in a landing folder, listing invalid files first."""
    report = validate_files(
        open_landing(spark, args.landing, _build_export_naming(args))
    )
    return report.orderBy("loadable", "path")


def clean(spark: SparkSession, args: Namespace) -> None:
    """Clean the exports in a landing folder and write a CSV with its documentation."""
    run_cleaning(spark, args.landing, args.output, _build_cleaning_settings(args))


def store(spark: SparkSession, args: Namespace) -> None:
    """Load a cleaned CSV into a table, replacing the previous load."""
    store_campaigns(spark, args.csv, args.table, _resolve_table_location(spark, args))


def report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run the standard report queries on a stored, published or upserted table."""
    return run_sql_report(spark, _register_query_table(spark, args)).orderBy(
        "question", "line"
    )


def sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run your own SQL on a stored, published or upserted table."""
    parameters = {name: _parse_json_or_text(value) for name, value in args.param}
    return catalog.sql_over_table(
        spark, _register_query_table(spark, args), args.statement, parameters
    )


def publish(spark: SparkSession, args: Namespace) -> None:
    """Append a cleaned CSV to a warehouse table."""
    publish_campaigns(
        spark, args.csv, args.namespace, args.table, args.load_id, args.folder
    )


def upsert(spark: SparkSession, args: Namespace) -> None:
    """Upsert the exports in a landing folder into a campaign store."""
    exports = read_exports(
        open_landing(spark, args.landing, _build_export_naming(args))
    )
    CampaignStore(spark, args.store).merge(exports.rows, _build_scope(args))


def explore(spark: SparkSession, args: Namespace) -> DataFrame:
    """Save summary statistics and chart data of a cleaned CSV."""
    return run_exploration(spark, args.csv, args.output)


def compare_models(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train the baseline and random forest models on a cleaned CSV and compare them."""
    with open_cleaned_csv(spark, args.csv) as campaigns:
        return predict.run_model_comparison(campaigns, args.output)


def train(spark: SparkSession, args: Namespace) -> None:
    """Train the random forest on a cleaned CSV and save it."""
    with open_cleaned_csv(spark, args.csv) as campaigns:
        predict.train_and_save_forest(campaigns, args.model)


def score(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score the campaigns of a cleaned CSV with a saved model."""
    folder = _resolve_table_location(spark, args)
    with open_cleaned_csv(spark, args.csv) as campaigns:
        return predict.run_batch_scoring(
            campaigns, args.model, args.scores, folder=folder
        )


def run(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run the clean, store, publish and rank steps; rerun to resume after an interruption."""
    return run_workflow(
        spark,
        args.landing,
        args.output,
        args.table,
        args.namespace,
        _build_cleaning_settings(args),
        args.folder,
    )


def study(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run the clean, store, explore and model steps, and write a report of the results."""
    return run_study(
        spark, args.landing, args.output, args.table, _build_cleaning_settings(args)
    )


def watch(spark: SparkSession, args: Namespace) -> DataFrame:
    """Incrementally load new export files and show the ingestion log."""
    loader = ExportLoader(spark, args.output, args.landing, _build_export_naming(args))
    return loader.run(loader.arrivals(), args.every)


def stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a streaming query, resuming from its checkpoint."""
    query_fn = _get_query(args.name, prefix="stream_")
    return query_fn(spark, args.tables, folder=args.output, every=args.every)


def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a built-in query on a folder of Parquet tables."""
    return _get_query(args.name)(spark, args.tables)


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public `(spark, sf_dir)` functions in the `queries` package, keyed by name."""
    registry = {}
    for module in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        members = inspect.getmembers(
            importlib.import_module(module.name), inspect.isfunction
        )
        for name, function in members:
            if (
                not name.startswith("_")
                and "sf_dir" in inspect.signature(function).parameters
            ):
                registry[name] = function
    return dict(sorted(registry.items()))


def _get_query(name: str, prefix: str = "") -> Callable[..., DataFrame]:
    available = {
        key: fn for key, fn in named_queries().items() if key.startswith(prefix)
    }
    if name not in available:
        raise SettingsError(f"{name} is not one of these: {', '.join(available)}.")
    return available[name]


def _write_result(result: DataFrame, location: str) -> None:
    """Write all rows to a new location, as CSV if it ends in `.csv` and as Parquet otherwise."""
    spark = result.sparkSession
    if storage.exists(spark, location):
        raise SettingsError(f"{location} exists. Name a new location for the result.")
    folder, _, name = storage.qualify_path(spark, location).rpartition("/")
    if name.lower().endswith(".csv"):
        write_csv(result, folder, name)
    else:
        result.write.parquet(location)


def _pair(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _name_and_year(text: str) -> tuple[str, int]:
    name, year = _pair(text)
    if not year.isdecimal():
        raise argparse.ArgumentTypeError(f"expected FILE=YEAR, not {text!r}")
    return name, int(year)


_REPEATABLE_OPTION = {"action": "append", "default": []}

_ARGUMENTS = {
    "landing": {"help": "folder of raw export files, or a .parquet table of them"},
    "output": {"help": "folder for the results"},
    "csv": {"help": "the cleaned CSV"},
    "store": {"help": "folder of the campaign store"},
    "model": {"help": "folder of the saved model"},
    "namespace": {"help": "namespace of the warehouse table"},
    "statement": {"help": "SQL that may use :parameters"},
    "name": {"help": "name of the query"},
    "tables": {"help": "folder of <table>.parquet"},
    "--table": {
        "default": DEFAULT_TABLE,
        "help": "name of the table (default: %(default)s)",
    },
    "--scores": {
        "default": "scores",
        "help": "table for the scores (default: %(default)s)",
    },
    "--folder": {
        "help": "where the table's files lie, if the catalog is not to decide"
    },
    "--namespace": {"help": "take the table that was published to this namespace"},
    "--store": {"help": "take the table from this folder of upserted campaigns"},
    "--load-id": {"help": "publish at most once under this name"},
    "--every": {"help": "keep watching at this interval, such as '1 minute'"},
    "--output": {
        "dest": "save_as",
        "metavar": "LOCATION",
        "help": "write every row of the result there, as .csv or else as Parquet",
    },
    "--param": {
        **_REPEATABLE_OPTION,
        "type": _pair,
        "metavar": "NAME=VALUE",
        "help": "a SQL parameter",
    },
    "--export": {
        **_REPEATABLE_OPTION,
        "type": _name_and_year,
        "metavar": "FILE=YEAR",
        "help": "a file name that marks an export, in place of the usual ones",
    },
    "--country": {
        "default": DEFAULT_SCOPE.country,
        "help": f"country to keep, or '{ANY}'",
    },
    "--currency": {
        "default": DEFAULT_SCOPE.currency,
        "help": f"currency to keep, or '{ANY}'",
    },
    "--any-layout": {
        "action": "store_true",
        "help": "keep whatever columns the exports have",
    },
    "--keep-history": {
        "action": "store_true",
        "help": "keep every export's version of a campaign",
    },
}

_TABLE_OPTIONS = ("--table", "--folder", "--namespace", "--store")
_CLEANING_OPTIONS = (
    "--export",
    "--country",
    "--currency",
    "--any-layout",
    "--keep-history",
)

_COMMANDS = {
    check_files: ("landing", "--export", "--output"),
    clean: ("landing", "output", *_CLEANING_OPTIONS),
    store: ("csv", "--table", "--folder"),
    report: ("--output", *_TABLE_OPTIONS),
    sql: ("statement", "--param", "--output", *_TABLE_OPTIONS),
    publish: ("csv", "namespace", "--table", "--load-id", "--folder"),
    upsert: ("landing", "store", "--export", "--country", "--currency"),
    explore: ("csv", "output"),
    compare_models: ("csv", "output"),
    train: ("csv", "model"),
    score: ("csv", "model", "--scores", "--folder"),
    run: ("landing", "output", "namespace", "--table", "--folder", *_CLEANING_OPTIONS),
    study: ("landing", "output", "--table", *_CLEANING_OPTIONS),
    watch: ("landing", "output", "--export", "--every"),
    stream: ("name", "tables", "output", "--every"),
    query: ("name", "tables", "--output"),
}


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("--master", help="Spark master, such as local[8]")
    common.add_argument(
        "--conf",
        **_REPEATABLE_OPTION,
        type=_pair,
        metavar="KEY=VALUE",
        help="for Spark",
    )
    common.add_argument(
        "--rows", type=int, default=50, help="how many rows of the result to show"
    )

    parser = argparse.ArgumentParser(prog="pledgemill", description=__doc__)
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)
    for command, arguments in _COMMANDS.items():
        name = command.__name__.replace("_", "-")
        summary = command.__doc__
        subparser = subparsers.add_parser(
            name, parents=[common], help=summary, description=summary
        )
        subparser.set_defaults(command=command)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def _build_export_naming(args: Namespace) -> ExportNaming:
    return ExportNaming(dict(args.export)) if args.export else DEFAULT_NAMING


def _build_scope(args: Namespace) -> Scope:
    country, currency = (
        None if code == ANY else code for code in (args.country, args.currency)
    )
    return Scope(country=country, currency=currency)


def _build_cleaning_settings(args: Namespace) -> CleaningSettings:
    return CleaningSettings(
        _build_scope(args),
        _build_export_naming(args),
        args.any_layout,
        args.keep_history,
    )


def _resolve_table_location(spark: SparkSession, args: Namespace) -> str | None:
    """Return `--folder`, defaulting to the warehouse directory for an in-memory catalog.

    An in-memory catalog does not persist table locations between commands.
    """
    if (
        args.folder is None
        and spark.conf.get("spark.sql.catalogImplementation") == "in-memory"
    ):
        return spark.conf.get("spark.sql.warehouse.dir")
    return args.folder


def _register_query_table(spark: SparkSession, args: Namespace) -> str:
    """Register the stored, published or upserted table in the session and return its name."""
    if args.namespace:
        warehouse_table = WarehouseTable(spark, args.namespace, args.table, args.folder)
        warehouse_table.reopen()
        return warehouse_table.full_name
    if args.store:
        CampaignStore(spark, args.store).read().createOrReplaceTempView(args.table)
    elif folder := _resolve_table_location(spark, args):
        catalog.register_table(spark, args.table, folder)
    return args.table


def _parse_json_or_text(value: str) -> object:
    try:
        return json.loads(value)
    except ValueError:
        return value

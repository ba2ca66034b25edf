"""Command-line interface to pull cost data, run batch and streaming loads, and run queries."""

import inspect
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from cloudspend import defaults
from cloudspend.catalog import Query, get_all_queries
from cloudspend.commands import STREAMS, Commands
from cloudspend.periods import DateWindow
from cloudspend.plans.refresh import report_totals
from cloudspend.session import build_session
from cloudspend.sources.inputs import Inputs, StoredInputs
from cloudspend.storage.tables import LAYOUTS
from cloudspend.storage.warehouse import Warehouse

# Use the Hive metastore, since Spark's in-memory catalog does not persist tables between commands.
METASTORE_CONFIG = {"spark.sql.catalogImplementation": "hive"}
PUBLISHING_COMMANDS = "run refresh append merge increment reload backfill seed regate offboard expire".split()
OPTION_PARSERS = {date | None: date.fromisoformat, int: int, float: float}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, reusing the active SparkSession if there is one."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("cloudspend").setLevel(logging.INFO)
    uses_tables = args.namespace or args.warehouse
    spark = SparkSession.getActiveSession() or build_session(
        METASTORE_CONFIG if uses_tables else {}
    )
    if args.command == "query":
        _run_query(spark, args)
    else:
        _run_command(spark, args)


def build_parser() -> ArgumentParser:
    """Build the argument parser, using command and query docstrings as help text."""
    parser = ArgumentParser("cloudspend", description=__doc__)
    parser.set_defaults(data_dir=".", registry=None, namespace=None, warehouse=None)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, *parent_parsers: ArgumentParser) -> ArgumentParser:
        help_text = getattr(Commands, name).__doc__
        parents = [_build_warehouse_parser(), *parent_parsers]
        return subparsers.add_parser(
            name, help=help_text, description=help_text, parents=parents
        )

    input_parser = _build_input_parser()
    window_parser = _build_window_parser()
    service_parser = _build_service_parser()
    add_command("run", input_parser, window_parser, service_parser)
    add_command("pull", input_parser, window_parser, service_parser).add_argument(
        "--gaps-only", action="store_true", help="just missing and unsettled days"
    )
    add_command("refresh", input_parser, window_parser).add_argument(
        "--force",
        action="store_true",
        help="replace the tables even if every fetch failed",
    )
    for name in ("append", "merge", "increment"):
        load_parser = add_command(name, input_parser)
        load_parser.add_argument(
            "--load-id", required=True, help="the same for every retry"
        )
    add_command("reload", input_parser, window_parser)
    add_command("backfill", input_parser, window_parser)
    add_command("seed", input_parser)
    add_command("regate").add_argument(
        "--gate",
        dest="changes",
        action="append",
        default=[],
        type=_parse_named_predicate,
        metavar="NAME=SQL",
        help="add or change a quality gate, or remove it if the SQL is empty",
    )
    add_command("offboard", input_parser)
    add_command("expire").add_argument(
        "--keep-from", type=date.fromisoformat, required=True
    )
    add_command("close").add_argument(
        "--close-date",
        type=date.fromisoformat,
        default=defaults.today(),
        help="default: today",
    )
    add_command("compact").add_argument(
        "--most-files", type=int, default=30, help="per partition; default: %(default)s"
    )
    stream_parser = add_command("stream", input_parser)
    stream_parser.add_argument("job", choices=STREAMS)
    stream_parser.add_argument(
        "--landing", required=True, help="the folder in which files land"
    )
    stream_parser.add_argument(
        "--checkpoint", required=True, help="a shared folder for this stream alone"
    )
    stream_parser.add_argument(
        "--interval", help="such as '10 minutes'; default: catch up and stop"
    )

    query_parser = subparsers.add_parser(
        "query", help="Run a query, and show or save its result."
    )
    query_subparsers = query_parser.add_subparsers(
        dest="name", required=True, metavar="NAME"
    )
    for name, query in get_all_queries().items():
        help_text = query.__doc__.replace("%", "%%")
        query_subparsers.add_parser(
            name, help=help_text, parents=[_build_query_parser(query)]
        )
    return parser


def _build_warehouse_parser() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    parser.add_argument(
        "--namespace",
        default="cloud_costs",
        help="[catalog.]schema; default: %(default)s",
    )
    parser.add_argument("--location", help="where a new namespace keeps its tables")
    parser.add_argument(
        "--layout",
        choices=LAYOUTS,
        default="account-month",
        help="of a new clean table",
    )
    return parser


def _build_service_parser() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    parser.add_argument(
        "--external-id", help="what the trust policies of the roles expect"
    )
    parser.add_argument(
        "--concurrency", type=int, help="open requests; default: one per core"
    )
    return parser


def _build_input_parser() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    parser.add_argument("data_dir", help="the folder with the input tables")
    parser.add_argument(
        "--registry", help="JSON files to use instead of registry_versions"
    )
    return parser


def _build_window_parser() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    parser.add_argument(
        "--start", type=date.fromisoformat, help="default: first of the month"
    )
    parser.add_argument(
        "--end", type=date.fromisoformat, help="excluded; default: today"
    )
    parser.add_argument(
        "--today", type=date.fromisoformat, help="default: the UTC date"
    )
    return parser


def _build_query_parser(query: Query) -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    parser.add_argument("data_dir", help="the folder with the input tables")
    parser.add_argument(
        "--warehouse", help="read costs from this namespace instead of the folder"
    )
    parser.add_argument("--output", help="a new folder for the result")
    parser.add_argument(
        "--format", choices=("parquet", "csv", "json"), default="parquet"
    )
    for parameter in _get_query_parameters(query):
        parser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            type=OPTION_PARSERS.get(parameter.annotation, str),
            default=parameter.default,
            help="default: %(default)s",
        )
    return parser


def _parse_named_predicate(text: str) -> tuple[str, str]:
    name, separator, predicate = text.partition("=")
    if not separator or not name.isidentifier():
        raise ArgumentTypeError(f"{text!r} does not have the form NAME=SQL")
    return name, predicate


def _get_query_parameters(query: Query) -> list[inspect.Parameter]:
    """Return a query's parameters, excluding the SparkSession and the data folder."""
    return list(inspect.signature(query).parameters.values())[2:]


def _resolve_window(args: Namespace) -> DateWindow:
    default_window = DateWindow.month_to_date(args.today or defaults.today())
    return DateWindow(
        args.start or default_window.start, args.end or default_window.end
    )


def _run_command(spark: SparkSession, args: Namespace) -> None:
    warehouse = Warehouse(spark, args.namespace, args.location, args.layout)
    commands = Commands(Inputs(spark, args.data_dir), warehouse, args.registry)
    handler = getattr(commands, args.command)
    arg_values = vars(args) | (
        {"window": _resolve_window(args)} if "start" in args else {}
    )
    handler(
        **{name: arg_values[name] for name in inspect.signature(handler).parameters}
    )
    if args.command in PUBLISHING_COMMANDS:
        report_totals(warehouse).show()


def _run_query(spark: SparkSession, args: Namespace) -> None:
    query = get_all_queries()[args.name]
    query_kwargs = {
        parameter.name: getattr(args, parameter.name)
        for parameter in _get_query_parameters(query)
    }
    data = args.data_dir
    if args.warehouse:
        data = StoredInputs(spark, data, warehouse=Warehouse(spark, args.warehouse))
    result = query(spark, data, **query_kwargs)
    if args.output:
        whitespace_options = {
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
        }
        result.write.save(
            args.output, args.format, header=True, escape='"', **whitespace_options
        )
    else:
        result.show()

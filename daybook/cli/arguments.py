"""Argument parsing for the CLI commands."""

from argparse import ArgumentParser, ArgumentTypeError
from collections.abc import Callable
from datetime import UTC, date, datetime

from daybook.catalogue import discover_queries
from daybook.cli import commands
from daybook.operators.concurrency import DEFAULT_THREADS
from daybook.plans.models import MODELS
from daybook.plans.warehouse import DEFAULT_SCHEMA
from daybook.settings import CALENDAR_START

_ARG_PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat, int: int}


def build_parser() -> ArgumentParser:
    """Build the argument parser, with one subparser per command."""
    parser = ArgumentParser(
        "daybook", description="Account-lifecycle analytics on Spark."
    )
    parser.set_defaults(needs_spark=True)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *option_groups: Callable
    ) -> ArgumentParser:
        options = subparsers.add_parser(
            name, help=commands.summary(handler), description=handler.__doc__
        )
        options.set_defaults(command=handler)
        for add_options in option_groups:
            add_options(options)
        return options

    add_command(
        "build",
        commands.build,
        _add_source_options,
        _add_warehouse_options,
        _add_as_of_option,
        _add_select_option,
        _add_build_options,
    )
    add_command(
        "test",
        commands.test,
        _add_source_options,
        _add_warehouse_options,
        _add_select_option,
    )
    add_command(
        "refresh",
        commands.refresh,
        _add_source_options,
        _add_warehouse_options,
        _add_as_of_option,
        _add_load_options,
    )
    add_command(
        "backfill",
        commands.backfill,
        _add_source_options,
        _add_warehouse_options,
        _add_as_of_option,
        _add_date_range_options,
    )
    add_command(
        "upsert",
        commands.upsert,
        _add_source_options,
        _add_target_option,
        _add_load_options,
    )
    add_command(
        "merge-counts",
        commands.merge_counts,
        _add_source_options,
        _add_target_option,
        _add_load_options,
    )
    add_command(
        "stream",
        commands.stream,
        _add_source_folder_option,
        _add_target_option,
        _add_stream_options,
    )
    add_command("query", commands.query, _add_query_subcommands)
    add_command("superseded", commands.superseded).add_argument(
        "table", help="the table's folder"
    )
    add_command("list", commands.list_queries).set_defaults(needs_spark=False)
    return parser


def _add_source_folder_option(options: ArgumentParser) -> None:
    options.add_argument(
        "--sources", required=True, metavar="FOLDER", help="the raw tables"
    )


def _add_source_options(options: ArgumentParser) -> None:
    group = options.add_mutually_exclusive_group(required=True)
    group.add_argument("--sources", metavar="FOLDER", help="the raw tables, as Parquet")
    group.add_argument(
        "--source-schema", metavar="SCHEMA", help="the raw tables, in the catalog"
    )


def _add_target_option(options: ArgumentParser) -> None:
    options.add_argument(
        "--target", required=True, metavar="FOLDER", help="where tables are kept"
    )


def _add_warehouse_options(options: ArgumentParser) -> None:
    _add_target_option(options)
    options.add_argument(
        "--schema", default=DEFAULT_SCHEMA, help="default: %(default)s"
    )
    for flag, placeholder in (("--custom-schema", "SCHEMA"), ("--alias", "NAME")):
        options.add_argument(
            flag,
            type=_parse_assignment,
            action="append",
            default=[],
            metavar=f"MODEL={placeholder}",
            help=f"another {placeholder.lower()} for one model; may be repeated",
        )


def _add_as_of_option(options: ArgumentParser) -> None:
    today = datetime.now(UTC).date()
    options.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=today,
        help="the report day; default: today",
    )


def _add_select_option(options: ArgumentParser) -> None:
    options.add_argument(
        "--select",
        nargs="+",
        choices=list(MODELS),
        default=list(MODELS),
        metavar="MODEL",
        help="only these of: %(choices)s",
    )


def _add_build_options(options: ArgumentParser) -> None:
    options.add_argument(
        "--start",
        type=date.fromisoformat,
        default=CALENDAR_START,
        help="the first calendar day",
    )
    options.add_argument(
        "--exact", action="store_true", help="exact instead of classic rules"
    )
    options.add_argument(
        "--rolling-days", type=int, help="the length of the rolling span"
    )
    options.add_argument(
        "--gated", action="store_true", help="build nothing on a failed test"
    )
    options.add_argument("--run-id", help="repeat a stopped run's id to resume it")
    options.add_argument(
        "--retries", type=int, default=1, help="per model; default: %(default)s"
    )
    options.add_argument(
        "--threads", type=int, default=DEFAULT_THREADS, help="models built at once"
    )


def _add_load_options(options: ArgumentParser) -> None:
    for flag, help_suffix in (
        ("--loaded-since", "from this time on"),
        ("--loaded-before", "earlier"),
    ):
        options.add_argument(
            flag,
            type=datetime.fromisoformat,
            metavar="TIME",
            help=f"only rows loaded {help_suffix}",
        )


def _add_date_range_options(options: ArgumentParser) -> None:
    for flag in ("--first-day", "--last-day"):
        options.add_argument(
            flag, type=date.fromisoformat, required=True, help="included"
        )


def _add_stream_options(options: ArgumentParser) -> None:
    options.add_argument("job", choices=list(commands.STREAMS))
    options.add_argument(
        "--interval", help='keep running, with a batch every "1 minute", say'
    )


def _add_query_subcommands(options: ArgumentParser) -> None:
    """Add a subcommand per built-in query, with an option for each keyword-only argument."""
    subparsers = options.add_subparsers(required=True, metavar="NAME")
    for name, query_fn in discover_queries().items():
        query_parser = subparsers.add_parser(name, description=query_fn.__doc__)
        _add_source_folder_option(query_parser)
        query_parser.add_argument(
            "--output", metavar="FOLDER", help="a new folder for the whole result"
        )
        query_parser.add_argument(
            "--format", default="parquet", help="of the output; default: parquet"
        )
        keyword_defaults = query_fn.__kwdefaults__ or {}
        for keyword, default in keyword_defaults.items():
            is_list = isinstance(default, tuple)
            query_parser.add_argument(
                "--" + keyword.replace("_", "-"),
                type=_ARG_PARSERS.get(type(default[0] if is_list else default), str),
                nargs="*" if is_list else None,
                default=default,
                help="default: %(default)s",
            )
        query_parser.set_defaults(job=query_fn, keywords=list(keyword_defaults))


def _parse_assignment(text: str) -> tuple[str, str]:
    model, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected MODEL=VALUE, not {text!r}")
    return model, value

"""The command line. Any failure ends the process with an error."""

import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from contextlib import suppress
from datetime import date

from pyspark.sql import SparkSession

from quaystar import commands
from quaystar.model import EXTRACTS
from quaystar.reports.stored import REPORTS
from quaystar.runtime import cleanup_scratch
from quaystar.sinks.database import URL_SETTING
from quaystar.sources.extracts import FORMATS

type Command = Callable[[SparkSession, Namespace], None]
type OptionGroup = Callable[[ArgumentParser], None]

REPEATABLE_ARG_OPTIONS = {"action": "append", "default": [], "metavar": "NAME=VALUE"}


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command, and remove its scratch files and tables afterwards."""
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("quaystar").setLevel(logging.INFO)
    # Without a metastore, Spark would forget the tables as soon as the command ends.
    builder = SparkSession.builder.appName(
        f"quaystar {options.command}"
    ).enableHiveSupport()
    spark = builder.getOrCreate()
    try:
        options.run(spark, options)
    finally:
        cleanup_scratch(spark)


def build_parser() -> ArgumentParser:
    """One subcommand for each `run_` function of `quaystar.commands`."""
    root = ArgumentParser(prog="quaystar")
    choices = root.add_subparsers(dest="command", required=True)

    def command(run: Command, *groups: OptionGroup) -> ArgumentParser:
        name = run.__name__.removeprefix("run_")
        parser = choices.add_parser(name, help=run.__doc__, description=run.__doc__)
        parser.set_defaults(run=run)
        for add_group in groups:
            add_group(parser)
        return parser

    refresh = command(commands.run_refresh, _store, _extracts, _export, _load_date)
    refresh.add_argument(
        "--export-format", default="parquet", help="'' for the catalog's own"
    )
    refresh.add_argument("--export-option", type=_assignment, **REPEATABLE_ARG_OPTIONS)
    refresh.add_argument(
        "--strict", action="store_true", help="fail on any malformed cell"
    )
    refresh.add_argument(
        "--stepwise",
        action="store_true",
        help="store each extract before cleaning the next",
    )
    refresh.add_argument(
        "--ignore-case",
        action="store_true",
        help="let the facts ignore case and trailing spaces",
    )
    refresh.add_argument(
        "--database", action="store_true", help=f"also load into {URL_SETTING}"
    )

    check = command(commands.run_check, _store, _export)
    check.add_argument(
        "--loaded-on",
        type=date.fromisoformat,
        help="also require this load date, and no nulls",
    )
    check.add_argument(
        "--database", action="store_true", help=f"also reconcile {URL_SETTING}"
    )

    sql = command(commands.run_sql, _store, _parameters, _result)
    sql.add_argument("text")
    sql.add_argument("--database", action="store_true", help=f"run it in {URL_SETTING}")

    command(commands.run_totals, _store, _export, _result)
    command(commands.run_preview, _store, _result).add_argument("tables", nargs="*")
    command(commands.run_superseded, _store).add_argument("tables", nargs="*")
    command(commands.run_report, _store, _parameters, _result).add_argument(
        "name", choices=REPORTS
    )

    query = command(
        commands.run_query, _base_folder, _parameters, _result, _store_for_result
    )
    query.add_argument("name", choices=commands.QUERIES)

    infer = command(commands.run_infer, _result, _store_for_result)
    infer.add_argument("path")
    infer.add_argument("--separator", default=",")

    ingest = command(commands.run_ingest, _store)
    ingest.add_argument("extract", choices=[extract.name for extract in EXTRACTS])
    ingest.add_argument(
        "--drop-folder", required=True, help="holds <extract>/<name>.csv"
    )

    adopt = command(commands.run_adopt, _store, _load_date)
    adopt.add_argument(
        "--drop-folder", required=True, help="holds <any name>/<name>.csv"
    )

    increment = command(commands.run_increment, _store, _extracts, _load_date)
    increment.add_argument("extract", choices=commands.INCREMENTAL_LOADERS)

    stream = command(commands.run_stream, _store, _extracts)
    stream.add_argument("name", choices=commands.STREAMS)
    stream.add_argument(
        "--checkpoints", required=True, help="durable folder for the job's state"
    )
    stream.add_argument("--files-per-batch", type=int)
    stream.add_argument(
        "--interval", help="such as '1 minute'; by default, catch up and end"
    )

    command(commands.run_train, _store, _model)
    command(commands.run_score, _store, _model, _result)
    return root


def _store(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--store", required=True, help="catalog namespace of the stored tables"
    )


def _store_for_result(parser: ArgumentParser) -> None:
    parser.add_argument("--store", help="catalog namespace for --into")


def _base_folder(parser: ArgumentParser) -> None:
    parser.add_argument("--base-folder", required=True, help="folder of the extracts")


def _extracts(parser: ArgumentParser) -> None:
    _base_folder(parser)
    parser.add_argument("--format", choices=FORMATS, default="csv")
    parser.add_argument(
        "--multiline", action="store_true", help="cells may hold line breaks"
    )


def _export(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--export-project", required=True, help="Spark catalog of the export"
    )
    parser.add_argument(
        "--export-dataset", required=True, help="namespace in that catalog"
    )


def _load_date(parser: ArgumentParser) -> None:
    parser.add_argument("--load-date", type=date.fromisoformat, default=date.today())


def _model(parser: ArgumentParser) -> None:
    parser.add_argument("name", choices=commands.MODELS)
    parser.add_argument("--model", required=True, help="folder of the saved model")


def _parameters(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--set", type=_typed_assignment, help="a parameter", **REPEATABLE_ARG_OPTIONS
    )


def _result(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--show", type=int, default=100, metavar="ROWS", help="rows to print"
    )
    parser.add_argument(
        "--into", metavar="TABLE", help="store the result instead of printing it"
    )


def _assignment(text: str) -> tuple[str, str]:
    name, equals, value = text.partition("=")
    if not equals:
        raise ArgumentTypeError(f"{text!r} is not of the form NAME=VALUE")
    return name, value


def _typed_assignment(text: str) -> tuple[str, int | float | date | bool | str]:
    name, value = _assignment(text)
    for parse in (int, float, date.fromisoformat):
        with suppress(ValueError):
            return name, parse(value)
    return name, {"true": True, "false": False}.get(value, value)

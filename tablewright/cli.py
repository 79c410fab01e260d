"""Command-line interface with one subcommand per job and job parameters as arguments."""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime, time
from types import UnionType
from typing import get_args, get_origin

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tablewright.jobs import JOBS
from tablewright.operators.profiling import count_table_rows
from tablewright.plans.loading import extract_tables
from tablewright.plans.sheets import clean_file
from tablewright.plans.staff_reports import run_sql
from tablewright.session import build_session
from tablewright.sources.catalog import DATABASE
from tablewright.sources.jdbc import Database, DatabaseError

# Environment variables holding the database credentials, keyed by JDBC property.
_CREDENTIAL_ENV_VARS = {
    "user": "TABLEWRIGHT_DB_USER",
    "password": "TABLEWRIGHT_DB_PASSWORD",
}

# On the command line, these parameters default to the current date or time.
_CURRENT_TIME_DEFAULTS = {"as_of": "today", "load_time": "now"}


def extract(
    spark: SparkSession,
    url: str,
    out_dir: str,
    table: Sequence[str] = (),
    connections: int = 16,
) -> DataFrame:
    """Extract tables from a JDBC database into a data directory and return their row counts.

    Each ``table`` is a catalog name, or a mapping such as ``employees=hr.staff`` if the source name
    differs. All five tables are extracted by default. Credentials are read from the environment
    variables TABLEWRIGHT_DB_USER and TABLEWRIGHT_DB_PASSWORD.
    """
    catalog = {table_def.name: table_def for table_def in DATABASE}
    sources = {}
    for name, _, source in (spec.partition("=") for spec in table or catalog):
        if name not in catalog:
            raise ValueError(
                f"Unknown table {name!r}; choose from {', '.join(catalog)}"
            )
        sources[catalog[name]] = source or catalog[name].sql_name
    credentials = {
        key: os.environ[name]
        for key, name in _CREDENTIAL_ENV_VARS.items()
        if name in os.environ
    }
    extracted = extract_tables(
        spark, Database(url, credentials, connections), sources, out_dir
    )
    return count_table_rows(
        {table_def.name: df for table_def, df in extracted.items()}, "table_name"
    )


COMMANDS = {
    **JOBS,
    **{command.__name__: command for command in (clean_file, run_sql, extract)},
}


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = COMMANDS
) -> None:
    """Run a command, then show the first result rows or write the full result to Parquet."""
    parser = _build_parser(jobs)
    options = vars(parser.parse_args(argv))
    command, master, num_rows, result_dir = map(
        options.pop, ("command", "master", "show", "result")
    )
    logging.basicConfig(format="%(message)s")
    logging.getLogger("tablewright").setLevel(logging.INFO)
    try:
        result_df = jobs[command](build_session(master), **options)
        if result_dir:
            result_df.write.parquet(result_dir, mode="errorifexists")
        else:
            result_df.show(num_rows, truncate=40)
    except (ValueError, DatabaseError, AnalysisException) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def _build_parser(jobs: Mapping[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tablewright", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for name, job in jobs.items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_argument(subparser, parameter)
        subparser.add_argument(
            "--master", help="Spark master, if not given to spark-submit"
        )
        subparser.add_argument("--show", type=int, default=20, help="rows to print")
        subparser.add_argument(
            "--result", help="save the result to this new Parquet folder instead"
        )
    return parser


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    annotation = parameter.annotation
    default = _CURRENT_TIME_DEFAULTS.get(parameter.name, parameter.default)
    flag = "--" + parameter.name.replace("_", "-")
    if default is parameter.empty:
        parser.add_argument(parameter.name)
    elif get_origin(annotation) is Sequence:
        parser.add_argument(flag, action="extend", nargs="+", default=list(default))
    else:
        bool_kwargs = {"action": argparse.BooleanOptionalAction}
        kwargs = (
            bool_kwargs
            if annotation is bool
            else {"type": _get_type_converter(annotation)}
        )
        help_text = None if default is None else "default: %(default)s"
        parser.add_argument(flag, default=default, help=help_text, **kwargs)


def _get_type_converter(annotation: type) -> Callable[[str], object]:
    if get_origin(annotation) is UnionType:
        annotation = get_args(annotation)[0]
    return moment if annotation is datetime else annotation


def moment(text: str) -> datetime:
    """Parse an ISO date or datetime, ``today`` (start of the current day), or ``now``."""
    keywords = {"today": datetime.combine(date.today(), time()), "now": datetime.now()}
    return keywords.get(text) or datetime.fromisoformat(text)

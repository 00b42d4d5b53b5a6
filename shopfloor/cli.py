"""Command-line interface: ``python -m shopfloor JOB DATA_DIR [options]``."""

from __future__ import annotations

import argparse
import inspect
import logging
import re
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from shopfloor.functions.dates import Quarter
from shopfloor.models import queries as models
from shopfloor.plans import corrections, loads, publishing, staging, upserts
from shopfloor.quality import queries as quality
from shopfloor.reports import queries as reports
from shopfloor.schema import DIMENSIONS
from shopfloor.session import create_session
from shopfloor.sources.sheets import read_sheet
from shopfloor.streaming import queries as streaming
from shopfloor.warehouse.catalog import publish_views
from shopfloor.warehouse.tables import open_star

Job = Callable[..., DataFrame]


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Return the modules' public functions by name. Each takes a session and a data directory."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


JOBS = discover_jobs(
    loads,
    corrections,
    staging,
    upserts,
    publishing,
    quality,
    reports,
    streaming,
    models,
)


def sql(spark: SparkSession, data_dir: str, query: str) -> DataFrame:
    """Run your own SQL query on the reporting views."""
    publish_views(open_star(spark, data_dir))
    return spark.sql(query)


def quarter(text: str) -> Quarter:
    """Parse a quarter string such as 2024Q3."""
    match = re.fullmatch(r"(\d{4})Q([1-4])", text)
    if not match:
        raise ValueError(text)
    return int(match[1]), int(match[2])


class Conditions(argparse.Action):
    """Collect COLUMN=VALUE arguments into a dict of lists. Repeated columns accumulate values."""

    def __call__(self, parser, namespace, values, option_string=None):
        filters = getattr(namespace, self.dest, {})
        for column, separator, value in (arg.partition("=") for arg in values):
            if not separator:
                parser.error(f"{option_string} takes COLUMN=VALUE, not {column}")
            filters.setdefault(column, []).append(value)
        setattr(namespace, self.dest, filters)


# Each subcommand accepts only the arguments that appear in its function's signature.
_ARGUMENTS = {
    "data_dir": {"help": "folder of NAME.parquet tables, or a warehouse"},
    "target": {
        "help": "folder to write to (default: a new one in spark.checkpoint.dir)"
    },
    "database": {"help": "catalog database that shows the warehouse's tables"},
    "exports": {"help": "CSV files to read instead of the table of export lines"},
    "inbox": {"help": "folder in which the stream's Parquet files arrive"},
    "max_bytes": {"type": int, "help": "most bytes of files that one increment takes"},
    "case_blind": {
        "action": "store_true",
        "help": "let keys match that differ only in case",
    },
    "dimension": {"choices": [dimension.name for dimension in DIMENSIONS]},
    "batch_ids": {
        "nargs": "+",
        "type": int,
        "required": True,
        "help": "batches to withdraw",
    },
    "first": {
        "type": date.fromisoformat,
        "help": "first day to search, such as 2024-03-01",
    },
    "last": {"type": date.fromisoformat, "help": "last day to search"},
    "where": {"nargs": "+", "action": Conditions, "metavar": "COLUMN=VALUE"},
    "categories": {"nargs": "+", "help": "product categories"},
    "quarters": {"nargs": "+", "type": quarter, "help": "quarters, such as 2024Q3"},
    "codes": {"nargs": "+", "help": "codes to watch"},
    "column": {"help": "column that holds the codes"},
    "start": {
        "type": date.fromisoformat,
        "help": "first day to predict, such as 2024-10-01",
    },
    "query": {"help": "a SELECT statement in Spark SQL"},
    "path": {"help": "files with the spreadsheet's column headings"},
    "quarantine": {"help": "new folder for the rows with unreadable numbers"},
    "file_format": {"choices": ["csv", "json", "orc", "parquet"]},
    "batch_id": {"type": int, "help": "number of the batch that the rows become"},
    "after": {"type": int, "help": "highest src_seq given out so far"},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one of the production jobs."""
    parser = argparse.ArgumentParser(
        prog="shopfloor", description="Factory production analytics."
    )
    run_command(parser, JOBS | {"sql": sql, "read_sheet": read_sheet}, argv)


def run_command(
    parser: argparse.ArgumentParser,
    commands: Mapping[str, Job],
    argv: Sequence[str] | None = None,
) -> None:
    """Run the selected command and show its first rows, or write the full result as Parquet."""
    _add_subcommands(parser, commands)
    arguments = vars(parser.parse_args(argv))
    command = arguments.pop("command")
    output = arguments.pop("output")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("shopfloor").setLevel(logging.INFO)
    result = command(create_session(), **arguments)
    if output is None:
        result.show(truncate=False)
    else:
        result.write.parquet(output)


def _add_subcommands(
    parser: argparse.ArgumentParser, commands: Mapping[str, Job]
) -> None:
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, command in commands.items():
        description = inspect.getdoc(command)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(command=command)
        subparser.add_argument(
            "--output", help="new folder in which to save the result as Parquet"
        )
        for argument, parameter in inspect.signature(command).parameters.items():
            if argument in _ARGUMENTS:
                flag = (
                    argument
                    if parameter.default is parameter.empty
                    else f"--{argument}"
                )
                subparser.add_argument(
                    flag, default=argparse.SUPPRESS, **_ARGUMENTS[argument]
                )

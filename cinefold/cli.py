"""Command-line interface: `python -m cinefold <command> --help`.

Every job is exposed as a command, with its keyword parameters as options. This module defines the
commands that access a database, a search engine, or files outside a single data directory.
"""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from types import UnionType
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from cinefold.catalog import Catalog
from cinefold.job import discover_jobs
from cinefold.plans.documents.collections import configure_collections
from cinefold.plans.documents.movies import INDEXED_WRITER_ROLES
from cinefold.plans.intake.loads import extract_changes, load_access_log, load_dump
from cinefold.plans.sync.index import SearchIndex
from cinefold.plans.sync.run import run_sync
from cinefold.plans.sync.state import SyncState
from cinefold.plans.upkeep.capture import capture_changes
from cinefold.session import build_session
from cinefold.sinks.delivery import Receiver
from cinefold.sinks.receivers import HttpReceiver
from cinefold.sources.database import Database
from cinefold.sources.dumps import write_dump
from cinefold.sources.tables import read_catalog
from cinefold.storage.location import Location
from cinefold.storage.store import open_store
from cinefold.streaming.jobs import run_view

# JDBC credentials are read from the environment to keep them out of process listings.
_CREDENTIAL_ENV_VARS = {"user": "CINEFOLD_DB_USER", "password": "CINEFOLD_DB_PASSWORD"}

_ARGPARSE_KWARGS_BY_TYPE = {
    str: {},
    int: {"type": int},
    float: {"type": float},
    bool: {"action": argparse.BooleanOptionalAction},
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    datetime: {"type": datetime.fromisoformat, "metavar": "ISO_INSTANT"},
    timedelta: {
        "type": lambda text: timedelta(seconds=float(text)),
        "metavar": "SECONDS",
    },
    tuple[str, ...]: {"nargs": "+"},
    Receiver: {"type": HttpReceiver, "metavar": "SEARCH_ENGINE_URL"},
}


def _load_catalog(spark: SparkSession, source: str) -> Catalog:
    if not source.startswith("jdbc:"):
        return read_catalog(spark, source)
    credentials = {
        name: os.environ[var]
        for name, var in _CREDENTIAL_ENV_VARS.items()
        if var in os.environ
    }
    return Database(source, credentials).catalog(spark)


def sync(
    spark: SparkSession,
    source: str,
    index_dir: str,
    state_dir: str,
    lookback: timedelta = timedelta(0),
    receiver: Receiver | None = None,
    writer_roles: tuple[str, ...] = INDEXED_WRITER_ROLES,
    films_per_part: int | None = None,
) -> DataFrame:
    """Run one sync from a data directory or JDBC URL and count the documents written per index."""
    index = SearchIndex(Location(spark, index_dir))
    state = SyncState(Location(spark, state_dir))
    previous_version = index.store.version
    catalog = _load_catalog(spark, source)
    collections = configure_collections(writer_roles, films_per_part)
    run_sync(catalog, index, state, lookback, receiver, collections)
    return index.written_after(previous_version).groupBy("index_name").count()


def extract(
    spark: SparkSession, source: str, output_dir: str, since: datetime | None = None
) -> DataFrame:
    """Extract changed films, people and genres from a JDBC URL into typed tables."""
    return extract_changes(
        _load_catalog(spark, source), open_store(spark, output_dir), since
    )


def dump(spark: SparkSession, source: str, dump_dir: str) -> None:
    """Export the catalogue from a data directory or JDBC URL as JSON Lines."""
    write_dump(_load_catalog(spark, source), Location(spark, dump_dir))


def load(spark: SparkSession, dump_dir: str, output_dir: str) -> DataFrame:
    """Load a dump into typed tables, quarantine malformed lines, and report control totals."""
    return load_dump(Location(spark, dump_dir), open_store(spark, output_dir))


def load_requests(
    spark: SparkSession, log_files: tuple[str, ...], output_dir: str
) -> DataFrame:
    """Load the web proxy's access logs into the request table and quarantine malformed lines."""
    return load_access_log(log_files, open_store(spark, output_dir))


def capture(
    spark: SparkSession,
    older_dir: str,
    newer_dir: str,
    taken_at: datetime,
    output_dir: str,
    first_edit_id: int = 1,
) -> DataFrame:
    """Diff two catalogue snapshots into the three edit logs and list the changes."""
    older = read_catalog(spark, older_dir)
    newer = read_catalog(spark, newer_dir)
    return capture_changes(
        older, newer, taken_at, open_store(spark, output_dir), first_edit_id
    )


def compact(spark: SparkSession, store_dir: str) -> None:
    """Compact a store's upserted tables and print the directories it no longer uses."""
    store = open_store(spark, store_dir)
    store.compact()
    for folder in store.unused_folders():
        print(folder.uri)


def _get_command_parameters(command: Callable) -> list[inspect.Parameter]:
    """Return a command's parameters, excluding the session.

    Streaming jobs forward their `**kwargs` to `run_view`, so its optional parameters are included.
    """
    params = list(inspect.signature(command).parameters.values())[1:]
    if params[-1].kind is inspect.Parameter.VAR_KEYWORD:
        return params[:-1] + [
            param
            for param in _get_command_parameters(run_view)
            if param.default is not param.empty
        ]
    return params


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    hint = parameter.annotation
    kwargs = _ARGPARSE_KWARGS_BY_TYPE[
        get_args(hint)[0] if isinstance(hint, UnionType) else hint
    ]
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name, **kwargs)
    else:
        help_text = (
            None if parameter.default is None else f"default: {parameter.default}"
        )
        flag = "--" + parameter.name.replace("_", "-")
        parser.add_argument(flag, default=argparse.SUPPRESS, help=help_text, **kwargs)


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        "cinefold", description="Spark jobs for a film catalogue."
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    builtin_commands = {
        command.__name__: command
        for command in (sync, extract, dump, load, load_requests, capture, compact)
    }
    for name, command in (builtin_commands | discover_jobs()).items():
        description = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(command=command)
        for parameter in _get_command_parameters(command):
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--save-result", metavar="DIR", help="write the result here as Parquet"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, then save its result or show the first rows."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    result_dir = options.pop("save_result")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    settings = dict(setting.split("=", 1) for setting in options.pop("conf"))
    result = command(build_session(settings=settings), **options)
    if result is None:
        return
    if result_dir:
        result.write.parquet(result_dir)
    else:
        result.show()

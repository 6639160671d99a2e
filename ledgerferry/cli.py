"""Command-line interface: one subcommand per job, with arguments derived from its signature."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from types import ModuleType

from pyspark.sql import DataFrame

from ledgerferry.audit import jobs as audit
from ledgerferry.catalog import jobs as catalog
from ledgerferry.dialects import Dialect, Direction
from ledgerferry.errors import LedgerferryError
from ledgerferry.loadlog import jobs as loadlog
from ledgerferry.marts import jobs as marts
from ledgerferry.models import jobs as models
from ledgerferry.plans import jobs as plans
from ledgerferry.plans import operations
from ledgerferry.records import jobs as records
from ledgerferry.reports import jobs as reports
from ledgerferry.runtime import build_session
from ledgerferry.sources.scratch import scratch_scope
from ledgerferry.streaming import jobs as streaming

Job = Callable[..., DataFrame]

# argparse options keyed by parameter annotation. All other arguments are parsed as strings.
ARGUMENT_TYPES = {
    bool: {"action": "store_true"},
    int: {"type": int},
    date: {"type": date.fromisoformat},
    Dialect: {"type": Dialect, "choices": list(Dialect)},
    Direction: {"type": Direction, "choices": list(Direction)},
    int | None: {"type": int},
}
ARGUMENT_HELP = {
    "as_of": "the day from which the report looks back",
    "cutoff": "learn from before this day, predict from it on",
    "data_dir": "a folder with one <table>.parquet per table",
    "db_name": "the name under which the database is exported",
    "delivery_no": "the number of this delivery, counted from 1",
    "dialect": "the engine whose semantics the marts follow",
    "direction": "the engine to leave and the one to move to",
    "engine": "the engine whose type names and spelling of values the export has",
    "every": "keep running and look for new files this often, e.g. '1 minute'",
    "keep": "how many files to keep per folder and family",
    "log_dir": "a folder with one <load_id>.log per load, and loads.jsonl",
    "n_products": "how many products to list per entity and year",
    "n_slices": "how many ranges to cut each table into",
    "namespace": "the catalog database that gets the views",
    "new_dir": "the data folder to create",
    "number": "the snapshot's number",
    "prefix": "what the names of the ERP's tables start with",
    "resume": "continue after the last finished step instead of starting afresh",
    "source": "a data folder or a JDBC URL",
    "strict": "also refuse a staging copy that has tables which the source lacks",
    "table": "the table to use",
    "target": "the folder that keeps stored results and progress between runs",
    "url": "a JDBC URL, without the login",
    "version": "the version's number",
}


def get_folder_jobs() -> dict[str, Job]:
    """Return the jobs that require only a SparkSession and a data folder, keyed by name."""
    modules = plans, catalog, records, audit, loadlog, marts, reports, streaming, models
    return {
        name: job for module in modules for name, job in discover_jobs(module).items()
    }


def discover_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in a module, keyed by name."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
        if not name.startswith("_")
    }


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, defaulting to the migration and mart jobs."""
    parser = argparse.ArgumentParser(
        prog="ledgerferry", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in (jobs or discover_jobs(operations) | get_folder_jobs()).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--output", help="a new folder for the result; else it is shown"
        )
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            _add_argument(subparser, parameter)
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> int:
    arguments = vars(build_parser(jobs).parse_args(argv))
    job = arguments.pop("job")
    output = arguments.pop("output")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ledgerferry").setLevel(logging.INFO)
    try:
        with scratch_scope():
            _write_or_show(job(build_session(), **arguments), output)
    except LedgerferryError as error:
        print(f"ledgerferry: {error}", file=sys.stderr)
        return 1
    return 0


def _write_or_show(result: DataFrame, output: str | None) -> None:
    if output:
        result.write.parquet(output)
    else:
        result.show(50, truncate=False)


def _add_argument(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    type_options = ARGUMENT_TYPES.get(parameter.annotation, {})
    help_text = ARGUMENT_HELP[parameter.name]
    if parameter.default is parameter.empty:
        subparser.add_argument(parameter.name, help=help_text, **type_options)
    else:
        option = "--" + parameter.name.replace("_", "-")
        help_text += " (default: %(default)s)" if parameter.default else ""
        subparser.add_argument(
            option, default=parameter.default, help=help_text, **type_options
        )

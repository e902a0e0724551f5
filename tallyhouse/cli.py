"""Run reports and jobs from the command line or with ``spark-submit``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tallyhouse.catalogue import get_all_reports
from tallyhouse.plans.areas.boundaries import read_boundary_editions
from tallyhouse.plans.cases.charts import report_daily_cases
from tallyhouse.plans.infections.rates import report_regional_rates
from tallyhouse.plans.league.standings import export_standings
from tallyhouse.plans.lifespans.estimates import report_lifespan_change
from tallyhouse.plans.sales.loading import (
    load_sales,
    refresh_sales,
    summarise_sales_files,
)
from tallyhouse.plans.sales.merging import fold_sales
from tallyhouse.plans.sales.model import score_price_model
from tallyhouse.session import build_session
from tallyhouse.sources.stored import StoredTable
from tallyhouse.streaming.cases import keep_weekly_cases_current
from tallyhouse.streaming.infections import fold_estimates, keep_latest_estimates
from tallyhouse.streaming.league import keep_standings_current
from tallyhouse.streaming.sales import (
    keep_sales_current,
    score_new_sales,
    summarise_new_sales,
)

JOBS = [
    load_sales,
    refresh_sales,
    summarise_sales_files,
    score_price_model,
    export_standings,
    report_daily_cases,
    report_regional_rates,
    report_lifespan_change,
    read_boundary_editions,
    keep_sales_current,
    summarise_new_sales,
    score_new_sales,
    keep_standings_current,
    keep_weekly_cases_current,
    keep_latest_estimates,
    fold_sales,
    fold_estimates,
]

# Report and job parameters exposed as command-line options.
OPTIONS = {
    "data_dir": {"help": "folder of Parquet tables"},
    "source": {"help": "path or URI of the input files"},
    "output": {"help": "folder for the tables that the job keeps"},
    "complete_file": {"help": "Parquet table of all sales, as text"},
    "table_format": {"help": "file format of the stored tables"},
    "partition_by_year": {
        "action": "store_true",
        "help": "partition the clean table by year",
    },
    "one_competition": {
        "action": "store_true",
        "help": "the files have no league or season",
    },
    "multiline": {
        "action": "store_true",
        "help": "quoted CSV fields may hold line breaks",
    },
    "strict": {
        "action": "store_true",
        "help": "fail on bad values rather than blank them",
    },
    "files_per_batch": {
        "type": int,
        "help": "most files that one batch of a stream reads",
    },
    "viewer_code": {"help": "area whose manager's view is wanted"},
    "count": {"type": int, "help": "number of rows to list"},
    "fraction": {"type": float, "help": "chance that a row is sampled"},
    "seed": {"type": int, "help": "seed of the random draw"},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, then show or save its result if it returns a DataFrame."""
    options = vars(_build_parser().parse_args(argv))
    run, save_to, save_format = (
        options.pop(name) for name in ("run", "save_to", "save_format")
    )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)

    spark = build_session(f"tallyhouse {run.__name__}")
    if "complete_file" in options:
        options["complete_file"] = spark.read.parquet(options["complete_file"])
    result = run(spark, **options)
    if not isinstance(result, DataFrame):
        return
    if save_to:
        StoredTable(spark, save_to, save_format).overwrite(result)
    else:
        result.show(truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyhouse", description="Run a job or a report."
    )
    commands = parser.add_subparsers(required=True, metavar="command")
    for run in [*JOBS, *get_all_reports().values()]:
        description = inspect.getdoc(run)
        summary = description.splitlines()[0].replace("%", "%%")
        _add_options(
            commands.add_parser(run.__name__, help=summary, description=description),
            run,
        )
    return parser


def _add_options(command: argparse.ArgumentParser, run: Callable) -> None:
    signature = inspect.signature(run)
    command.set_defaults(run=run, save_to=None, save_format="parquet")
    for name, parameter in signature.parameters.items():
        if name in OPTIONS:
            command.add_argument(
                f"--{name.replace('_', '-')}",
                required=parameter.default is parameter.empty,
                default=argparse.SUPPRESS,
                **OPTIONS[name],
            )
    if signature.return_annotation is DataFrame:
        command.add_argument(
            "--save-to", help="store the result here instead of showing its start"
        )
        command.add_argument("--save-format", help="file format of the stored result")

"""Run one corpus report from the command line or with ``spark-submit``."""

import argparse
import inspect
from collections.abc import Sequence

from tallyhouse.catalogue import discover_reports
from tallyhouse.llm import reports
from tallyhouse.session import build_session
from tallyhouse.sources.stored import StoredTable


def main(argv: Sequence[str] | None = None) -> None:
    """Run a report, then show or save its result."""
    parser = argparse.ArgumentParser(prog="tallyhouse.llm", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="report")
    for name, report in discover_reports(reports).items():
        command = commands.add_parser(
            name, help=inspect.getdoc(report).replace("%", "%%")
        )
        command.add_argument(
            "--data-dir", required=True, help="folder of Parquet tables"
        )
        command.add_argument(
            "--save-to", help="store the result here instead of showing its start"
        )
        command.set_defaults(report=report)
    options = parser.parse_args(argv)

    spark = build_session(f"tallyhouse {options.report.__name__}")
    result = options.report(spark, options.data_dir)
    if options.save_to:
        StoredTable(spark, options.save_to).overwrite(result)
    else:
        result.show(truncate=40)


if __name__ == "__main__":
    main()

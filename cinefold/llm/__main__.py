"""Command-line interface: `python -m cinefold.llm <report> <data_dir> <result_dir>`."""

import argparse

from cinefold.llm.queries import REPORTS
from cinefold.session import build_session

parser = argparse.ArgumentParser(
    "python -m cinefold.llm", description="Reports on a text corpus."
)
subparsers = parser.add_subparsers(required=True, metavar="report")
for report in REPORTS:
    command = subparsers.add_parser(
        report.__name__, help=report.__doc__, description=report.__doc__
    )
    command.set_defaults(report=report)
    command.add_argument(
        "data_dir", help="holds documents.parquet and the tables beside it"
    )
    command.add_argument("result_dir", help="a new folder for the result, as Parquet")

if __name__ == "__main__":
    options = parser.parse_args()
    options.report(build_session(), options.data_dir).write.parquet(options.result_dir)

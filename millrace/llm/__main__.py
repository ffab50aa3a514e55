"""Run one corpus query and write its result: `python -m millrace.llm NAME --source FOLDER --output FOLDER`."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from millrace.llm.queries import QUERIES
from millrace.session import build_spark_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(
        prog="millrace.llm",
        description="Prepare a text corpus for training language models.",
    )
    parser.add_argument(
        "--master", help="such as local[8]; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(dest="name", metavar="NAME", required=True)
    for name, query in QUERIES.items():
        subparser = subparsers.add_parser(
            name, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument(
            "--source",
            required=True,
            help="the folder that holds the tables as <name>.parquet",
        )
        subparser.add_argument(
            "--output", required=True, help="a new Parquet folder for the result"
        )
    args = parser.parse_args(argv)
    QUERIES[args.name](build_spark_session(args.master), args.source).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()

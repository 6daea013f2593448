"""Command-line interface for the corpus operators: ``python -m wardlake.llm <query> <data_dir> <output>``."""

import argparse
from collections.abc import Sequence
from inspect import getdoc, getmembers, isfunction

from wardlake.llm import queries
from wardlake.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run one of the `queries` and write its result as a new Parquet table."""
    parser = argparse.ArgumentParser(
        prog="wardlake.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for name, query in getmembers(
        queries,
        lambda member: isfunction(member) and member.__module__ == queries.__name__,
    ):
        subparser = subparsers.add_parser(name, help=getdoc(query).replace("`", ""))
        subparser.add_argument("data_dir")
        subparser.add_argument("output")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = build_session(f"wardlake {args.query.__name__}")
    args.query(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()

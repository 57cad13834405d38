"""CLI for the corpus queries. Run `python -m reelspark.llm --help` to list them."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from reelspark.llm import queries
from reelspark.session import create_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="reelspark.llm", description="Apply one operator to a corpus folder."
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        required = [
            key
            for key, param in inspect.signature(query).parameters.items()
            if param.default is param.empty
        ]
        if required == ["spark", "corpus_dir"]:
            subparser = subparsers.add_parser(
                name, help=query.__doc__, description=query.__doc__
            )
            subparser.add_argument(
                "--corpus", required=True, help="folder of the corpus tables"
            )
            subparser.add_argument(
                "--save",
                help="new folder to write the result to (default: show its first rows)",
            )
            subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    result = args.query(
        SparkSession.getActiveSession() or create_session(), args.corpus
    )
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=60)


if __name__ == "__main__":
    main()

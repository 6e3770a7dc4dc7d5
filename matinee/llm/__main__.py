"""Run a named corpus query from the command line."""

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from matinee.llm.queries import NAMED_QUERIES
from matinee.runtime import session_builder


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the selected query and write its result to a new Parquet directory."""
    parser = ArgumentParser(prog="matinee.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in NAMED_QUERIES:
        subparser = subparsers.add_parser(query.__name__, help=inspect.getdoc(query))
        subparser.set_defaults(query=query)
        subparser.add_argument("data", help="folder of input tables")
        subparser.add_argument("output", help="new folder to write")
    args = parser.parse_args(argv)
    args.query(spark or session_builder().getOrCreate(), args.data).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()

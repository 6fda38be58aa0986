"""CLI for the corpus queries: `python -m linepulse.llm NAME --corpus FOLDER --output FOLDER`."""

import argparse
from collections.abc import Sequence
from inspect import getmembers, isfunction

from pyspark.sql import SparkSession

from linepulse.llm import queries
from linepulse.session import build_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    registry = {
        name: query
        for name, query in getmembers(queries, isfunction)
        if query.__module__ == queries.__name__
    }
    parser = argparse.ArgumentParser(
        prog="linepulse.llm", description="Apply one operator to a whole corpus."
    )
    parser.add_argument("name", choices=registry)
    parser.add_argument(
        "--corpus",
        required=True,
        help="folder that holds documents.parquet and its companions",
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the result as Parquet"
    )
    args = parser.parse_args(argv)
    registry[args.name](spark or build_session(), args.corpus).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()

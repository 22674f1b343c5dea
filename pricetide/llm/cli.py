"""Command-line interface for running a corpus query against a data directory."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from pricetide.llm import queries
from pricetide.session import build_session


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions in `queries` with the signature `(spark, data_dir)`, keyed by name."""
    return {
        name: function
        for name, function in inspect.getmembers(queries, inspect.isfunction)
        if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
        and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    available_queries = named_queries()
    parser = argparse.ArgumentParser(
        prog="python -m pricetide.llm",
        description="Run one corpus query, and show its first rows or write all of them to a new Parquet folder.",
        epilog="\n".join(
            f"{name}: {query.__doc__.splitlines()[0]}"
            for name, query in available_queries.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "name",
        choices=available_queries,
        metavar="NAME",
        help="one of the queries below",
    )
    parser.add_argument(
        "--data",
        required=True,
        help="folder with documents.parquet and benchmark.parquet",
    )
    parser.add_argument("--output")
    parser.add_argument(
        "--master", help="Spark master, when not started by spark-submit"
    )
    args = parser.parse_args(argv)
    result = available_queries[args.name](build_session(master=args.master), args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()

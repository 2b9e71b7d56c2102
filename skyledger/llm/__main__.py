"""Write one of the built-in corpus reports as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from skyledger.llm import queries
from skyledger.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the report named on the command line."""
    functions = inspect.getmembers(queries, inspect.isfunction)
    reports = {
        name: fn
        for name, fn in functions
        if fn.__module__ == queries.__name__ and not name.startswith("_")
    }
    parser = argparse.ArgumentParser(
        prog="python -m skyledger.llm", description=__doc__
    )
    parser.add_argument("report", choices=sorted(reports))
    parser.add_argument("--inputs", required=True, help="folder of the corpus tables")
    parser.add_argument(
        "--output", required=True, help="new Parquet folder for the result"
    )
    options = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    reports[options.report](spark, options.inputs).write.parquet(options.output)


if __name__ == "__main__":
    main()

"""Run one corpus operator on a folder of tables, and write its result to a new folder."""

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from quaystar.llm import queries
from quaystar.llm.exports import EXPORTS
from quaystar.runtime import cleanup_scratch

REPORTS = tuple(
    query
    for _, query in inspect.getmembers(queries, inspect.isfunction)
    if list(inspect.signature(query).parameters) == ["spark", "folder"]
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="python -m quaystar.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="name", required=True)
    for job in (*REPORTS, *EXPORTS):
        subparser = subparsers.add_parser(job.__name__, help=job.__doc__)
        subparser.add_argument(
            "folder", help="holds documents, labels and benchmark as Parquet"
        )
        subparser.add_argument("output", help="a folder that does not exist yet")
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"quaystar {args.name}").getOrCreate()
    try:
        if args.job in EXPORTS:
            args.job(spark, args.folder, args.output)
        else:
            args.job(spark, args.folder).write.parquet(args.output)
    finally:
        cleanup_scratch(spark)


if __name__ == "__main__":
    main()

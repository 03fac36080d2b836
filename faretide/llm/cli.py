"""CLI that runs a query over a data directory and writes the full result as Parquet."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from faretide import filesystem
from faretide.llm import queries
from faretide.session import build_session

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: Sequence[Query] = (
    queries.quality_scores,
    queries.toxicity_scores,
    queries.jaccard_components,
    queries.suffix_array_dedup,
    queries.top_inner_products,
    queries.source_mixture,
    queries.bpe_round_trip,
    queries.balanced_shards,
    queries.addressable_tokens,
)


def main(argv: Sequence[str] | None = None, offered: Sequence[Query] = QUERIES) -> None:
    """Parse the command-line arguments and run the selected query from `offered`."""
    parser = argparse.ArgumentParser(
        description="Prepare a text corpus for training on Spark."
    )
    parser.add_argument(
        "--master", help="such as local[8]; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in offered:
        summary = inspect.getdoc(query).splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            query.__name__.replace("_", "-"), help=summary
        )
        subparser.add_argument(
            "--data-dir", required=True, help="holds one TABLE.parquet per table"
        )
        subparser.add_argument(
            "--output", required=True, help="a folder that does not exist yet"
        )
        subparser.set_defaults(query=query)

    args = parser.parse_args(argv)
    spark = build_session(args.master)
    if filesystem.exists(spark, args.output):
        parser.error(f"{args.output} exists already")
    args.query(spark, args.data_dir).write.parquet(args.output)

"""Run a predefined corpus query from the command line and write the result as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from shelfline.llm import queries
from shelfline.session import build_session

QUERIES = (
    queries.url_verdicts,
    queries.quality_verdicts,
    queries.predicted_languages,
    queries.toxicity_scores,
    queries.language_model_scores,
    queries.repeated_lines,
    queries.repeated_substrings,
    queries.near_duplicate_groups,
    queries.benchmark_overlap,
    queries.source_mix,
    queries.quality_scores,
    queries.top_collocations,
    queries.whitened_embeddings,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one query and write its result to the output directory, which must not already exist."""
    parser = argparse.ArgumentParser(
        prog="python -m shelfline.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__.replace("_", "-"),
            help=query.__doc__,
            description=query.__doc__,
        )
        subparser.set_defaults(query=query)
        subparser.add_argument(
            "--data-dir", required=True, help="a folder of <table>.parquet datasets"
        )
        subparser.add_argument("--output", required=True)
    options = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(
        f"shelfline {options.query.__name__}"
    )
    options.query(spark, options.data_dir).write.parquet(options.output)


if __name__ == "__main__":
    main()

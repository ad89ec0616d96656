"""Command-line entry point: run one corpus query and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from keyweave.llm import queries
from keyweave.session import session_builder

_QUERIES = (
    queries.archive_round_trip,
    queries.repeated_passages,
    queries.source_mix,
    queries.similar_lines,
    queries.near_duplicate_groups,
    queries.benchmark_overlap,
    queries.toxicity_scores,
    queries.document_fingerprints,
    queries.quality_scores,
    queries.predicted_languages,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected query."""
    parser = argparse.ArgumentParser(prog="keyweave.llm", description=queries.__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="QUERY")
    for query in _QUERIES:
        subparser = subparsers.add_parser(query.__name__, help=query.__doc__)
        subparser.set_defaults(query=query)
        subparser.add_argument(
            "--data", required=True, help="folder that holds the tables"
        )
        subparser.add_argument(
            "--output", required=True, help="new folder for the result"
        )
    args = parser.parse_args(argv)
    spark = session_builder().appName(f"keyweave {args.command}").getOrCreate()
    args.query(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()

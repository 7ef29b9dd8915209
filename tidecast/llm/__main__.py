"""CLI entry point: ``python -m tidecast.llm <query> --data <folder> --output <folder>``."""

from __future__ import annotations

import argparse

from tidecast.llm import queries
from tidecast.session import build_session
from tidecast.sources.outputs import Output

QUERIES = (
    queries.document_languages,
    queries.repeated_strings,
    queries.near_duplicate_documents,
    queries.deduplicated_lines,
    queries.page_texts,
    queries.benchmark_leaks,
    queries.source_mix,
    queries.document_secrets,
    queries.document_licenses,
    queries.near_duplicate_embeddings,
    queries.aligned_tokens,
    queries.archived_pages,
    queries.benchmark_matches,
)


def main(argv: list[str] | None = None) -> None:
    """Run one corpus query and write the result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="tidecast.llm", description="Corpus jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        help_text = query.__doc__.replace("%", "%%")
        subparser = subparsers.add_parser(
            query.__name__.replace("_", "-"), help=help_text
        )
        subparser.set_defaults(query=query)
        subparser.add_argument(
            "--data", required=True, metavar="PATH", help="folder of the tables"
        )
        subparser.add_argument(
            "--output", required=True, metavar="PATH", help="folder for results"
        )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    Output(spark, args.output).table(args.query.__name__, args.query(spark, args.data))


if __name__ == "__main__":
    main()

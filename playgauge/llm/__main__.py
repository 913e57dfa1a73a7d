"""CLI for the corpus operators: ``python -m playgauge.llm NAME --tables FOLDER --output FOLDER``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from playgauge.llm import queries
from playgauge.session import build_session
from playgauge.sources.outputs import publish

COMMANDS = [
    queries.toxicity_scores,
    queries.document_licences,
    queries.pages_without_boilerplate,
    queries.duplicate_classes,
    queries.document_fingerprints,
    queries.exact_repeat_report,
    queries.repeated_passages,
    queries.sentence_piece_round_trip,
    queries.packed_pieces,
    queries.embedding_neighbours,
]


def main(argv: Sequence[str] | None = None) -> None:
    """Run one query, publish its result under the output folder and show the first rows."""
    parser = argparse.ArgumentParser(
        prog="playgauge.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="NAME")
    for query in COMMANDS:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument(
            "--tables",
            required=True,
            help="folder that holds documents.parquet and the others",
        )
        subparser.add_argument("--output", required=True, help="folder for the result")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    result = args.query(build_session(), args.tables)
    publish(result, f"{args.output}/{args.query.__name__}").show(truncate=60)


if __name__ == "__main__":
    main()

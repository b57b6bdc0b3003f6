"""Command-line interface for the corpus operators."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from tallytrace.llm import catalog
from tallytrace.session import build_session
from tallytrace.storage import clearing_scratch

# Operators that return a DataFrame, which the CLI writes as Parquet.
_TABLES = (
    catalog.document_quality,
    catalog.near_duplicate_documents,
    catalog.near_duplicate_embeddings,
    catalog.hamming_neighbours,
    catalog.page_texts,
    catalog.document_licenses,
    catalog.source_mix,
    catalog.chat_examples,
    catalog.packed_pieces,
)


@clearing_scratch()
def main(arguments: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(
        prog="python -m tallytrace.llm", description="Operators for text corpora."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for function in (*_TABLES, catalog.stored_tokens):
        subparser = subparsers.add_parser(
            function.__name__, help=function.__doc__, description=function.__doc__
        )
        subparser.add_argument(
            "--data", required=True, help="folder with the input tables"
        )
        subparser.add_argument("--output", required=True, help="new folder to write to")
        subparser.set_defaults(function=function)
    args = parser.parse_args(arguments)

    if args.function in _TABLES:
        args.function(build_session(), args.data).write.parquet(args.output)
    else:
        args.function(build_session(), args.data, args.output)


if __name__ == "__main__":
    main()

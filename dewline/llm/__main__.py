"""Command-line interface for the corpus operators: ``python -m dewline.llm --help``."""

import argparse
import inspect
from collections.abc import Sequence

from dewline.llm import queries
from dewline.runtime import build_session

_COMMANDS = {
    "extract": queries.page_texts,
    "quality": queries.quality_verdicts,
    "toxicity": queries.toxicity_scores,
    "score": queries.language_model_scores,
    "dedup-lines": queries.deduplicated_lines,
    "near-duplicates": queries.near_duplicates,
    "contamination": queries.benchmark_contamination,
    "format-chats": queries.formatted_chats,
    "pack": queries.packed_pieces,
    "shard": queries.document_shards,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the operator named in ``argv`` on a folder of tables and write the result as Parquet."""
    parser = argparse.ArgumentParser(
        "dewline.llm", description="Prepare a text corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, query in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=inspect.getdoc(query).splitlines()[0]
        )
        subparser.add_argument(
            "tables", help="folder that holds <table>.parquet for each input"
        )
        subparser.add_argument(
            "output", help="new folder to write the result to, as Parquet"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()

"""Command-line entry point: run one corpus operator on a directory of tables and publish its report."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from leadloom.llm import plans
from leadloom.session import build_session
from leadloom.sources.outputs import write_version

COMMANDS = {
    "chat-windows": plans.chat_windows,
    "token-counts": plans.unigram_token_counts,
    "web-archives": plans.archived_pages,
    "near-duplicates": plans.near_duplicate_groups,
    "secrets": plans.secret_report,
    "shards": plans.balanced_shards,
    "benchmark-leaks": plans.benchmark_leaks,
    "packing": plans.packed_pieces,
    "quality": plans.quality_report,
    "token-shards": plans.stored_token_ids,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the subcommand given in ``argv`` and print its output directory."""
    parser = argparse.ArgumentParser(
        prog="python -m leadloom.llm", description="Prepare a corpus for training."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, plan in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=plan.__doc__, description=plan.__doc__
        )
        subparser.add_argument("input", help="the folder of the corpus tables")
        subparser.add_argument("output", help="the folder to write below")
    args = parser.parse_args(argv)
    print(
        write_version(COMMANDS[args.command](build_session(), args.input), args.output)
    )


if __name__ == "__main__":
    main()

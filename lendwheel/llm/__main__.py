"""Command-line entry point: run one corpus query on a data directory and export the result."""

import argparse
import inspect
from collections.abc import Sequence

from lendwheel.catalog import get_module_runnables
from lendwheel.llm import queries
from lendwheel.session import build_session
from lendwheel.storage.exports import export


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser("lendwheel.llm", description="Corpus preparation.")
    subparsers = parser.add_subparsers(required=True, metavar="NAME", title="queries")
    for name, query in get_module_runnables(queries).items():
        subparser = subparsers.add_parser(name, help=inspect.getdoc(query))
        subparser.set_defaults(query=query)
        subparser.add_argument("--input", required=True, help="the data folder")
        subparser.add_argument(
            "--output", required=True, help="where the result's folder goes"
        )

    args = parser.parse_args(argv)
    name = args.query.__name__
    result = args.query(build_session(f"lendwheel {name}"), args.input)
    export(result, args.output, name).show()


if __name__ == "__main__":
    main()

"""``python -m duebook.llm QUERY FOLDER OUTPUT`` runs one corpus operator and writes its result as Parquet."""

import argparse
from collections.abc import Sequence

from duebook.llm.queries import QUERIES
from duebook.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m duebook.llm", description="Run one corpus operator."
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__.replace("%", "%%")
        )
        subparser.add_argument(
            "folder", help="where the documents, labels and benchmark tables are"
        )
        subparser.add_argument("output", help="a new folder for the result")
        subparser.set_defaults(query=query)
    options = parser.parse_args(argv)
    options.query(build_session(), options.folder).write.parquet(options.output)


if __name__ == "__main__":
    main()

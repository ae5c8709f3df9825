"""Run a corpus query on a folder of tables and store its result."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from canvass.llm import queries
from canvass.session import build_session
from canvass.sources import storage


def main(argv: Sequence[str] | None = None) -> None:
    functions = inspect.getmembers(queries, inspect.isfunction)
    queries_by_name = {
        name: query_fn
        for name, query_fn in functions
        if query_fn.__module__ == queries.__name__
    }
    parser = ArgumentParser(prog="python -m canvass.llm", description=__doc__)
    parser.add_argument(
        "name", choices=queries_by_name, metavar="NAME", help="%(choices)s"
    )
    parser.add_argument(
        "--data", required=True, help="folder of <table>.parquet inputs"
    )
    parser.add_argument("--output", required=True, help="folder for the result")
    args = parser.parse_args(argv)

    query_fn = queries_by_name[args.name]
    is_stateful = "output" in inspect.signature(query_fn).parameters
    kwargs = {"output": f"{args.output}/state"} if is_stateful else {}
    storage.write_table(
        query_fn(build_session(), args.data, **kwargs), f"{args.output}/result"
    ).show()


if __name__ == "__main__":
    main()

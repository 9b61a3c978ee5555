"""Run jobs from the command line: ``python -m matchlake list`` and ``python -m matchlake run``."""

import argparse
import inspect
import logging
import tomllib
from collections.abc import Sequence
from pathlib import Path

from matchlake.jobs import discover_jobs
from matchlake.session import build_session
from matchlake.settings import Settings


def main(argv: Sequence[str] | None = None) -> None:
    jobs = discover_jobs()
    parser = argparse.ArgumentParser(
        prog="matchlake", description="Match analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name every job and say what it does")
    run_parser = subparsers.add_parser("run", help="run jobs, one after the other")
    run_parser.add_argument("jobs", nargs="+", choices=jobs, metavar="job")
    run_parser.add_argument("--data", required=True, help="folder of the input tables")
    run_parser.add_argument(
        "--warehouse", help="folder for the output; without it nothing is kept"
    )
    run_parser.add_argument(
        "--settings", type=Path, help="TOML file with values for matchlake.Settings"
    )
    run_parser.add_argument(
        "--show", type=int, default=0, metavar="ROWS", help="print part of each result"
    )
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, job in jobs.items():
            print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
        return

    try:
        overrides = (
            tomllib.loads(args.settings.read_text("utf-8")) if args.settings else {}
        )
        settings = Settings(**overrides)
    except (OSError, TypeError, ValueError) as error:
        parser.error(f"cannot use {args.settings}: {error}")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("matchlake").setLevel(logging.INFO)
    spark = build_session()
    for name in args.jobs:
        result = jobs[name](
            spark, args.data, warehouse_dir=args.warehouse, settings=settings
        )
        if args.show:
            result.show(args.show, truncate=40)


if __name__ == "__main__":
    main()

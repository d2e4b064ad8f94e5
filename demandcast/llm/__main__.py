"""Run one corpus job on a folder of tables, and write its result as Parquet."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from demandcast.llm.jobs import JOBS
from demandcast.session import build_session

# Additional folder arguments required by some jobs, mapped to their help text.
FOLDER_OPTIONS = {
    "archive_dir": "a new folder to archive in",
    "manifest_dir": "the manifest's folder",
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="demandcast.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=inspect.getdoc(job).replace("%", "%%")
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--data", required=True, help="the folder that holds the input tables"
        )
        subparser.add_argument(
            "--output", required=True, help="a new folder for the result"
        )
        for name in FOLDER_OPTIONS.keys() & inspect.signature(job).parameters.keys():
            subparser.add_argument(
                f"--{name.replace('_', '-')}", required=True, help=FOLDER_OPTIONS[name]
            )
    options = vars(parser.parse_args(argv))
    job, data_dir, output_dir = (
        options.pop(name) for name in ("job", "data", "output")
    )
    job(build_session(), data_dir, **options).write.parquet(output_dir)


if __name__ == "__main__":
    main()

"""Run the ready-made jobs from the command line."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from demandcast.config import MonthSpan
from demandcast.plans import (
    assessment,
    audits,
    hospital,
    ingestion,
    maintenance,
    modelling,
    patients,
    providers,
    streams,
    traces,
)
from demandcast.plans.settings import AUTUMN_2024, PlanSettings
from demandcast.session import build_session
from demandcast.sources.files import FILE_FORMATS, write_feed
from demandcast.sources.publication import RunArchive

JOB_MODULES = (
    hospital,
    patients,
    providers,
    ingestion,
    audits,
    assessment,
    modelling,
    maintenance,
    streams,
    traces,
)
# CLI options forwarded to jobs that declare a parameter of the same name.
JOB_OPTIONS = ("output", "every", "buckets")


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return job module functions whose first parameters are ``spark, data_dir``, keyed by name."""
    return {
        name: function
        for module in JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def month(text: str) -> date:
    return date.fromisoformat(f"{text}-01")


def _build_parser(job_names: Sequence[str]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="demandcast", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name every job and say what it does")

    run_parser = subparsers.add_parser("run", help="run one job")
    run_parser.add_argument("job", choices=job_names, metavar="JOB")
    run_parser.add_argument(
        "--data", required=True, help="the folder that holds the input tables"
    )
    run_parser.add_argument(
        "--output", help="the folder for its tables; needed if the job stores any"
    )
    run_parser.add_argument(
        "--run-date", type=date.fromisoformat, default=AUTUMN_2024.run_date
    )
    run_parser.add_argument(
        "--horizon",
        nargs=2,
        type=month,
        metavar="YYYY-MM",
        default=(AUTUMN_2024.horizon.first, AUTUMN_2024.horizon.last),
        help="the first and the last month to publish",
    )
    run_parser.add_argument(
        "--exclude-2020", action=argparse.BooleanOptionalAction, default=True
    )
    run_parser.add_argument(
        "--lag-longer-stays", action=argparse.BooleanOptionalAction, default=True
    )
    run_parser.add_argument(
        "--trusted-month",
        type=month,
        metavar="YYYY-MM",
        help="the last month fully reported for longer stays; by default, two before the run",
    )
    run_parser.add_argument(
        "--buckets", type=int, help="how many folders a bucketed table is spread over"
    )
    run_parser.add_argument(
        "--every", help="keep a streaming job running, as in '5 minutes'"
    )
    run_parser.add_argument(
        "--export", help="a new folder for the whole result, in place of a preview"
    )
    run_parser.add_argument(
        "--format", choices=FILE_FORMATS, default="csv", help="of the export"
    )

    export_parser = subparsers.add_parser(
        "export", help="copy a published table out as files"
    )
    export_parser.add_argument("table", help="such as wide_forecast_report")
    export_parser.add_argument(
        "--runs", required=True, help="the output folder of the publishing job"
    )
    export_parser.add_argument(
        "--run-date", type=date.fromisoformat, help="by default, all runs"
    )
    export_parser.add_argument("--to", required=True, help="a new folder")
    export_parser.add_argument("--format", choices=FILE_FORMATS, default="csv")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    jobs = find_jobs()
    parser = _build_parser(list(jobs))
    args = parser.parse_args(argv)
    if args.command == "list":
        descriptions = {
            name: inspect.getdoc(job).splitlines()[0] for name, job in jobs.items()
        }
        print(
            "\n".join(
                f"{name:28}{description}" for name, description in descriptions.items()
            )
        )
        return
    if args.command == "export":
        published = RunArchive(build_session(), args.runs).read(
            args.table, args.run_date
        )
        write_feed(published, args.format, args.to)
        return

    job = jobs[args.job]
    job_params = inspect.signature(job).parameters
    options = {name: vars(args)[name] for name in JOB_OPTIONS if vars(args)[name]}
    for name in options.keys() - job_params.keys():
        parser.error(f"{args.job} takes no --{name}")
    if "output" in job_params and not args.output:
        parser.error(f"{args.job} stores tables, so it needs --output")
    if "settings" in job_params:
        try:
            options["settings"] = PlanSettings(
                args.run_date,
                MonthSpan(*args.horizon),
                args.exclude_2020,
                args.lag_longer_stays,
                args.trusted_month,
            )
        except ValueError as exc:
            parser.error(str(exc))

    result = job(build_session(), args.data, **options)
    if args.export:
        write_feed(result, args.format, args.export)
    else:
        result.show(truncate=40)

"""Ingest, maintain and analyse sensor telemetry on Spark."""

import argparse
import dataclasses
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

from dewline import service
from dewline.plans import (
    dashboards,
    fleet,
    ingestion,
    learning,
    lifecycle,
    messages,
    monitoring,
    network,
    streams,
)
from dewline.session import build_session
from dewline.settings import ServiceSettings
from dewline.sources.warehouse import Warehouse

_PLANS = (
    ingestion,
    messages,
    lifecycle,
    dashboards,
    fleet,
    monitoring,
    network,
    learning,
    streams,
)


def get_jobs() -> dict[str, Callable]:
    """Return the built-in jobs, keyed by name."""
    return {
        name: function
        for module in _PLANS
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("dewline").setLevel(logging.INFO)
    arguments.run(arguments)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="dewline", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    for name, action, help_text in (
        ("serve", service.run_service, "ingest the broker log, then run maintenance"),
        ("maintain", service.run_maintenance, "run one maintenance pass"),
    ):
        command = subparsers.add_parser(name, help=help_text)
        command.add_argument(
            "settings", type=_load_settings, help="JSON file of service settings"
        )
        command.add_argument(
            "--as-of", type=datetime.fromisoformat, help="default: now; in UTC"
        )
        command.set_defaults(run=_run_service, action=action)

    command = subparsers.add_parser(
        "unused", help="list folders that a warehouse no longer needs"
    )
    command.add_argument("warehouse")
    command.set_defaults(run=_list_unused)

    subparsers.add_parser("jobs", help="list the ready-made jobs").set_defaults(
        run=_list_jobs
    )

    command = subparsers.add_parser("run", help="run a ready-made job")
    command.add_argument("job", choices=get_jobs(), metavar="job")
    command.add_argument("data_dir", help="folder of input tables")
    command.add_argument(
        "--output", help="where a job that stores tables or files keeps them"
    )
    command.add_argument(
        "--save", help="new folder for the result as Parquet; default: preview it"
    )
    command.add_argument(
        "--as-of", type=datetime.fromisoformat, help="default: now; in UTC"
    )
    command.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="another of the job's parameters, such as days=30 or settings.offset_seconds=3600",
    )
    command.set_defaults(run=_run_job)
    return parser


def _load_settings(path: str) -> ServiceSettings:
    try:
        return ServiceSettings.from_mapping(
            json.loads(Path(path).read_text(encoding="utf-8"))
        )
    except (OSError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _run_service(arguments: argparse.Namespace) -> None:
    for step in arguments.action(build_session(), arguments.settings, arguments.as_of):
        print(f"{step.step}: {step.affected} rows affected, {step.remaining} remaining")


def _list_unused(arguments: argparse.Namespace) -> None:
    for folder in Warehouse(build_session(), arguments.warehouse).unused_folders():
        print(folder)


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in get_jobs().items():
        print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
        if parameters := list(inspect.signature(job).parameters)[2:]:
            print(f"{'':34}takes {', '.join(parameters)}")


def _run_job(arguments: argparse.Namespace) -> None:
    job = get_jobs()[arguments.job]
    try:
        options = _parse_job_options(job, arguments)
    except (TypeError, ValueError) as error:
        raise SystemExit(f"{arguments.job}: {error}") from error
    result = job(build_session(), arguments.data_dir, **options)
    if arguments.save:
        result.write.parquet(arguments.save)
    else:
        result.show(truncate=40)


def _parse_job_options(
    job: Callable, arguments: argparse.Namespace
) -> dict[str, object]:
    """Build the job's keyword arguments from the CLI options.

    Values are parsed as JSON, falling back to plain strings. Durations are in seconds.
    """
    defaults = {
        name: param.default for name, param in inspect.signature(job).parameters.items()
    }
    overrides = {"output": arguments.output, "as_of": arguments.as_of}
    overrides |= {
        name: _parse_value(text)
        for name, _, text in (x.partition("=") for x in arguments.set)
    }
    options = {}
    for path, value in overrides.items():
        name, _, field = path.partition(".")
        if value is None:
            continue
        if name not in list(defaults)[2:]:
            raise ValueError(f"there is no parameter {name}; see `dewline jobs`")
        if field:
            value = dataclasses.replace(
                options.get(name, defaults[name]), **{field: value}
            )
        elif isinstance(defaults[name], timedelta):
            value = timedelta(seconds=value)
        options[name] = value
    return options


def _parse_value(text: str) -> object:
    try:
        return json.loads(text)
    except ValueError:
        return text

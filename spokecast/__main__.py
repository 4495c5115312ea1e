"""Command-line entry point: ``python -m spokecast JOB DATA_DIR [options]``. Also runs under ``spark-submit``."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

from spokecast.jobs import JOBS
from spokecast.models.forecaster import Forecaster, RequestRefused
from spokecast.session import build_session
from spokecast.settings import DEFAULTS, Settings
from spokecast.sources.outputs import VersionedOutput

_DIRECTORY_OPTIONS = {
    "output_dir": "folder to write to; by default a new one in spark.checkpoint.dir",
    "history_dir": "output folder that holds a published history; by default the readings of the data folder are used",
    "dataset_dir": "output folder that holds a published dataset; by default one is built first",
    "means_dir": "output folder that holds published historical means; by default they are fitted first",
    "model_dir": "output folder that holds published models; by default they are trained first",
}
_SETTINGS_OPTIONS = {
    "zone": (str, "time zone of the network"),
    "min_days": (int, "dates of history that a station needs to be trained on"),
    "test_days": (int, "length of the held-out period"),
    "shortage_count": (int, "highest count that is a shortage"),
    "stream_interval": (
        str,
        "keep a stream running with this pause, such as '5 minutes'",
    ),
    "files_per_batch": (int, "most files per micro-batch of a stream"),
}
_TREE_OPTIONS = {
    "rounds": (int, "most trees per model"),
    "depth": (int, "levels per tree"),
    "validation_days": (
        int,
        "last training days that tell when to stop boosting, or 0 to grow all trees",
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, or request a single forecast from the published models."""
    parser = argparse.ArgumentParser(
        "spokecast", description="Bike-share availability analytics on Spark."
    )
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)
    _configure_forecast_parser(
        subparsers.add_parser(
            "forecast", help="Show the forecast for one station and date."
        )
    )
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        _configure_job_parser(
            subparsers.add_parser(
                name, help=description.splitlines()[0], description=description
            ),
            job,
        )
    options = parser.parse_args(argv)
    options.run(vars(options))


def _configure_forecast_parser(command: argparse.ArgumentParser) -> None:
    command.add_argument("model_dir", help="output folder that holds published models")
    station_group = command.add_mutually_exclusive_group(required=True)
    station_group.add_argument("--station", type=int, help="the station's number")
    station_group.add_argument(
        "--name", help="a regular expression found in the name of exactly one station"
    )
    command.add_argument(
        "--date", required=True, help="the local date, written yyyy-MM-dd"
    )
    command.add_argument("--hour", type=int, help="the local hour; by default all 24")
    command.set_defaults(run=_run_forecast)


def _run_forecast(options: dict) -> None:
    forecaster = Forecaster.load(
        VersionedOutput(build_session(), options["model_dir"], "models")
    )
    try:
        forecast_df = forecaster.ask(
            options["date"], options["station"], options["name"], options["hour"]
        )
    except RequestRefused as exc:
        if exc.outcome == "ambiguous_name":
            exc.candidates.show(truncate=False)
        raise SystemExit(f"cannot answer: {exc.outcome}") from exc
    forecast_df.show(24, truncate=False)


def _configure_job_parser(command: argparse.ArgumentParser, job: Callable) -> None:
    command.add_argument("data_dir", help="folder of the input tables")
    command.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows of the result to print",
    )
    command.add_argument(
        "--save", metavar="DIR", help="write the whole result as Parquet instead"
    )
    parameters = inspect.signature(job).parameters
    for dir_option in filter(parameters.get, _DIRECTORY_OPTIONS):
        command.add_argument(
            _to_cli_flag(dir_option), metavar="DIR", help=_DIRECTORY_OPTIONS[dir_option]
        )
    if "settings" in parameters:
        for defaults, fields in (
            (DEFAULTS, _SETTINGS_OPTIONS),
            (DEFAULTS.trees, _TREE_OPTIONS),
        ):
            for field, (arg_type, help_text) in fields.items():
                default = getattr(defaults, field)
                help_text += "" if default is None else f"; by default {default}"
                command.add_argument(
                    _to_cli_flag(field), type=arg_type, default=default, help=help_text
                )
    command.set_defaults(run=partial(_run_job, command, job))


def _run_job(command: argparse.ArgumentParser, job: Callable, options: dict) -> None:
    job_kwargs = {name: options[name] for name in _DIRECTORY_OPTIONS if name in options}
    if "settings" in inspect.signature(job).parameters:
        try:
            job_kwargs["settings"] = _build_settings(options)
        except ValueError as exc:
            command.error(str(exc))
    result_df = job(build_session(), options["data_dir"], **job_kwargs)
    if options["save"]:
        result_df.write.parquet(options["save"])
    else:
        result_df.show(options["show"], truncate=60)


def _build_settings(options: dict) -> Settings:
    tree_settings = replace(
        DEFAULTS.trees, **{name: options[name] for name in _TREE_OPTIONS}
    )
    return replace(
        DEFAULTS,
        trees=tree_settings,
        **{name: options[name] for name in _SETTINGS_OPTIONS},
    )


def _to_cli_flag(name: str) -> str:
    return "--" + name.replace("_", "-")


if __name__ == "__main__":
    main()

"""Command-line interface: load the production warehouse or run any job on a data directory."""

import argparse
import ast
import inspect
import json
import logging
from collections.abc import Sequence
from dataclasses import fields, replace

from pyspark.sql import SparkSession

from forecourt.catalog import get_all_jobs
from forecourt.plans import staging
from forecourt.plans.crawl_load import LoadPaths, run_daily_load, run_feed_load
from forecourt.settings import Sheet, SiteConfig
from forecourt.sources import outputs
from forecourt.sources.csv_parts import read_csv_files
from forecourt.sources.warehouse import Warehouse
from forecourt.streaming.runner import TriggerConfig

_SETTINGS = {"site": SiteConfig, "sheet": Sheet, "pace": TriggerConfig}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Spark is configured as usual, through spark-submit or its defaults file."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(
        filename=options.log_file, format="%(asctime)s %(levelname)s %(message)s"
    )
    logging.getLogger("forecourt").setLevel(logging.INFO)
    options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="forecourt", description=__doc__)
    parser.add_argument(
        "--log-file", help="write the log here instead of to the console"
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, handler, *settings: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for setting in settings:
            field_names = ", ".join(field.name for field in fields(_SETTINGS[setting]))
            _add_key_value_option(subparser, setting, f"change one of: {field_names}")
        return subparser

    add_command("list", _list_jobs)

    run = add_command("run", _run_job, *_SETTINGS)
    run.add_argument("job", choices=get_all_jobs(), metavar="JOB")
    _add_key_value_option(run, "set", "another parameter of the job")

    daily = add_command("daily-load", _run_daily_load, "site", "sheet")
    daily.add_argument(
        "--year", type=int, required=True, help="the year that 'All' stands for"
    )
    daily.add_argument(
        "--test-mode", action="store_true", help="load only one model per run"
    )
    daily.add_argument(
        "--commits", type=int, default=1, help="append in this many steps"
    )
    feed = add_command("feed-load", _run_feed_load, "site")
    for load_parser in (daily, feed):
        for path_field in fields(LoadPaths):
            load_parser.add_argument(
                f"--{path_field.name.replace('_', '-')}", metavar="PATH"
            )
    for subparser in (run, daily, feed):
        subparser.add_argument(
            "--data", required=True, help="the folder with the input tables"
        )

    csv = add_command("csv-load", _run_csv_load)
    csv.add_argument(
        "--files", required=True, help="a CSV file, a folder of them, or a pattern"
    )
    csv.add_argument("--target", required=True, help="the warehouse")
    csv.add_argument(
        "--keep-known", action="store_true", help="append known ads as well"
    )
    for subparser in (run, daily, feed, csv):
        subparser.add_argument(
            "--out", required=True, help="the folder for outputs and reports"
        )
    return parser


def _list_jobs(_options: argparse.Namespace) -> None:
    """List all jobs with their descriptions."""
    for name, job in get_all_jobs().items():
        print(f"{name:31}{inspect.getdoc(job).splitlines()[0]}")


def _run_job(options: argparse.Namespace) -> None:
    """Run a job on a data directory and write its output to the `result` table."""
    job = get_all_jobs()[options.job]
    job_params = inspect.signature(job).parameters
    job_kwargs = dict(options.set) | _build_settings(options)
    if unknown := job_kwargs.keys() - job_params.keys():
        raise SystemExit(f"{options.job} has no parameter {', '.join(sorted(unknown))}")
    if "out_dir" in job_params:
        job_kwargs["out_dir"] = options.out
    spark = _get_spark_session()
    result_path = f"{options.out}/result"
    outputs.overwrite_table(job(spark, options.data, **job_kwargs), result_path)
    print(outputs.current_version_path(spark, result_path))


def _run_daily_load(options: argparse.Namespace) -> None:
    """Append new ads from the planned searches to the warehouse."""
    options.sheet = [*options.sheet, ("current_year", options.year)]
    result = run_daily_load(
        _get_spark_session(),
        _resolve_paths(options),
        test_mode=options.test_mode,
        n_commits=options.commits,
        **_build_settings(options),
    )
    print(json.dumps(result.counts))


def _run_feed_load(options: argparse.Namespace) -> None:
    """Append new ads from the site-wide feed to the warehouse."""
    print(
        json.dumps(
            run_feed_load(
                _get_spark_session(),
                _resolve_paths(options),
                **_build_settings(options),
            ).counts
        )
    )


def _run_csv_load(options: argparse.Namespace) -> None:
    """Append records from CSV files to the warehouse."""
    spark = _get_spark_session()
    load_fn = (
        staging.load_distinct_from_csv
        if options.keep_known
        else staging.load_new_from_csv
    )
    load_fn(
        read_csv_files(spark, options.files),
        Warehouse(spark, options.target),
        options.out,
    )
    print(
        json.dumps(
            outputs.read_current_table(spark, f"{options.out}/counts").first().asDict()
        )
    )


def _get_spark_session() -> SparkSession:
    return SparkSession.builder.appName("forecourt").getOrCreate()


def _resolve_paths(options: argparse.Namespace) -> LoadPaths:
    overrides = {
        field.name: getattr(options, field.name) for field in fields(LoadPaths)
    }
    defaults = LoadPaths.in_folders(options.data, options.out)
    return replace(defaults, **{name: path for name, path in overrides.items() if path})


def _build_settings(options: argparse.Namespace) -> dict:
    settings = {}
    for name, config_cls in _SETTINGS.items():
        overrides = dict(getattr(options, name, []))
        if unknown := overrides.keys() - {field.name for field in fields(config_cls)}:
            raise SystemExit(f"--{name} has no setting {', '.join(sorted(unknown))}")
        if overrides:
            settings[name] = config_cls(**overrides)
    return settings


def _add_key_value_option(
    parser: argparse.ArgumentParser, name: str, help_text: str
) -> None:
    parser.add_argument(
        f"--{name}",
        action="append",
        default=[],
        type=_parse_key_value,
        metavar="NAME=VALUE",
        help=help_text,
    )


def _parse_key_value(text: str) -> tuple[str, object]:
    """Parse NAME=VALUE, reading the value as a Python literal and falling back to a string."""
    name, value = text.split("=", 1)
    try:
        return name, ast.literal_eval(value)
    except (ValueError, SyntaxError):
        return name, value

"""Command-line interface: one subcommand per job, with the job's keyword arguments exposed as options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields, is_dataclass, replace

from pyspark.sql import SparkSession

from shelfrank.config import Config, load_config
from shelfrank.jobs import JOBS
from shelfrank.plans.steps import get_serving_store
from shelfrank.session import build_session
from shelfrank.sources.keyed import list_keyed_tables
from shelfrank.sources.published import Outputs
from shelfrank.sources.tables import Inputs

log = logging.getLogger("shelfrank")


def _get_job_defaults(job: Callable) -> dict[str, object]:
    """Return the defaults of the job's keyword-only parameters, excluding `output`."""
    parameters = inspect.signature(job).parameters.values()
    return {
        p.name: p.default
        for p in parameters
        if p.kind is p.KEYWORD_ONLY and p.name != "output"
    }


def _add_option(
    parser: argparse.ArgumentParser, name: str, default: object, help_text: str = ""
) -> None:
    type_kwargs = (
        {"type": type(default[0]), "nargs": "+"}
        if isinstance(default, tuple)
        else {"type": type(default)}
    )
    parser.add_argument(
        f"--{name.replace('_', '-')}",
        help=f"{help_text} (default: {default})",
        **type_kwargs,
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all jobs. Omitted job settings are parsed as None."""
    parser = argparse.ArgumentParser(
        "shelfrank", description="Goods recommendations on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="JOB")
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--config", help="TOML file with folders, table sources and settings"
    )
    common.add_argument("--output", help="folder under which tables are published")
    for name, job in JOBS.items():
        job_doc = inspect.getdoc(job)
        command = commands.add_parser(
            name, parents=[common], help=job_doc.splitlines()[0], description=job_doc
        )
        command.add_argument(
            "--input", help="folder that holds <table>.parquet for each input table"
        )
        command.add_argument(
            "--show",
            type=int,
            default=0,
            metavar="ROWS",
            help="print rows of the result",
        )
        for setting, default in _get_job_defaults(job).items():
            if is_dataclass(default):
                for field in fields(default):
                    _add_option(
                        command, field.name, field.default, field.metadata["help"]
                    )
            else:
                _add_option(command, setting, default)
    commands.add_parser(
        "superseded",
        parents=[common],
        help="List old table versions that can be expired.",
    )
    commands.add_parser(
        "undo",
        parents=[common],
        help="Take the latest run back out of the serving store.",
    )
    compact = commands.add_parser(
        "compact",
        parents=[common],
        help="Merge the stores' change sets into their bases.",
    )
    compact.add_argument(
        "--keep-runs",
        type=int,
        default=30,
        help="runs that can still be undone (default: 30)",
    )
    return parser


def _resolve_job_settings(
    job: Callable, args: argparse.Namespace, config: Config
) -> dict[str, object]:
    """Resolve the job's keyword arguments. CLI options override the config file, which overrides the defaults."""
    cli_values = {
        name: value for name, value in vars(args).items() if value is not None
    }
    settings = {}
    for name, default in _get_job_defaults(job).items():
        if is_dataclass(default):
            overrides = {
                field.name: cli_values[field.name]
                for field in fields(default)
                if field.name in cli_values
            }
            settings[name] = replace(default, **getattr(config, name) | overrides)
        else:
            settings[name] = cli_values.get(name, default)
    return settings


def _run_job(
    spark: SparkSession,
    job: Callable,
    inputs: Inputs,
    output: str,
    settings: dict,
    show_rows: int,
) -> None:
    if "output" in inspect.signature(job).parameters:
        result_df = job(spark, inputs, output=output, **settings)
    else:
        result_df = (
            Outputs(spark, output)
            .table(job.__name__)
            .replace(job(spark, inputs, **settings))
        )
    log.info("%s is done; its tables are under %s", job.__name__, output)
    if show_rows:
        result_df.show(show_rows)


def _run_maintenance_command(outputs: Outputs, args: argparse.Namespace) -> None:
    match args.command:
        case "superseded":
            for path in outputs.superseded():
                print(path)
        case "undo":
            run = get_serving_store(outputs).undo()
            log.info(
                "there is no run to undo" if run is None else f"run {run} is undone"
            )
        case "compact":
            for table in list_keyed_tables(outputs):
                table.compact(args.keep_runs)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command. Invalid settings are rejected before Spark starts."""
    parser = build_parser()
    args = parser.parse_args(argv)
    job = JOBS.get(args.command)
    try:
        config = load_config(args.config) if args.config else Config()
        inputs = Inputs(vars(args).get("input") or config.input, config.tables)
        settings = _resolve_job_settings(job, args, config) if job else {}
    except (OSError, TypeError, ValueError) as exc:
        parser.error(str(exc))
    output = args.output or config.output
    if not output:
        parser.error("give --output, or `output` in the configuration file")

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    spark = build_session(f"shelfrank {args.command}", config.spark)
    if job:
        _run_job(spark, job, inputs, output, settings, args.show)
    else:
        _run_maintenance_command(Outputs(spark, output), args)

"""CLI that exposes each job as a subcommand and its keyword-only arguments as options."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

import macroloom
from macroloom.catalog import JOBS
from macroloom.model import RUN_TIME
from macroloom.plans.etl import snapshot
from macroloom.reporting import Tally, log
from macroloom.session import build_session
from macroloom.sources.landing import land
from macroloom.storage.workspace import checkpoint_frame


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    """Run one command, then print its metrics as a single line of JSON."""
    options = vars(_build_parser(jobs).parse_args(argv))
    command = options.pop("command")
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    log.setLevel(logging.INFO)
    spark = build_session()
    if command == "land":
        print(json.dumps({"landed": land(spark, **options)}))
    elif command == "snapshot":
        print(json.dumps({"written": snapshot(spark, **options)}))
    else:
        print(json.dumps(_run_job(spark, jobs[command], **options)))


def _run_job(
    spark: SparkSession,
    job: Callable[..., DataFrame],
    output: str | None,
    output_format: str,
    output_option: list[tuple[str, str]],
    **options,
) -> dict:
    with Tally() as metrics:
        result_df = job(spark, **options)
    if output:
        result_df.write.format(output_format).options(**dict(output_option)).save(
            output
        )
    else:
        # Materialize first: show() alone stops after a few rows, so metrics would be undercounted.
        checkpoint_frame(result_df).show(truncate=40)
    return metrics.read()


def _build_parser(jobs: Mapping[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="macroloom", description=macroloom.__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    land_parser = subparsers.add_parser(
        "land", help="Turn downloaded files into the input tables."
    )
    land_parser.add_argument(
        "downloads", help="folder with one subfolder of files per table"
    )
    land_parser.add_argument("data_dir", help="folder to write the input tables to")
    snapshot_parser = subparsers.add_parser(
        "snapshot", help="Make observations and fx_rates from the feeds."
    )
    snapshot_parser.add_argument(
        "data_dir", help="folder of the input tables, where both are written"
    )
    snapshot_parser.add_argument("--run-time", **_build_argument_kwargs(RUN_TIME))
    for name, job in jobs.items():
        doc = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        job_parser.add_argument("data_dir", help="folder of the input tables")
        job_parser.add_argument(
            "--output", help="new folder for the result; without it, a preview"
        )
        job_parser.add_argument(
            "--output-format", default="parquet", help="any format Spark writes"
        )
        job_parser.add_argument(
            "--output-option",
            nargs=2,
            action="append",
            default=[],
            metavar=("NAME", "VALUE"),
        )
        for keyword, default in (job.__kwdefaults__ or {}).items():
            job_parser.add_argument(
                f"--{keyword.replace('_', '-')}", **_build_argument_kwargs(default)
            )
    return parser


def _build_argument_kwargs(default: object) -> dict:
    if default is None:
        return {
            "metavar": "PATH",
            "help": "default: a new folder under spark.checkpoint.dir",
        }
    if isinstance(default, bool):
        return {"action": argparse.BooleanOptionalAction, "default": default}
    arg_type = _parse_timestamp if isinstance(default, datetime) else type(default)
    return {"type": arg_type, "default": default, "help": f"default: {default}"}


def _parse_timestamp(text: str) -> datetime:
    """Parse an ISO 8601 timestamp or 'now', assuming UTC if no offset is given."""
    timestamp = datetime.now(UTC) if text == "now" else datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)

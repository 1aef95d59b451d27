"""Command-line interface: ``python -m fallow <job> <source> [options]``.

Each job is a subcommand whose options are derived from the job function's signature.
"""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from fallow.jobs import all_jobs
from fallow.operators.rules import OWNER_HISTORY_RULES
from fallow.plans.scripts import replay_script
from fallow.plans.write_back import write_back
from fallow.session import build_session
from fallow.settings import Campaign, CampaignError
from fallow.sources.database import Database
from fallow.sources.layout import DECLARED_LAYOUT, NATIVE_LAYOUT
from fallow.sources.run_folder import RunFolderError
from fallow.sources.snapshot import SchemaError, Snapshot
from fallow.streaming import activity, review
from fallow.streaming.runner import StreamJob

STREAMS = (
    activity.track_last_activity,
    activity.track_eligibility,
    activity.alert_on_member_activity,
    activity.scrub_late_loans,
    review.track_review_decisions,
    review.count_review_edits,
    review.queue_purge_requests,
)


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job = options["job"]
    parameters = inspect.signature(job).parameters
    job_kwargs = {name: options[name] for name in parameters if name in options}
    try:
        if "campaign" in parameters:
            job_kwargs["campaign"] = _build_campaign(options)
        spark = build_session(options.get("master"))
        if "source" in job_kwargs:
            layers = [_open(spark, source, options) for source in options["source"]]
            job_kwargs["source"] = Snapshot.from_layers(layers)
        for name in job_kwargs.keys() & {"ids", "requests"}:
            job_kwargs[name] = _read_csv_or_parquet(spark, job_kwargs[name])
        result = job(spark, **job_kwargs)
    except (CampaignError, SchemaError, RunFolderError) as error:
        raise SystemExit(f"fallow: {error}") from error
    if isinstance(result, StreamJob):
        if "every" in options:
            result.start(processingTime=options["every"])
            spark.streams.awaitAnyTermination()
            return
        result = result.catch_up()
    if "save" in options:
        result.write.save(options["save"], format=options["format"], header=True)
    else:
        result.show(options["show"], truncate=60)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "fallow", description="Data retention and account erasure."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in (*all_jobs().values(), write_back, replay_script, *STREAMS):
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__,
            help=description.partition("\n")[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
            argument_default=argparse.SUPPRESS,
        )
        subparser.set_defaults(job=job)
        _add_job_arguments(subparser, job)
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        subparser.add_argument(
            "--save", metavar="FOLDER", help="write the result to a new folder"
        )
        subparser.add_argument(
            "--format", default="parquet", choices=["parquet", "csv", "json"]
        )
        subparser.add_argument(
            "--show", default=20, type=int, metavar="ROWS", help="rows to print"
        )
        if job in STREAMS:
            subparser.add_argument(
                "--every", metavar="INTERVAL", help="keep running, e.g. '5 minutes'"
            )
    return parser


def _add_job_arguments(parser: argparse.ArgumentParser, job: Callable) -> None:
    for name, parameter in inspect.signature(job).parameters.items():
        if name == "source":
            parser.add_argument(
                name, nargs="+", help="folders or JDBC URLs; later ones win"
            )
            parser.add_argument(
                "--native-layout",
                dest="layout",
                action="store_const",
                const=NATIVE_LAYOUT,
                help="the tables have the library system's own form",
            )
            parser.add_argument(
                "--source-version",
                help="names the state of a database, so that a run can continue",
            )
        elif name in ("ids", "requests"):
            parser.add_argument(
                f"--{name}",
                metavar="FILE",
                required=parameter.default is parameter.empty,
                help="Parquet, or CSV with a header, that has a user_id column",
            )
        elif name == "path":
            parser.add_argument(name, help="CSV file or folder")
        elif name == "database":
            parser.add_argument(
                "--database", required=True, type=Database, metavar="JDBC_URL"
            )
        elif name == "inbox":
            parser.add_argument(
                "--inbox", required=True, help="folder in which new files arrive"
            )
        elif name == "output":
            parser.add_argument(
                "--output", required=True, help="new folder, or that of a stopped run"
            )
        elif name == "campaign":
            _add_campaign_arguments(parser.add_argument_group("campaign"))
        elif name == "rules":
            parser.add_argument(
                "--history-by-owner",
                dest="rules",
                action="store_const",
                const=OWNER_HISTORY_RULES,
                help="delete address history by its owner instead of by the address's id",
            )
        elif parameter.default is False:
            parser.add_argument(f"--{name}", action="store_true")
        elif type(parameter.default) in (int, float):
            flag = "--" + name.replace("_", "-")
            parser.add_argument(
                flag, type=type(parameter.default), help=f"default: {parameter.default}"
            )


def _add_campaign_arguments(group) -> None:
    # --as-of is required because a stale default would silently select the wrong accounts.
    group.add_argument(
        "--as-of", type=_instant, required=True, help="the time that counts as now"
    )
    group.add_argument(
        "--review-deadline", type=_instant, help="default: the same as --as-of"
    )
    group.add_argument(
        "--overrides",
        type=_override,
        nargs="*",
        metavar="SHORTNAME=YEARS",
        help=f"libraries with their own retention period; default: {dict(Campaign().overrides)}",
    )
    for field in fields(Campaign):
        if type(field.default) in (int, str):
            flag = "--" + field.name.replace("_", "-")
            group.add_argument(
                flag, type=type(field.default), help=f"default: {field.default!r}"
            )
    group.add_argument(
        "--heir", type=int, help="account that inherits references; default: 1"
    )
    group.add_argument(
        "--column-defaults",
        type=json.loads,
        metavar="JSON",
        help="""the site's own defaults of account columns, e.g. '{"standing": 2}'""",
    )


def _open(spark: SparkSession, source: str, options: dict) -> Snapshot:
    layout = options.get("layout", DECLARED_LAYOUT)
    if source.startswith("jdbc:"):
        return Database(source).snapshot(spark, options.get("source_version"), layout)
    return Snapshot.from_folder(spark, source).with_layout(layout)


def _read_csv_or_parquet(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.csv(path, header=True)
        if path.endswith(".csv")
        else spark.read.parquet(path)
    )


def _build_campaign(options: dict) -> Campaign:
    kwargs = {
        field.name: options[field.name]
        for field in fields(Campaign)
        if field.name in options
    }
    if "overrides" in kwargs:
        kwargs["overrides"] = dict(kwargs["overrides"])
    return Campaign(**{"review_deadline": kwargs["as_of"], **kwargs})


def _instant(text: str) -> datetime:
    """Parse an ISO date or timestamp, defaulting to UTC if it has no time zone."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


def _override(text: str) -> tuple[str, int]:
    shortname, years = text.rsplit("=", 1)
    return shortname, int(years)

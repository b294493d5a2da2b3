"""Command-line interface. Pass ``@FILE`` to read options from a file."""

import argparse
import inspect
import json
import logging
import signal
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

import tickweir
from tickweir import commands
from tickweir.session import build_session
from tickweir.sources.topics import EARLIEST, LATEST
from tickweir.streaming.runner import resolve_max_retries, with_retries
from tickweir.streaming.scorer import Watermark

log = logging.getLogger(__name__)

COMMANDS = (
    commands.run_all,
    commands.ingest_feed,
    commands.monitor_feed,
    commands.land,
    commands.land_from_commits,
    commands.catch_up,
    commands.land_lines,
    commands.score_topics,
    commands.score_messages,
    commands.dedup,
    commands.decode,
    commands.replay_archive,
    commands.live_panel,
    commands.live_dashboard,
    commands.archive_topics,
    commands.republish,
    commands.backfill,
    commands.compact,
    commands.merge,
    commands.rewrite,
    commands.roll_up,
    commands.export_lines,
    commands.refresh_dashboard,
    commands.run_query,
)

# argparse settings for each command parameter. Defaults come from the command's signature.
_OPTIONS = {
    "frames": {"help": "Parquet table of raw feed frames"},
    "messages": {"help": "Parquet table of typed trade messages"},
    "commits": {"help": "Parquet table of the consumer groups' offset commits"},
    "topics": {
        "help": "kafka://HOST:PORT, a log dump PATH.parquet, or a folder of topic folders"
    },
    "archive": {"help": "folder of archived topics"},
    "trades": {"help": "the trade table"},
    "indicators": {"help": "the indicator store"},
    "alerts": {"help": "the alert store"},
    "output": {"help": "folder to write to"},
    "quarantine": {"help": "folder for the rows that the job cannot use"},
    "checkpoint": {
        "help": "folder in which this job, and no other, saves its progress"
    },
    "positions": {
        "help": "folder for a copy of the commits, to which the group adds its own"
    },
    "root": {"help": "folder for all outputs, rejects and checkpoints"},
    "data": {"help": "folder that holds the input tables as NAME.parquet"},
    "topic_prefix": {"help": "how the names of the trade topics begin"},
    "subscribe": {
        "help": "read exactly these topics",
        "nargs": "+",
        "metavar": "TOPIC",
    },
    "start": {
        "help": "where to begin without a checkpoint",
        "choices": (EARLIEST, LATEST),
    },
    "group": {"help": "name of the consumer group"},
    "label": {"help": "names this replay; topic folders take each label once"},
    "continuous": {
        "help": "go on after the backlog, until interrupted",
        "action": "store_true",
    },
    "retries": {
        "help": "restarts after failures; by default endless if continuous",
        "type": int,
    },
    "watermark": {
        "help": "which trades count as late",
        "choices": [w.value for w in Watermark],
    },
    "lateness": {
        "help": "allowed disorder in event time",
        "type": int,
        "metavar": "SECONDS",
    },
    "threshold_factor": {
        "help": "threshold as a multiple of the mean z-score size",
        "type": float,
    },
    "panel": {
        "help": "the panel to keep current",
        "choices": list(commands.LIVE_PANELS),
    },
    "day": {"help": "UTC day, as YYYY-MM-DD", "type": date.fromisoformat},
    "file_bytes": {"help": "the size toward which files are merged", "type": int},
    "across_days": {
        "help": "merge days too, which rules out a backfill",
        "action": "store_true",
    },
    "symbols": {"help": "symbols to show", "nargs": "+", "metavar": "SYMBOL"},
    "pressure_symbols": {
        "help": "of the pressure panel",
        "nargs": "+",
        "metavar": "SYMBOL",
    },
    "volume_symbols": {
        "help": "of the volume panel",
        "nargs": "+",
        "metavar": "SYMBOL",
    },
    "range_seconds": {"help": "length of the moving range", "type": int},
    "since": {
        "help": "start of the range; ISO 8601, UTC",
        "type": datetime.fromisoformat,
    },
    "until": {"help": "inclusive end of the range", "type": datetime.fromisoformat},
    "legend": {
        "help": "give the legends' figures instead of the points",
        "action": "store_true",
    },
    "name": {
        "help": "one of: %(choices)s",
        "choices": sorted(commands.QUERIES),
        "metavar": "NAME",
    },
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per entry in ``COMMANDS``."""
    parser = argparse.ArgumentParser(
        "tickweir", None, tickweir.__doc__, fromfile_prefix_chars="@"
    )
    subcommands = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        subparser = subcommands.add_parser(
            _to_kebab_case(command.__name__),
            help=command.__doc__,
            description=command.__doc__,
        )
        subparser.set_defaults(command=command, restarts=0, continuous=False)
        for name, parameter in _get_keyword_params(command).items():
            required = parameter.default is parameter.empty
            extra_kwargs = (
                {"required": True} if required else {"default": parameter.default}
            )
            subparser.add_argument(
                f"--{_to_kebab_case(name)}", **_OPTIONS[name], **extra_kwargs
            )
        # Commands that accept `retries` restart their own jobs; the rest are retried as a whole.
        if "continuous" in _get_keyword_params(
            command
        ) and "retries" not in _get_keyword_params(command):
            subparser.add_argument(
                "--retries", dest="restarts", default=None, **_OPTIONS["retries"]
            )
        if inspect.signature(command).return_annotation is DataFrame:
            subparser.add_argument(
                "--save", metavar="FOLDER", help="write all rows as Parquet"
            )
            subparser.add_argument(
                "--show", type=int, default=50, help="else print this many"
            )
    return parser


def execute(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run a parsed command and print or save its result."""
    kwargs = {
        name: getattr(arguments, name)
        for name in _get_keyword_params(arguments.command)
    }
    max_retries = resolve_max_retries(arguments.restarts, arguments.continuous)
    result = with_retries(lambda: arguments.command(spark, **kwargs), max_retries)
    if not isinstance(result, DataFrame):
        print(json.dumps(result or {}))
    elif arguments.save:
        result.write.parquet(arguments.save)
    else:
        result.show(arguments.show, truncate=False)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Ctrl-C or SIGTERM stops a streaming job after its current micro-batch."""
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(tickweir.__name__).setLevel(logging.INFO)
    with build_session(
        f"tickweir {_to_kebab_case(arguments.command.__name__)}"
    ) as spark:
        # Override PySpark's signal handler, which would cancel the in-flight micro-batch.
        for stop_signal in (signal.SIGINT, signal.SIGTERM):
            signal.signal(stop_signal, signal.default_int_handler)
        try:
            execute(spark, arguments)
        except KeyboardInterrupt:
            if not arguments.continuous:
                raise
            log.info("stopped on request")


def _get_keyword_params(command) -> dict[str, inspect.Parameter]:
    parameters = inspect.signature(command).parameters.values()
    return {p.name: p for p in parameters if p.kind is p.KEYWORD_ONLY}


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")

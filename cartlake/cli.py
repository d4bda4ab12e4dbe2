"""Command-line interface. Each function in `commands.COMMANDS` is a subcommand, with its parameters as options."""

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence
from datetime import datetime

from cartlake import commands
from cartlake.errors import JobError
from cartlake.functions.times import parse_day
from cartlake.session import build_session

log = logging.getLogger(__name__)


def positive_number(text: str) -> int:
    """Parse a positive integer."""
    if int(text) < 1:
        raise ValueError(text)
    return int(text)


def _get_doc_summary(obj: object) -> str:
    return inspect.getdoc(obj).splitlines()[0].replace("%", "%%")


def _format_choices(choices: Mapping[str, object]) -> str:
    return "\n".join(
        f"{name}: {_get_doc_summary(choice)}" for name, choice in choices.items()
    )


# argparse settings for each command parameter. Parameters before the `*` in a signature are positional.
_OPTIONS = {
    "topic": {
        "help": "kafka://host:port/name[?option=value], or a folder that stands in for a topic"
    },
    "lake": {"help": "folder of the raw lake"},
    "warehouse": {"help": "folder of the warehouse's tables"},
    "export": {"help": "folder with an export of the tables, in place of live ones"},
    "outbox": {"help": "Parquet table of events with a send_seq"},
    "out": {"help": "folder to write to"},
    "checkpoint": {
        "help": "folder on shared storage in which the stream keeps its position"
    },
    "progress": {"help": "folder for a log of every batch"},
    "trigger": {
        "help": "time between batches, or 'drain' to work off what is there and stop"
    },
    "day": {"type": parse_day, "help": "YYYY-MM-DD"},
    "first_day": {"type": parse_day, "help": "YYYY-MM-DD"},
    "last_day": {"type": parse_day, "help": "YYYY-MM-DD, included"},
    "first_kept": {
        "type": parse_day,
        "help": "YYYY-MM-DD, the oldest day that stays in any case",
    },
    "quarantine": {
        "help": "folder of the expired lake rows that the warehouse cannot hold"
    },
    "users": {"help": "Parquet table with the user_id of each user to erase"},
    "unseen_since": {
        "type": parse_day,
        "help": "YYYY-MM-DD; erase the users last seen before this day",
    },
    "database": {"help": "JDBC address that all executors can reach"},
    "table": {"help": "table in the database, created if it is absent"},
    "user": {"help": "database account"},
    "password_file": {"help": "local file that holds the account's password"},
    "connections": {"type": positive_number, "help": "connections that insert at once"},
    "cutoff": {"type": parse_day, "help": "first day that a model must not learn from"},
    "moment": {
        "type": datetime.fromisoformat,
        "help": "ISO time that the run belongs to, UTC unless it has a zone",
    },
    "multiplier": {"type": positive_number, "help": "warehouse rows per lake row"},
    "rows_per_file": {
        "type": positive_number,
        "help": "most rows in one warehouse file",
    },
    "retry_delay": {
        "type": float,
        "help": "seconds before a failed load is tried once more",
    },
    "count": {"type": positive_number, "help": "send this many events and stop"},
    "rate": {"type": positive_number, "help": "events per second"},
    "seed": {"type": int, "help": "varies the made-up events"},
    "show": {"type": positive_number, "help": "rows to print if there is no --out"},
    "report_name": {
        "choices": commands.REPORTS,
        "metavar": "REPORT",
        "help": _format_choices(commands.REPORTS),
    },
    "view_name": {
        "choices": commands.LIVE_VIEWS,
        "metavar": "VIEW",
        "help": _format_choices(commands.LIVE_VIEWS),
    },
    "statement": {
        "help": "Spark SQL over raw_events, warehouse_events, aggregate_states and topic_messages"
    },
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subparser per command."""
    parser = argparse.ArgumentParser(
        "cartlake", description="Web-shop event processing on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in commands.COMMANDS:
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=_get_doc_summary(command),
            description=inspect.getdoc(command),
            formatter_class=argparse.RawTextHelpFormatter,
        )
        subparser.set_defaults(command=command)
        _, *parameters = inspect.signature(command).parameters.values()
        for parameter in parameters:
            _add_option(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. The exit status is 1 for a job or validation error and 2 for a usage error."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("cartlake").setLevel(logging.INFO)
    try:
        command(build_session(f"cartlake-{command.__name__}"), **options)
    except (JobError, ValueError) as error:
        log.error("%s", error)
        return 1
    return 0


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    settings = dict(_OPTIONS[parameter.name])
    if parameter.kind is not parameter.KEYWORD_ONLY:
        parser.add_argument(parameter.name, **settings)
        return
    if parameter.default is parameter.empty:
        settings["required"] = True
    elif parameter.default is not None:
        settings |= {
            "default": parameter.default,
            "help": f"{settings['help']} (default: %(default)s)",
        }
    parser.add_argument(f"--{parameter.name.replace('_', '-')}", **settings)

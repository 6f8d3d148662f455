"""Command-line interface: ``songwire COMMAND [--config FILE] [--data FOLDER] [--set KEY=VALUE]``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from datetime import date
from pathlib import Path

from pyspark.sql import SparkSession

import songwire
from songwire import commands
from songwire.config import Config, ConfigError, load_config
from songwire.installation import Installation
from songwire.queries import discover_queries
from songwire.session import build_session
from songwire.streaming.progress import ProgressLog
from songwire.streaming.signals import stopping_on_signals

_DATE_ARGUMENT = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
# argparse settings per command parameter. Those with defaults are options; the rest are positional.
_ARGUMENT_SPECS = {
    "only": {"choices": ["raw", "clean"], "help": "write just one of the two outputs"},
    "landed": {
        "choices": [
            "clean",
            "posts",
            "compact-landed",
            "backfill",
            "erased-landed",
            "history",
        ],
        "help": "which stored posts to start from, so that upkeep steps can be chained",
    },
    "archive": {
        "choices": ["raw", "compact-archive", "erased-archive"],
        "help": "which stored messages to start from",
    },
    "first_day": {**_DATE_ARGUMENT, "help": "first UTC day to cover"},
    "last_day": {**_DATE_ARGUMENT, "help": "last UTC day to cover"},
    "held_out_from": {
        **_DATE_ARGUMENT,
        "help": "first UTC day that the model must not learn from",
    },
    "model": {"metavar": "MODEL", "help": "folder of the repost model"},
    "name": {
        "choices": discover_queries(),
        "metavar": "NAME",
        "help": "see 'songwire list'",
    },
    "result": {
        "choices": commands.RESULT_READERS,
        "metavar": "RESULT",
        "help": "one of %(choices)s",
    },
    "output": {
        "metavar": "FOLDER",
        "help": "write Parquet to this new folder instead of printing",
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command is None:
        for name, query in sorted(discover_queries().items()):
            print(f"{name:32}{_get_docstring_summary(query)}")
        return

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(songwire.__name__).setLevel(logging.INFO)
    command_kwargs = {
        name: value for name, value in vars(args).items() if name in _ARGUMENT_SPECS
    }
    try:
        _run_command(
            args.command, load_config(args.config, args.overrides), command_kwargs
        )
    except ConfigError as error:
        parser.error(str(error))


def _run_command(command: Callable, config: Config, command_kwargs: dict) -> None:
    spark = SparkSession.getActiveSession() or build_session(
        f"songwire-{_get_command_name(command)}"
    )
    with ExitStack() as stack:
        if command in commands.STREAMING_COMMANDS:
            stack.enter_context(stopping_on_signals(spark))
            if config.stream.progress:
                stack.enter_context(
                    ProgressLog(spark, config.stream.progress).listening()
                )
        command(Installation(spark, config), **command_kwargs)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="songwire", description=songwire.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in (*commands.STREAMING_COMMANDS, *commands.BATCH_COMMANDS):
        summary = _get_docstring_summary(command)
        subparser = subparsers.add_parser(
            _get_command_name(command), help=summary, description=summary
        )
        subparser.set_defaults(command=command, overrides=[])
        _add_parameters(subparser, command)
        _add_config_options(subparser, command)
    subparsers.add_parser("list", help="List the ready-made queries.").set_defaults(
        command=None
    )
    return parser


def _add_parameters(parser: argparse.ArgumentParser, command: Callable) -> None:
    _, *parameters = inspect.signature(command).parameters.values()
    for parameter in parameters:
        spec = _ARGUMENT_SPECS[parameter.name]
        if parameter.default is parameter.empty:
            parser.add_argument(parameter.name, **spec)
        else:
            flag = f"--{parameter.name.replace('_', '-')}"
            parser.add_argument(flag, default=parameter.default, **spec)


def _add_config_options(parser: argparse.ArgumentParser, command: Callable) -> None:
    settings = parser.add_argument_group("settings")
    settings.add_argument(
        "--config", type=Path, metavar="FILE", help="TOML file of settings"
    )
    settings.add_argument(
        "--set",
        dest="overrides",
        action="append",
        metavar="KEY=VALUE",
        help="override one setting, such as topic.start=earliest",
    )
    settings.add_argument(
        "--data",
        dest="overrides",
        action="append",
        type="data='{}'".format,
        metavar="FOLDER",
        help="the folder of the tables",
    )
    if command in commands.STREAMING_COMMANDS:
        settings.add_argument(
            "--drain",
            dest="overrides",
            action="append_const",
            const="stream.drain=true",
            help="stop when everything that is there now has been processed",
        )


def _get_command_name(command: Callable) -> str:
    return command.__name__.replace("_", "-")


def _get_docstring_summary(function: Callable) -> str:
    return " ".join(inspect.getdoc(function).split("\n\n")[0].split())

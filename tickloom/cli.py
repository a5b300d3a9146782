"""CLI that exposes each function in ``commands`` as a subcommand and its parameters as options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from tickloom.commands import COMMANDS
from tickloom.functions.clock import as_utc
from tickloom.quality.gate import QualityGateError
from tickloom.session import build_session

logger = logging.getLogger(__name__)


def _build_argument_kwargs(parameter: inspect.Parameter) -> dict:
    if parameter.annotation is bool:
        return {"action": "store_true"}
    if parameter.annotation is datetime:
        return {
            "type": datetime.fromisoformat,
            "default": as_utc(),
            "help": "UTC; default: now",
        }
    kwargs = {"type": float if parameter.annotation is float else str}
    if parameter.default is parameter.empty:
        return kwargs | {"required": True}
    return kwargs | {"default": parameter.default, "help": "default: %(default)s"}


def _add_command(subparsers, command: Callable) -> None:
    description = inspect.getdoc(command)
    parser = subparsers.add_parser(
        command.__name__.replace("_", "-"),
        help=description.splitlines()[0],
        description=description,
    )
    parser.set_defaults(command=command)
    _session, *parameters = inspect.signature(command).parameters.values()
    for parameter in parameters:
        parser.add_argument(
            f"--{parameter.name.replace('_', '-')}", **_build_argument_kwargs(parameter)
        )


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job and return its exit code: 1 if the quality gate fails. Other errors propagate."""
    parser = argparse.ArgumentParser(
        prog="tickloom", description="Market-tick jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for command in COMMANDS:
        _add_command(subparsers, command)
    options = vars(parser.parse_args(argv))

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tickloom").setLevel(logging.INFO)
    command = options.pop("command")
    try:
        command(build_session(f"tickloom-{command.__name__}"), **options)
    except QualityGateError as error:
        logger.error("%s", error)
        return 1
    return 0

"""Generate command-line options from a function's keyword parameters."""

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from dataclasses import is_dataclass, replace


def option_name(parameter: str) -> str:
    """Return the option name for a parameter, e.g. ``--id-above`` for ``id_above``."""
    return f"--{parameter.replace('_', '-')}"


def add_options(parser: ArgumentParser, func: Callable) -> None:
    """Add an option for each parameter with a default, or one per field if the default is a dataclass."""
    for parameter, default in _get_defaults(func).items():
        for name, value in (
            vars(default) if is_dataclass(default) else {parameter: default}
        ).items():
            if value is False:
                parser.add_argument(option_name(name), action="store_true")
            else:
                arg_type = str if value is None else type(value)
                parser.add_argument(
                    option_name(name),
                    type=arg_type,
                    default=value,
                    help="default: %(default)s",
                )


def get_option_kwargs(args: Namespace, func: Callable) -> dict[str, object]:
    """Build the keyword arguments for ``func`` from the options registered by ``add_options``."""
    options = vars(args)
    return {
        name: (
            replace(default, **{field: options[field] for field in vars(default)})
            if is_dataclass(default)
            else options[name]
        )
        for name, default in _get_defaults(func).items()
    }


def _get_defaults(func: Callable) -> dict[str, object]:
    parameters = inspect.signature(func).parameters.values()
    return {
        parameter.name: parameter.default
        for parameter in parameters
        if parameter.default is not parameter.empty
    }

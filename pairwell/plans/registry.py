"""Registry of the built-in jobs, keyed by name."""

import inspect
from collections.abc import Callable
from dataclasses import replace
from types import ModuleType
from typing import Any

from pyspark.sql import DataFrame

from pairwell.operators.itemsets.support import Support
from pairwell.plans import (
    basket_patterns,
    catalogue,
    estimating,
    evaluating,
    ingest,
    learning,
    rating_views,
    recommending,
    streams,
    text_jobs,
    transaction_patterns,
    updating,
)

MODULES = (
    text_jobs,
    ingest,
    rating_views,
    recommending,
    catalogue,
    evaluating,
    transaction_patterns,
    basket_patterns,
    updating,
    streams,
    estimating,
    learning,
)


def discover_jobs(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the module's public functions whose first parameters are ``(spark, tables)``."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "tables"]
    }


JOBS = {name: job for module in MODULES for name, job in discover_jobs(module).items()}


def get_job_sql(name: str) -> str | None:
    """Return a job's reference SQL, or ``None`` if it has no exact SQL equivalent."""
    return getattr(inspect.getmodule(JOBS[name]), f"{name.upper()}_SQL", None)


def format_job_overview() -> str:
    """Format one line per job with its name and docstring summary."""
    return "\n".join(
        f"{name:30}{job.__doc__.splitlines()[0]}" for name, job in JOBS.items()
    )


def describe_job(name: str) -> str:
    """Return a job's docstring followed by its parameters and their defaults."""
    parameters = [
        f"  {parameter} = {value}"
        for parameter, value in _get_parameter_defaults(name).items()
    ]
    return "\n".join([inspect.getdoc(JOBS[name]), *parameters])


def parse_parameters(name: str, assignments: list[str]) -> dict[str, Any]:
    """Parse ``NAME=VALUE`` strings into job arguments, casting each to the type of its default."""
    defaults = _get_parameter_defaults(name)
    values = {}
    for parameter, _, raw_value in (
        assignment.partition("=") for assignment in assignments
    ):
        if parameter not in defaults:
            raise ValueError(
                f"{name} has no parameter {parameter}, only {list(defaults)}"
            )
        values[parameter] = _parse_parameter_value(defaults[parameter], raw_value)
    return values


def _get_parameter_defaults(name: str) -> dict[str, Any]:
    optional_parameters = list(inspect.signature(JOBS[name]).parameters.values())[2:]
    return {parameter.name: parameter.default for parameter in optional_parameters}


def _parse_parameter_value(default: Any, raw_value: str) -> Any:
    match default:
        case bool() if raw_value not in ("true", "false"):
            raise ValueError(f"{raw_value} is neither true nor false")
        case bool():
            return raw_value == "true"
        case int() | float():
            return type(default)(raw_value)
        case Support():
            return replace(default, share=float(raw_value))
        case tuple():
            return tuple(
                _parse_parameter_value(default[0], part)
                for part in raw_value.split(",")
            )
    return raw_value

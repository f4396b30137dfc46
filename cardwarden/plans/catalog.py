"""Registry of the predefined jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module
from importlib.util import find_spec

from pyspark.sql import DataFrame, SparkSession

from cardwarden.plans import (
    activity,
    daily,
    insights,
    landing,
    load_steps,
    loads,
    networks,
    quality,
    rule_steps,
    rules,
    scoring,
    streams,
    terminals,
)

Plan = Callable[[SparkSession, str], DataFrame]

MODULES = (
    daily,
    landing,
    loads,
    rules,
    insights,
    quality,
    terminals,
    activity,
    networks,
    scoring,
    streams,
    load_steps,
    rule_steps,
)

PLANS: dict[str, Plan] = {
    name: member
    for module in MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}


def sql_statement(name: str) -> str | None:
    """Return a plan's DuckDB reference query, or None if it has no SQL equivalent."""
    module_name = f"{PLANS[name].__module__}_sql"
    return (
        getattr(import_module(module_name), name.upper(), None)
        if find_spec(module_name)
        else None
    )

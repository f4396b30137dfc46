"""Multi-column predicates."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit

from cardwarden.functions.columns import ColumnOrName, all_of, any_of, as_column


def all_not_null(*columns: ColumnOrName) -> Column:
    return all_of(as_column(column).isNotNull() for column in columns)


def any_differs(
    pairs: Iterable[tuple[ColumnOrName, ColumnOrName]], null_safe: bool = False
) -> Column:
    """Return whether any pair differs. A null and a non-null value count as different only if ``null_safe`` is set."""
    columns = [(as_column(left), as_column(right)) for left, right in pairs]
    return any_of(
        ~left.eqNullSafe(right) if null_safe else left != right
        for left, right in columns
    )


def strictly_decreasing(values: Sequence[ColumnOrName]) -> Column:
    """Return whether each value is less than the previous one. Never true if a compared value is null."""
    return all_of(
        as_column(previous) > as_column(current)
        for previous, current in pairwise(values)
    )


def isin_strings(expression: str, values: Iterable[str | None]) -> Column:
    """Build an ``isin`` predicate for thousands of strings in a single JVM call. Hex literals avoid escaping."""
    literals = ", ".join(
        f"string(X'{value.encode().hex()}')" for value in values if value is not None
    )
    return expr(f"({expression}) in ({literals})") if literals else lit(False)

"""Helpers for referencing columns and combining conditions."""

import json
import operator
from collections.abc import Callable, Iterable, Mapping
from functools import lru_cache, reduce, wraps

from pyspark.sql import Column
from pyspark.sql.functions import array, col, expr, from_json, lit, transform


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


@lru_cache(maxsize=1024)
def named(name: str) -> Column:
    """Return a reference to the column with this exact name."""
    return col(quoted(name))


def accepts_name(build: Callable[..., Column]) -> Callable[..., Column]:
    """Decorate a column function to also accept a column name, caching expressions built by name.

    Each step in building an expression is a JVM call, and a parser needs hundreds of them.
    """

    @lru_cache(maxsize=256)
    def build_for_name(name: str, *args, **kwargs) -> Column:
        return build(named(name), *args, **kwargs)

    @wraps(build)
    def wrapper(column: Column | str, *args, **kwargs) -> Column:
        return (build_for_name if isinstance(column, str) else build)(
            column, *args, **kwargs
        )

    return wrapper


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. Empty input evaluates to true."""
    return reduce(operator.and_, list(conditions) or [lit(True)])


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. Empty input evaluates to false."""
    return reduce(operator.or_, list(conditions) or [lit(False)])


def all_not_null(columns: Iterable[str]) -> Column:
    """Check whether all of the columns are non-null."""
    return expr(
        " AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns) or "true"
    )


def any_not_null(columns: Iterable[str]) -> Column:
    """Check whether at least one of the columns is non-null."""
    return expr(
        " OR ".join(f"{quoted(name)} IS NOT NULL" for name in columns) or "false"
    )


def literal_map(mapping: Mapping[str, object], value_type: str) -> Column:
    """Build a constant map from strings to the given SQL type using a single JSON literal."""
    return from_json(lit(json.dumps(mapping)), f"map<string,{value_type}>")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter how often it is referenced."""
    return transform(array(value), lambda x: body(x))[0]

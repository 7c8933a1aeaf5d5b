"""Small helpers for building column expressions."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    coalesce,
    col,
    from_json,
    lit,
    nullif,
    sha2,
    size,
    transform,
    unhex,
)

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return col(column) if isinstance(column, str) else column


def null_if_empty(text: ColumnOrName) -> Column:
    """The text, with the empty string turned into null."""
    return nullif(as_column(text), lit(""))


def zero_if_null(number: ColumnOrName) -> Column:
    return coalesce(number, lit(0))


def digest(text: ColumnOrName) -> Column:
    """The text's SHA-256, which can stand in for it in a shuffle or in stream state."""
    return unhex(sha2(text, 256))


def array_sum(array: ColumnOrName) -> Column:
    return aggregate(array, lit(0.0), lambda total, value: total + value)


def count_occurrences(array: ColumnOrName, value: Column | str) -> Column:
    """How many of the array's elements equal ``value``."""
    return size(array) - size(array_remove(array, value))


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once per row.

    An expression that a lambda mentions is otherwise computed again for every array element.
    """
    return transform(F.array(value), body)[0]


def constant(value: list | dict, schema: str) -> Column:
    """A constant array or map. ``F.lit`` would make one call into the JVM for each element."""
    return from_json(lit(json.dumps(value)), schema)

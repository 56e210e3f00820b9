"""Column expressions for nullable arrays."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    coalesce,
    exists,
    get,
    isnotnull,
    lit,
    transform,
    try_element_at,
    when,
)


def evaluate_once(value: Column, expression: Callable[[Column], Column]) -> Column:
    """Evaluate an expensive `value` once so that `expression` can reference it multiple times.

    Spark does not apply subexpression elimination inside lambdas or across the branches of a `when`.
    """
    return get(transform(array(value), lambda x: expression(x)), 0)


def count_of(items: Column | str) -> Column:
    """Return the array size, or 0 for a null array."""
    return coalesce(array_size(items), lit(0))


def null_to_empty_array(items: Column | str) -> Column:
    """Replace null with an empty array."""
    return coalesce(items, array())


def find_first(items: Column | str, predicate: Callable[[Column], Column]) -> Column:
    """Return the first element that matches the predicate, or null if none does."""
    return get(F.filter(items, predicate), 0)


def find_last(items: Column | str, predicate: Callable[[Column], Column]) -> Column:
    """Return the last element that matches the predicate, or null if none does."""
    return try_element_at(F.filter(items, predicate), lit(-1))


def concat_non_null(strings: Column | str, separator: str) -> Column:
    """Join the non-null strings with `separator`, or return null if there are none."""
    return when(exists(strings, isnotnull), array_join(strings, separator))

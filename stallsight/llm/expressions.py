"""Helpers for building column expressions over arrays."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    lit,
    sequence,
    shiftrightunsigned,
    transform,
    when,
    xxhash64,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inlined in a lambda, it would be evaluated per element."""
    return transform(array(value), lambda bound_value: body(bound_value))[0]


def indices(count: Column) -> Column:
    """Return the integers in ``[0, count)``, or an empty array unless ``count`` is positive."""
    return when(count > 0, sequence(lit(0), count.cast("int") - 1)).otherwise(
        array().cast("array<int>")
    )


def draw(seed: int, *keys: Column | str) -> Column:
    """Hash the seed and keys to a pseudorandom number in ``[0, 1)`` that is deterministic across task retries."""
    return shiftrightunsigned(xxhash64(lit(seed), *keys), 11) / float(1 << 53)

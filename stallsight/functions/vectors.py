"""Column expressions for vectors and class scores stored as arrays."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_max,
    array_position,
    array_remove,
    array_repeat,
    coalesce,
    exp,
    get,
    lit,
    log,
    size,
    split,
    when,
    zip_with,
)

EMBEDDING_LENGTH = 1000


def all_finite(vector: Column) -> Column:
    """Return true if the array has no null, NaN or infinite elements. Never returns null."""
    # Unlike ``forall``, ``array_contains`` supports codegen. It returns null if nothing matches and an element is null.
    has_nan, has_pos_inf, has_neg_inf = (
        array_contains(vector, lit(float(value)).cast("float"))
        for value in ("nan", "inf", "-inf")
    )
    return coalesce(~(has_nan | has_pos_inf | has_neg_inf), lit(False))


def vector_validation_error(vector: Column, length: int = EMBEDDING_LENGTH) -> Column:
    """Return the reason a vector is invalid for search, or null if it is valid."""
    return (
        when(vector.isNull(), "no_vector")
        .when(size(vector) != length, "wrong_length")
        .when(~all_finite(vector), "not_finite")
    )


def array_literal(values: Iterable[float], element_type: str) -> Column:
    """Build a numeric array literal, sent to the JVM as one string rather than element by element."""
    return array_remove(split(lit(" ".join(map(str, values))), " "), "").cast(
        f"array<{element_type}>"
    )


def squared_norm(vector: Column) -> Column:
    """Compute the squared L2 norm in double precision."""
    return aggregate(vector.cast("array<double>"), lit(0.0), lambda acc, x: acc + x * x)


def squared_distance(left: Column, right: Column) -> Column:
    """Compute the squared Euclidean distance in double precision."""
    return squared_norm(
        zip_with(
            left.cast("array<double>"), right.cast("array<double>"), lambda a, b: a - b
        )
    )


def arg_max(scores: Column) -> Column:
    """Return the zero-based index of the highest score, taking the first on ties."""
    return (array_position(scores, array_max(scores)) - 1).cast("int")


def softmax_denominator(scores: Column) -> Column:
    """Sum ``exp(score - max_score)``. Subtracting the maximum prevents overflow."""
    max_scores = array_repeat(array_max(scores).cast("double"), size(scores))
    shifted = zip_with(scores, max_scores, lambda score, max_score: score - max_score)
    return aggregate(shifted, lit(0.0), lambda acc, score: acc + exp(score))


def cross_entropy(scores: Column, label: Column) -> Column:
    """Compute the cross-entropy loss from logits, or null if the label has no score."""
    return (
        array_max(scores).cast("double")
        - get(scores, label)
        + log(softmax_denominator(scores))
    )

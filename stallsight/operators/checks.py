"""Split a validated DataFrame into valid and rejected rows. Validation adds a ``reason`` that is null for valid rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col


def usable(validated_df: DataFrame) -> DataFrame:
    """Return the rows that passed validation, without the ``reason`` column."""
    return validated_df.filter(col("reason").isNull()).drop("reason")


def select_rejected_rows(validated_df: DataFrame, *columns: str) -> DataFrame:
    """Return the given columns and the ``reason`` for the rows that failed validation."""
    return validated_df.filter(col("reason").isNotNull()).select(*columns, "reason")

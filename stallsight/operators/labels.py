"""Label encoding with contiguous codes assigned in order of first appearance."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from stallsight.operators.joins import lookup_join
from stallsight.operators.ranking import number_rows
from stallsight.sources.sinks import read_output, write_table
from stallsight.workspace import SizedDataFrame, materialize_with_stats

# Maximum number of classes to index on the driver; larger sets use a distributed sort.
MAX_LOCAL_CLASSES = 10_000


@dataclass(frozen=True)
class LabelEncoder:
    """A bidirectional, one-to-one mapping between a ``value`` column and a ``code`` column."""

    mapping: SizedDataFrame
    value: str = "root_category"
    code: str = "label"

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        order_by: Sequence[str],
        value: str = "root_category",
        code: str = "label",
    ) -> LabelEncoder:
        """Assign zero-based codes by first appearance in ``order_by`` order, so later rows never change a code.

        The mapping also records each value's ``first_seen`` position and number of ``occurrences``.
        """
        sort_key = struct(*order_by) if len(order_by) > 1 else col(order_by[0])
        value_stats = df.groupBy(value).agg(
            F.min(sort_key).alias("first_seen"), count("*").alias("occurrences")
        )
        local_table = (
            value_stats.orderBy("first_seen").limit(MAX_LOCAL_CLASSES + 1).toArrow()
        )
        if local_table.num_rows > MAX_LOCAL_CLASSES:
            numbered = number_rows(value_stats, ["first_seen"], code)
            return cls(
                materialize_with_stats(
                    numbered.withColumn(code, col(code).cast("int"))
                ),
                value,
                code,
            )
        local_table = local_table.append_column(
            code, pa.array(np.arange(local_table.num_rows, dtype=np.int32))
        )
        return cls(
            SizedDataFrame(
                df.sparkSession.createDataFrame(local_table).coalesce(1),
                local_table.num_rows,
                local_table.nbytes,
            ),
            value,
            code,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LabelEncoder:
        """Load a mapping written by ``save``."""
        table = read_output(spark, path)
        code, value = table.columns
        return cls(materialize_with_stats(table), value, code)

    def save(self, path: str) -> None:
        """Save the mapping as a table with code and value columns."""
        write_table(self.table.select(self.code, self.value), path)

    @property
    def table(self) -> DataFrame:
        return self.mapping.frame

    @property
    def classes(self) -> int:
        return self.mapping.rows

    def encode(self, df: DataFrame) -> DataFrame:
        """Add the code for each row's value, or null for unseen values."""
        return lookup_join(
            df, self.mapping.select(self.value, self.code), [self.value], "left"
        )

    def decode(
        self, df: DataFrame, code: str | None = None, value: str | None = None
    ) -> DataFrame:
        """Add the value for each row's code, or null if unknown. ``code`` and ``value`` override the column names."""
        code = code or self.code
        value = value or self.value
        renamed = self.mapping.select(
            col(self.code).alias(code), col(self.value).alias(value)
        )
        return lookup_join(df, renamed, [code], "left")

    def extend(self, df: DataFrame, order_by: Sequence[str]) -> LabelEncoder:
        """Assign the next available codes to unseen values in ``df``, preserving existing codes."""
        unseen = lookup_join(
            df.select(self.value, *order_by), self.mapping, [self.value], "anti"
        )
        new_mapping = LabelEncoder.fit(unseen, order_by, self.value, self.code).mapping
        shifted = new_mapping.frame.select(
            self.value, (col(self.code) + self.classes).alias(self.code)
        )
        table = self.table.select(self.value, self.code).unionByName(shifted)
        return replace(
            self,
            mapping=SizedDataFrame(
                table,
                self.classes + new_mapping.rows,
                self.mapping.size + new_mapping.size,
            ),
        )

"""Test helpers for building input tables and comparing results."""

import math
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stallsight.sources.tables import SCHEMAS, table_path

START = datetime(2025, 3, 1, tzinfo=timezone.utc)


def timestamp_at(hours: float) -> datetime:
    return START + timedelta(hours=hours)


def vector(*leading: float) -> list[float]:
    """Return the given values zero-padded to a full-length embedding."""
    return [*leading, *[0.0] * (1000 - len(leading))]


def make_arrow_table(name: str, rows: Iterable[Sequence]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(folder: Path, **tables: Iterable[Sequence] | pa.Table) -> str:
    """Write the given tables to ``folder`` as Parquet and return its path. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        rows = tables.get(name, [])
        pq.write_table(
            rows if isinstance(rows, pa.Table) else make_arrow_table(name, rows),
            table_path(folder, name),
        )
    return str(folder)


def load(data_dir: str, name: str) -> pa.Table:
    return pq.read_table(table_path(data_dir, name))


def run_sql(data_dir: str, sql: str) -> list[dict]:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(data_dir, name)}')"
            )
        return connection.sql(sql).to_arrow_table().to_pylist()


def records(rows: DataFrame) -> list[dict]:
    return rows.toArrow().to_pylist()


def tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples (nulls first), optionally selecting only ``columns``."""
    collected = records(rows.select(*columns) if columns else rows)
    return sorted(
        (tuple(row.values()) for row in collected),
        key=lambda row: [(value is not None, value) for value in row],
    )


def index_by_key(rows: DataFrame | list[dict], *key_columns: str) -> dict:
    """Index the rows by the given columns, asserting that the key is unique."""
    rows = records(rows) if isinstance(rows, DataFrame) else rows
    rows_by_key = {
        (
            tuple(row[name] for name in key_columns)
            if len(key_columns) > 1
            else row[key_columns[0]]
        ): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def assert_same_rows(
    actual: DataFrame | list[dict], expected: list[dict], tolerance: float = 1e-9
) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats within ``tolerance``."""
    actual = records(actual) if isinstance(actual, DataFrame) else actual
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_exact_sort_key), sorted(expected, key=_exact_sort_key)
    ):
        assert list(actual_row) == list(expected_row)
        mismatched_columns = [
            name
            for name in actual_row
            if not _is_close(actual_row[name], expected_row[name], tolerance)
        ]
        assert (
            not mismatched_columns
        ), f"{mismatched_columns} differ: {str(actual_row)[:400]} != {str(expected_row)[:400]}"


def _exact_sort_key(row: dict) -> list:
    exact_values = (
        value.timestamp() if isinstance(value, datetime) else value
        for value in row.values()
        if not isinstance(value, (float, list))
    )
    return [repr(value) for value in exact_values]


def _is_close(actual, expected, tolerance: float) -> bool:
    if actual == expected:
        return True
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            _is_close(a, b, tolerance) for a, b in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=tolerance) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return False


def to_matrix(rows: Iterable[dict], column: str) -> np.ndarray:
    return np.array([row[column] for row in rows], dtype=np.float64)


def all_distances(queries: np.ndarray, items: np.ndarray) -> np.ndarray:
    return np.stack([((items - query) ** 2).sum(axis=1) for query in queries])


def load_saved_layer(data_dir: str, name: str) -> tuple[np.ndarray, np.ndarray]:
    units = sorted(
        (
            row
            for row in load(data_dir, "model_weights").to_pylist()
            if row["layer"] == name
        ),
        key=lambda row: row["unit"],
    )
    return to_matrix(units, "weights"), to_matrix(units, "bias")


def read_part_files(folder: str, pattern: str = "part-*") -> list[str]:
    """Return the contents of the part files in ``folder``, sorted by file name."""
    return [path.read_bytes().decode() for path in sorted(Path(folder).glob(pattern))]


def track_vectors_per_task(
    spark, monkeypatch, column: str = "vector"
) -> list[list[int]]:
    """Patch ``repartitionById`` to record, per call, the number of non-empty ``column`` arrays per partition ID."""
    df_class, counts = type(spark.range(0)), []
    original_repartition = df_class.repartitionById

    def repartition_spy(rows, num_partitions, partition_id):
        if column in rows.columns:
            counts.append(
                [
                    row["count"]
                    for row in rows.where(f"size({column}) > 0")
                    .groupBy(partition_id)
                    .count()
                    .collect()
                ]
            )
        return original_repartition(rows, num_partitions, partition_id)

    monkeypatch.setattr(df_class, "repartitionById", repartition_spy)
    return counts

"""Read and write model weights, stored with one row per unit in the ``model_weights`` table schema."""

import io
import json
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stallsight.functions.arrays import from_matrix, to_matrix
from stallsight.functions.networks import LinearLayer
from stallsight.sources import files
from stallsight.sources.sinks import current_version_path, new_version

# Layers are shipped to every task, so this session setting caps the number of units per layer.
MAX_UNITS_SETTING = "spark.stallsight.maxUnits"


def get_max_units(spark: SparkSession) -> int:
    """Return the maximum number of units allowed in a layer."""
    return int(spark.conf.get(MAX_UNITS_SETTING, "16384"))


def validate_unit_count(spark: SparkSession, units: int, description: str) -> None:
    """Raise ``ValueError`` if a layer's unit count exceeds the session limit."""
    if units > get_max_units(spark):
        raise ValueError(
            f"{description} has more than {get_max_units(spark):,} units; raise {MAX_UNITS_SETTING} to allow that"
        )


def read_layer(
    weights_df: DataFrame,
    name: str,
    inputs: int | None = None,
    units: int | None = None,
) -> LinearLayer:
    """Load one layer from a weights table and check that it is complete, finite and of the expected shape."""
    layer_rows = weights_df.filter(col("layer") == name).select(
        "unit", "bias", "weights"
    )
    layer_rows = layer_rows.limit(get_max_units(weights_df.sparkSession) + 1).toArrow()
    validate_unit_count(weights_df.sparkSession, layer_rows.num_rows, f"layer {name!r}")
    layer = _to_layer(layer_rows, name)
    for dimension, expected, actual in (
        ("units", units, layer.units),
        ("inputs", inputs, layer.inputs),
    ):
        if expected is not None and actual != expected:
            raise ValueError(
                f"layer {name!r} has {actual} {dimension} where {expected} are needed"
            )
    return layer


def _to_layer(table: pa.Table, name: str) -> LinearLayer:
    table = table.sort_by("unit")
    if not table.num_rows or table["unit"].to_pylist() != list(range(table.num_rows)):
        raise ValueError(
            f"layer {name!r} must have units numbered from 0 without gaps or repeats"
        )
    layer = LinearLayer(to_matrix(table["weights"]), table["bias"].to_numpy())
    if not (np.isfinite(layer.weights).all() and np.isfinite(layer.bias).all()):
        raise ValueError(f"layer {name!r} holds values that are not finite")
    return layer


def save_layers(
    spark: SparkSession,
    path: str,
    layers: Mapping[str, LinearLayer],
    metadata: Mapping | None = None,
) -> None:
    """Atomically write ``layers`` and their ``metadata`` to a single new Parquet file."""
    tables = [
        pa.table(
            {
                "unit_name": pa.array(
                    [f"{name}.{unit}" for unit in range(layer.units)], pa.string()
                ),
                "layer": pa.array([name] * layer.units, pa.string()),
                "unit": np.arange(layer.units, dtype=np.int32),
                "bias": layer.bias.astype(np.float32),
                "weights": from_matrix(layer.weights.astype(np.float32)),
            }
        )
        for name, layer in layers.items()
    ]
    buffer = io.BytesIO()
    table = pa.concat_tables(tables).replace_schema_metadata(
        {"notes": json.dumps(metadata or {})}
    )
    pq.write_table(table, buffer, use_dictionary=False)
    files.write_bytes_atomically(spark, path, buffer.getvalue())


def load_layers(spark: SparkSession, path: str) -> tuple[dict[str, LinearLayer], dict]:
    """Load the layers, in saved order, and the metadata from a file written by ``save_layers``."""
    table = pq.ParquetFile(io.BytesIO(files.read_bytes(spark, path))).read()
    names = table["layer"].unique().to_pylist()
    layers = {
        name: _to_layer(table.filter(pc.equal(table["layer"], name)), name)
        for name in names
    }
    return layers, json.loads(table.schema.metadata[b"notes"])


def save_model(
    spark: SparkSession, path: str, layers: Mapping[str, LinearLayer]
) -> None:
    """Replace the model at ``path``. It can also be read as a weights table with ``read_output``."""
    with new_version(spark, path) as version_path:
        save_layers(spark, f"{version_path}/weights.parquet", layers)


def load_model(spark: SparkSession, path: str) -> dict[str, LinearLayer]:
    """Load the layers of the model that ``save_model`` wrote to ``path``."""
    return load_layers(spark, f"{current_version_path(spark, path)}/weights.parquet")[0]

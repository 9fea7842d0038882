"""Batch inference for image embeddings and embedding classification."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cache
from typing import Protocol
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, lit, transform, when

from stallsight.functions.arrays import from_matrix, to_matrix
from stallsight.functions.codecs import DecodedImage
from stallsight.functions.networks import LinearLayer, Layers
from stallsight.functions.pixels import (
    IMAGE_SIZE,
    Resizer,
    bilinear,
    center_crop_square,
    adaptive_avg_pool,
    to_tensor,
    make_augmented_grid_fn,
)
from stallsight.functions.vectors import EMBEDDING_LENGTH, arg_max, softmax_denominator
from stallsight.operators.pictures import random_augmentation_params, map_images
from stallsight.sources import files
from stallsight.sources.weights import read_layer

GRID_CELLS = 4
GRID_INPUTS = 3 * GRID_CELLS * GRID_CELLS
BACKBONE_CELLS = 32
BACKBONE_BLOCKS = ("block1", "block2", "block3", "block4")


class ImageModel(Protocol):
    """Feature extractor interface. Implementations are pickled and sent to Spark tasks."""

    length: int

    def prepare(self, pixels: np.ndarray) -> np.ndarray:
        """Preprocess ``height x width x RGB`` bytes into a fixed-shape model input."""

    def forward(self, inputs: np.ndarray) -> np.ndarray:
        """Compute a vector of ``length`` values for each input in the batch."""


@dataclass(frozen=True)
class GridModel:
    """The saved image model without its head: a linear layer over an image average-pooled to 4x4."""

    features: LinearLayer

    @classmethod
    def load(cls, weights: DataFrame) -> GridModel:
        """Load the ``features`` layer from a weights table and validate its shape."""
        return cls(read_layer(weights, "features", inputs=GRID_INPUTS))

    @property
    def length(self) -> int:
        return self.features.units

    def prepare(self, pixels: np.ndarray) -> np.ndarray:
        return adaptive_avg_pool(pixels, GRID_CELLS)

    def prepare_turned(self, pixels: np.ndarray) -> Callable[[bool, float], np.ndarray]:
        """Return a function that maps a flip flag and rotation angle to the augmented image's ``prepare`` output."""
        return make_augmented_grid_fn(pixels, GRID_CELLS)

    def forward(self, inputs: np.ndarray) -> np.ndarray:
        return self.features.apply_repeatably(inputs)


@dataclass(frozen=True)
class Backbone:
    """A pre-trained convolutional network without a head, applied to an image average-pooled to 32x32.

    Each block is a 3x3 convolution with stride 2 and ReLU. ``features`` is a linear layer after global average pooling.
    """

    layers: Layers

    @classmethod
    def load(cls, weights: DataFrame) -> Backbone:
        """Load the blocks and ``features`` from a weights table and validate that consecutive shapes match."""
        layers, channels = {}, 3
        for name in BACKBONE_BLOCKS:
            layers[name] = read_layer(weights, name, inputs=9 * channels)
            channels = layers[name].units
        return cls(
            layers | {"features": read_layer(weights, "features", inputs=channels)}
        )

    @property
    def length(self) -> int:
        return self.layers["features"].units

    def prepare(self, pixels: np.ndarray) -> np.ndarray:
        return adaptive_avg_pool(pixels, BACKBONE_CELLS).reshape(
            3, BACKBONE_CELLS, BACKBONE_CELLS
        )

    def forward(self, inputs: np.ndarray) -> np.ndarray:
        activations = inputs.transpose(0, 2, 3, 1)
        for name in BACKBONE_BLOCKS:
            padded = np.pad(activations, ((0, 0), (1, 1), (1, 1), (0, 0)))
            patches = sliding_window_view(padded, (3, 3), axis=(1, 2))[:, ::2, ::2]
            activations = np.maximum(
                self.layers[name].apply(patches.reshape(*patches.shape[:3], -1)), 0
            )
        return self.layers["features"].apply_repeatably(activations.mean(axis=(1, 2)))


def load_image_model(weights: DataFrame) -> ImageModel:
    """Load a ``Backbone`` if the weights table contains convolutional blocks, otherwise a ``GridModel``."""
    is_shallow = weights.filter(col("layer").isin(*BACKBONE_BLOCKS)).isEmpty()
    return GridModel.load(weights) if is_shallow else Backbone.load(weights)


class OnnxModel:
    """An image model exported to ONNX, such as a ResNet without its head. Requires ``onnxruntime`` on executors.

    The model must accept normalised ``batch x RGB x size x size`` floats with a dynamic batch dimension.
    It is broadcast once per executor rather than sent with every task, and is rejected if it exceeds ``max_bytes``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        length: int = EMBEDDING_LENGTH,
        size: int = IMAGE_SIZE,
        max_bytes: int = 1 << 30,
    ):
        if files.size(spark, quote(path)) > max_bytes:
            raise ValueError(f"{path} has more than {max_bytes:,} bytes")
        self.length = length
        self._size = size
        self._network = spark.sparkContext.broadcast(files.read_bytes(spark, path))
        self._resize = Resizer(bilinear)
        self._session = None

    def prepare(self, pixels: np.ndarray) -> np.ndarray:
        return to_tensor(self._resize(pixels, self._size, self._size))

    def forward(self, inputs: np.ndarray) -> np.ndarray:
        if self._session is None:
            import onnxruntime

            # Use a single thread because Spark already runs one task per core.
            options = onnxruntime.SessionOptions()
            options.intra_op_num_threads = 1
            self._session = onnxruntime.InferenceSession(self._network.value, options)
        return self._session.run(None, {self._session.get_inputs()[0].name: inputs})[0]


def embed_images(images: DataFrame, model: ImageModel, crop: bool = False) -> DataFrame:
    """Replace ``content`` with the image's ``embedding``, centre-cropping to a square first if ``crop`` is set.

    No augmentation is applied, so identical pixels always produce identical embeddings.
    """

    def preprocess(image: DecodedImage) -> np.ndarray:
        return model.prepare(center_crop_square(image.pixels) if crop else image.pixels)

    def embed_batch(inputs: list[np.ndarray]) -> list[pa.Array]:
        vectors = np.asarray(model.forward(np.stack(inputs)), dtype=np.float32)
        return [from_matrix(vectors.reshape(len(inputs), model.length))]

    return map_images(
        images, preprocess, "embedding array<float>", together=embed_batch
    )


def prepare_augmented_inputs(
    images: DataFrame, model: GridModel, should_augment: Column, epochs: int, seed: int
) -> DataFrame:
    """Replace ``content`` with ``copies``, an array of ``flipped``, ``angle`` and model ``inputs`` per ``epoch``.

    Only images matching ``should_augment`` are flipped and rotated. Each image is decoded once, and the
    augmented images stay local to the task.
    """

    def augment(image: DecodedImage, epoch_params: list[dict]) -> tuple:
        prepare_inputs = cache(model.prepare_turned(image.pixels))
        return (
            [
                {**params, "inputs": prepare_inputs(params["flipped"], params["angle"])}
                for params in epoch_params
            ],
        )

    def disable_augmentation(params: Column) -> Column:
        return params.withField("flipped", lit(False)).withField("angle", lit(0.0))

    epoch_params = random_augmentation_params(epochs, seed)
    with_params = images.withColumn(
        "draws",
        when(should_augment, epoch_params).otherwise(
            transform(epoch_params, disable_augmentation)
        ),
    )
    output_schema = "copies array<struct<epoch int, flipped boolean, angle double, inputs array<double>>>"
    return map_images(with_params, augment, output_schema, ["draws"]).drop("draws")


def embed_inputs(df: DataFrame, model: GridModel) -> DataFrame:
    """Add an ``embedding`` column computed from the preprocessed ``inputs``."""

    @arrow_udf("array<float>")
    def embed_batch(inputs: pa.Array) -> pa.Array:
        return from_matrix(model.forward(to_matrix(inputs)).astype(np.float32))

    return df.withColumn("embedding", embed_batch("inputs"))


def classify(df: DataFrame, head: LinearLayer) -> DataFrame:
    """Classify each ``embedding``, adding ``scores`` (logits), ``predicted_label`` and its softmax ``confidence``."""

    @arrow_udf("array<double>")
    def compute_logits(vectors: pa.Array) -> pa.Array:
        return from_matrix(head.apply_repeatably(np.maximum(to_matrix(vectors), 0)))

    scores = col("scores")
    scored = df.withColumn("scores", compute_logits("embedding"))
    return scored.withColumns(
        {
            "predicted_label": arg_max(scores),
            "confidence": 1 / softmax_denominator(scores),
        }
    )

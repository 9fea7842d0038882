"""A site's input tables and the derived tables shared across jobs."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from stallsight.functions.vectors import EMBEDDING_LENGTH
from stallsight.operators.checks import usable
from stallsight.operators.embedding import ImageModel, load_image_model
from stallsight.operators.labels import LabelEncoder
from stallsight.operators.products import (
    clean_products,
    get_latest_listings,
    with_root_category,
)
from stallsight.operators.samples import label_images
from stallsight.operators.vector_index import (
    validate_vectors,
    get_latest_vectors,
    listing_vectors,
)
from stallsight.sources import ranges
from stallsight.sources.files import exists
from stallsight.sources.folders import read_image_folder, read_text_folder
from stallsight.sources.sinks import current_version_path, output_exists, read_output
from stallsight.sources.tables import (
    read_table,
    ensure_parallelism,
    stream_table,
    table_path,
)
from stallsight.workspace import SizedDataFrame, materialize, materialize_with_stats

# Persisted image vector tables in order of precedence. Searches use the first one that exists.
INDEX_TABLES = ("merged_index", "vector_index", "current_vectors", "embeddings")
REUSABLE_TABLES = (
    "products",
    "product_images",
    "cleaned_products",
    "listing_vectors",
    *INDEX_TABLES,
)
CLEANED_IMAGES = "cleaned_images"


class Site:
    """Shared table definitions. Each job creates its own ``Site``, and tables are computed lazily on access."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        reuse: str | None = None,
        locations: Mapping[str, str] | None = None,
        weights: str | None = None,
    ):
        """Resolve tables from ``data_dir``, with per-table path overrides in ``locations``.

        ``reuse`` is the ``out_dir`` of previous jobs. Any ``REUSABLE_TABLES`` found there are read
        instead of recomputed. ``weights`` is the path of an epoch checkpoint to use in place of
        ``model_weights``.
        """
        self.spark = spark
        self._data_dir = data_dir
        self._locations = {"model_weights": weights, **(locations or {})}
        self._stored = {
            name: f"{reuse}/{name}"
            for name in REUSABLE_TABLES
            if reuse and output_exists(spark, f"{reuse}/{name}")
        }
        if reuse and not self._stored:
            raise FileNotFoundError(
                f"{reuse} holds none of the tables {', '.join(REUSABLE_TABLES)}"
            )

    def _stored_or(self, name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        return (
            read_output(self.spark, self._stored[name])
            if name in self._stored
            else compute()
        )

    def path(self, name: str) -> str:
        """Resolve an input table's path. The data directory may also be the ``out_dir`` of the job that wrote it."""
        if self._locations.get(name):
            return self._locations[name]
        if name in self._stored:
            return current_version_path(self.spark, self._stored[name])
        input_path = table_path(self._data_dir, name)
        output_path = f"{self._data_dir}/{name}"
        is_output = not exists(self.spark, input_path) and output_exists(
            self.spark, output_path
        )
        return (
            current_version_path(self.spark, output_path) if is_output else input_path
        )

    def table(self, name: str) -> DataFrame:
        """Read an input table with its declared schema."""
        return read_table(self.spark, self.path(name), name)

    def table_as_found(self, name: str) -> DataFrame:
        """Read an input table with its inferred schema, for jobs that handle missing columns."""
        return self.spark.read.parquet(self.path(name))

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read an input table as a stream."""
        return stream_table(self.spark, self.path(name), name, files_per_batch)

    def picture_files(
        self, folder: str | None = None, cleaned: str | None = None
    ) -> DataFrame:
        """Read images from ``cleaned`` (a cleaning job's ``out_dir``), else ``folder``, else ``image_files``."""
        if cleaned is not None:
            cleaned_images = read_output(
                self.spark,
                f"{cleaned}/{CLEANED_IMAGES}",
                "file_name string, content binary",
            )
            return ensure_parallelism(cleaned_images, "file_name")
        if folder is not None:
            return read_image_folder(self.spark, folder)
        return ensure_parallelism(self.table("image_files"), "file_name")

    def text_files(
        self, kind: str, folder: str | None = None, pattern: str = "*"
    ) -> DataFrame:
        """Read raw files of one ``kind`` from the ``data_files`` table, or the files under ``folder`` if given.

        Large CSV and JSON files in a folder are listed but not loaded, so their readers can split them by byte range.
        """
        if folder is not None:
            return read_text_folder(
                self.spark,
                folder,
                pattern,
                None if kind == "metrics_log" else ranges.RANGE_BYTES,
            )
        return ensure_parallelism(
            self.table("data_files").filter(col("kind") == kind).drop("kind"),
            "file_path",
        )

    def map_uploads(
        self,
        transform: Callable[[DataFrame], DataFrame],
        endpoint: str | None = None,
        *passthrough_cols: str,
    ) -> DataFrame:
        """Apply ``transform`` to each uploaded image. Requests are deduplicated after the transform, not before."""
        requests = self.table("search_requests")
        requests = requests.filter(
            col("image").isNotNull()
            if endpoint is None
            else col("endpoint") == endpoint
        )
        uploads = requests.select(
            "request_id", *passthrough_cols, col("image").alias("content")
        )
        return transform(ensure_parallelism(uploads, "request_id")).dropDuplicates(
            ["request_id"]
        )

    def image_model(
        self, model: ImageModel | None = None, for_search: bool = False
    ) -> ImageModel:
        """Return the given feature extractor, or load the saved one if none is given."""
        model = model or load_image_model(self.table("model_weights"))
        if for_search and model.length != EMBEDDING_LENGTH:
            raise ValueError(
                f"the model gives {model.length} values but the index holds vectors of {EMBEDDING_LENGTH}"
            )
        return model

    @cached_property
    def products(self) -> DataFrame:
        """All cleaned product rows with their root category, including duplicate IDs."""
        return with_root_category(
            self._stored_or(
                "cleaned_products", lambda: clean_products(self.table("products"))
            )
        )

    @cached_property
    def product_roots(self) -> DataFrame:
        """The columns needed for labelling, materialized so long text columns are read and validated only once."""
        return materialize(self.products.select("row_pos", "id", "root_category"))

    @cached_property
    def encoder(self) -> LabelEncoder:
        """The encoder that maps root categories to class labels."""
        return LabelEncoder.fit(self.product_roots, ["row_pos"])

    @cached_property
    def listings(self) -> DataFrame:
        """The latest version of each cleaned product."""
        return get_latest_listings(self.products)

    @cached_property
    def labelled_listings(self) -> DataFrame:
        """The listings with their class label."""
        return self.encoder.encode(self.listings)

    @cached_property
    def listing_labels(self) -> SizedDataFrame:
        """A materialized lookup table of each listing's ``label`` and ``row_pos``."""
        labelled = self.encoder.encode(get_latest_listings(self.product_roots))
        return materialize_with_stats(labelled.select("product_id", "label", "row_pos"))

    @cached_property
    def samples(self) -> DataFrame:
        """The training set: every listing image with its listing's label."""
        return label_images(self.table("product_images"), self.listing_labels)

    @cached_property
    def image_labels(self) -> DataFrame:
        """The ``image_id`` and ``label`` of each sample."""
        return self.samples.select("image_id", "label")

    @cached_property
    def index(self) -> DataFrame:
        """The latest vector of each image, excluding images whose latest vector is invalid."""
        for name in INDEX_TABLES:
            if name in self._stored:
                stored_index = read_output(self.spark, self._stored[name])
                row_pos = (
                    "row_pos"
                    if "row_pos" in stored_index.columns
                    else lit(None).cast("bigint").alias("row_pos")
                )
                return stored_index.select("image_id", row_pos, "embedding")
        return usable(get_latest_vectors(self.table("image_embeddings")))

    @cached_property
    def listing_vectors(self) -> DataFrame:
        """The mean image vector of each listing with at least one indexed image."""
        return self._stored_or(
            "listing_vectors", lambda: listing_vectors(self.samples, self.index)
        )

    @cached_property
    def vector_requests(self) -> DataFrame:
        """Deduplicated vector search requests, with a rejection ``reason`` for invalid vectors."""
        requests = self.table("search_requests").filter(
            col("endpoint") == "vector_search"
        )
        deduplicated = requests.select(
            "request_id", "user_id", "query_text", "query_vector"
        ).dropDuplicates(["request_id"])
        return validate_vectors(deduplicated, "query_vector")

    @cached_property
    def text_requests(self) -> DataFrame:
        """Deduplicated text search requests."""
        return filter_text_requests(self.table("search_requests")).distinct()


def filter_text_requests(requests: DataFrame) -> DataFrame:
    """Filter batch or streaming requests to text searches and drop the columns they do not populate."""
    text_requests = requests.filter(col("endpoint") == "text_search")
    return text_requests.select("request_id", "requested_at", "user_id", "query_text")

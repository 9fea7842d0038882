"""Jobs that ingest source files and merge them into stored tables.

Each job reads the ``data_files`` table, or the files under ``folder`` if one is given.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from stallsight.functions.seeded import DEFAULT_SEED
from stallsight.operators.checks import usable
from stallsight.operators.joins import lookup_join
from stallsight.operators.labels import LabelEncoder
from stallsight.operators.merging import get_effective_changes
from stallsight.operators.products import (
    clean_products,
    get_rejected_products,
    with_root_category,
)
from stallsight.operators.ranking import number_rows
from stallsight.operators.splits import stratified_split
from stallsight.operators.vector_index import get_latest_vectors
from stallsight.plans.datasets import (
    load_training_set,
    write_splits,
    write_training_set,
)
from stallsight.plans.site import Site
from stallsight.sources.csv_exports import (
    ImportResult,
    read_image_exports,
    read_product_exports,
    read_training_exports,
)
from stallsight.sources.embedding_files import (
    read_embedding_entries,
    read_embedding_files,
    write_embedding_file,
)
from stallsight.sources.sinks import KeyedTable, current_version_path, write_table
from stallsight.workspace import materialize, resolve_output_folder

_RECORD_KEY = ("file_path", "record_no")


def _write_import_result(result: ImportResult, out: str, entity: str) -> DataFrame:
    write_table(result.rejected, f"{out}/rejected_{entity}_files")
    return write_table(result.records, f"{out}/{entity}_records")


def products_csv_read(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Read product CSV exports into one table, preserving record order in ``record_no``.

    Writes ``product_records`` and lists malformed files in ``rejected_product_files``.
    """
    result = read_product_exports(
        Site(spark, data_dir).text_files("products_csv", folder)
    )
    return _write_import_result(
        result, resolve_output_folder(spark, out_dir), "product"
    ).drop("modified_at")


def images_csv_read(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Read the CSV exports that map images to products.

    Writes ``image_records`` and lists malformed files in ``rejected_image_files``.
    """
    result = read_image_exports(Site(spark, data_dir).text_files("images_csv", folder))
    return _write_import_result(
        result, resolve_output_folder(spark, out_dir), "image"
    ).drop("modified_at")


def training_csv_read(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    folder: str | None = None,
    by_position: bool = False,
) -> DataFrame:
    """Read training CSV files, rejecting a whole file if any of its labels is invalid.

    Writes ``training_records`` and lists rejected files in ``rejected_training_files``.
    """
    result = read_training_exports(
        Site(spark, data_dir).text_files("training_csv", folder), by_position
    )
    return _write_import_result(
        result, resolve_output_folder(spark, out_dir), "training"
    ).drop("modified_at")


def labels_reencode(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Re-encode the sparse labels in training files as contiguous class indices. Writes ``dense_decoder``."""
    files = Site(spark, data_dir).text_files("training_csv", folder)
    records = materialize(read_training_exports(files).records.drop("modified_at"))
    return _with_dense_labels(
        records, f"{resolve_output_folder(spark, out_dir)}/dense_decoder"
    )


def _with_dense_labels(records: DataFrame, decoder: str) -> DataFrame:
    encoder = LabelEncoder.fit(records, _RECORD_KEY, value="label", code="dense_label")
    encoder.save(decoder)
    return encoder.encode(records).select(*records.columns, "dense_label")


def delivered_training_split(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    folder: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign dense labels and an exact 60/20/20 stratified split to training records. Each record is one sample.

    Writes the outputs of ``training_csv_read``, the ``decoder``, and ``splits_csv``, which can be passed to
    ``train_stratified_run`` as ``splits``.
    """
    out = resolve_output_folder(spark, out_dir)
    records = _with_dense_labels(
        training_csv_read(spark, data_dir, out, folder), f"{out}/decoder"
    )
    splits = stratified_split(
        records.toDF(*_RECORD_KEY, "image_id", "delivered_label", "label"),
        seed,
        _RECORD_KEY,
    )
    write_splits(splits, out)
    return splits.toDF(*records.columns, "split")


def exports_to_training_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    product_files: str | None = None,
    image_files: str | None = None,
) -> DataFrame:
    """Build the labelled training set from the raw CSV exports in ``data_files`` or the given files or folders.

    Writes the outputs of ``products_csv_read``, ``images_csv_read`` and ``training_set_build``, dropped records to
    ``rejected_product_records``, and the ordered records to ``products`` and ``product_images``. Downstream jobs
    can take ``out_dir`` as their ``data_dir`` or ``reuse`` argument.
    """
    site = Site(spark, data_dir)
    out = resolve_output_folder(spark, out_dir)
    products = _write_import_result(
        read_product_exports(site.text_files("products_csv", product_files)),
        out,
        "product",
    )
    images = _write_import_result(
        read_image_exports(site.text_files("images_csv", image_files)), out, "image"
    )
    write_table(get_rejected_products(products), f"{out}/rejected_product_records")
    order_cols = ["modified_at", *_RECORD_KEY]
    for name, records in (
        ("products", products),
        ("product_images", images.withColumnRenamed("image_id", "id")),
    ):
        numbered = number_rows(records, order_cols, "row_pos")
        write_table(
            numbered.select("row_pos", *records.drop(*order_cols).columns),
            f"{out}/{name}",
        )

    table_paths = {
        name: current_version_path(spark, f"{out}/{name}")
        for name in ("products", "product_images")
    }
    imported_site = Site(spark, data_dir, locations=table_paths)
    write_training_set(imported_site, out)
    listings = imported_site.listings.select("product_id", "root_category", "price")
    samples = lookup_join(load_training_set(spark, out), listings, ["product_id"])
    return samples.select(
        "image_id", "product_id", "root_category", "label", "price", "sample_pos"
    )


def labels_assign_exports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    folder: str | None = None,
    decoder: str | None = None,
) -> DataFrame:
    """Label newly exported products using a saved label mapping. Unseen categories remain unlabelled.

    ``decoder`` is the path to the saved mapping. If omitted, one is first fitted on the products table.
    """
    site = Site(spark, data_dir)
    if decoder is None:
        decoder = f"{resolve_output_folder(spark, out_dir)}/decoder"
        site.encoder.save(decoder)
    records = with_root_category(
        clean_products(
            read_product_exports(site.text_files("products_csv", folder)).records
        )
    )
    return (
        LabelEncoder.load(spark, decoder)
        .encode(records)
        .select(*_RECORD_KEY, col("id").alias("product_id"), "root_category", "label")
    )


def embeddings_json_import(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Import image embeddings from JSON files, normalising legacy keys and flagging invalid vectors.

    Writes ``embedding_records`` and lists malformed files in ``rejected_embedding_files``.
    """
    result = read_embedding_files(
        Site(spark, data_dir).text_files("embeddings_json", folder)
    )
    return _write_import_result(
        result, resolve_output_folder(spark, out_dir), "embedding"
    ).drop("modified_at")


def embeddings_file_roundtrip(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    file: str | None = None,
    reuse: str | None = None,
) -> DataFrame:
    """Export the vector index to a single JSON file of any size and read it back, preserving entry order.

    The export is ``embeddings.json`` in the current version of ``embeddings_file``. If an external ``file`` is given,
    it is read instead. Valid vectors are written to ``vector_index``, which search jobs can load via ``reuse``.
    """
    site = Site(spark, data_dir, reuse)
    out = resolve_output_folder(spark, out_dir)
    path = file or write_embedding_file(
        site.index, ["row_pos", "image_id"], f"{out}/embeddings_file"
    )
    entries, rejected = read_embedding_entries(site.text_files("embeddings_json", path))
    if not rejected.isEmpty():
        raise ValueError(f"{path} is not one complete JSON object")
    vectors = entries.select(
        col("key").alias("image_id"), col("entry_no").alias("row_pos"), "embedding"
    )
    vectors = write_table(
        vectors, f"{out}/{'embedding_entries' if file else 'vector_index'}"
    )
    if file:
        latest_vectors = get_latest_vectors(
            vectors.withColumnRenamed("image_id", "image_key")
        )
        write_table(usable(latest_vectors), f"{out}/vector_index")
    return vectors.withColumnRenamed("row_pos", "entry_no")


def vector_index_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Upsert incoming embedding files into ``merged_index``, which is initialised from the flat index.

    The most recently modified file takes precedence, regardless of arrival order. ``action`` records the last
    operation applied to each vector.
    """
    site = Site(spark, data_dir)
    schema = "image_id string, action string, source_file string, modified_at timestamp, embedding array<float>"
    index = KeyedTable(
        spark,
        f"{resolve_output_folder(spark, out_dir)}/merged_index",
        schema,
        ["image_id"],
    )
    version_cols = ["modified_at", "source_file"]
    if not index.exists():
        index.replace(_mark_as_kept(site.index, version_cols))
    incoming = read_embedding_files(
        site.text_files("embeddings_json", folder)
    ).records.filter("usable")
    index.upsert(
        get_effective_changes(
            index.read(),
            incoming.withColumnRenamed("file_path", "source_file"),
            "image_id",
            version_cols,
        )
    )
    return index.read().drop("modified_at")


def catalogue_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Upsert incremental product exports into ``catalogue``, preserving existing class indices.

    New root categories are appended to ``catalogue_decoder``. Rejected input goes to ``rejected_product_files``
    and ``rejected_product_records``. ``action`` records the last operation applied to each listing.
    """
    site = Site(spark, data_dir)
    out = resolve_output_folder(spark, out_dir)
    schema = (
        "product_id string, action string, product_name string, category string, product_description string, "
        "price double, location string, label int, modified_at timestamp, file_path string, record_no bigint"
    )
    catalogue = KeyedTable(spark, f"{out}/catalogue", schema, ["product_id"])
    decoder_path = f"{out}/catalogue_decoder"
    version_cols = ["modified_at", *_RECORD_KEY]
    # Always write the decoder first, so every stored label can still be decoded if the job is interrupted.
    if catalogue.exists():
        encoder = LabelEncoder.load(spark, decoder_path)
    else:
        encoder = site.encoder
        encoder.save(decoder_path)
        catalogue.replace(_mark_as_kept(site.labelled_listings, version_cols))

    records = _write_import_result(
        read_product_exports(site.text_files("products_csv", folder)), out, "product"
    )
    write_table(get_rejected_products(records), f"{out}/rejected_product_records")
    changes = with_root_category(clean_products(records)).withColumnRenamed(
        "id", "product_id"
    )
    encoder = encoder.extend(changes, version_cols)
    encoder.save(decoder_path)
    catalogue.upsert(
        get_effective_changes(
            catalogue.read(), encoder.encode(changes), "product_id", version_cols
        )
    )
    return catalogue.read().drop(*version_cols)


def _mark_as_kept(rows: DataFrame, version_cols: list[str]) -> DataFrame:
    return rows.withColumns(
        {"action": lit("kept"), **{name: lit(None) for name in version_cols}}
    )

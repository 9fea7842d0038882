"""Cleaning, standardising and profiling product rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    avg,
    coalesce,
    col,
    concat,
    count,
    element_at,
    left,
    length,
    lit,
    lower,
    posexplode,
    size,
    split,
    substr,
    transform,
    upper,
    when,
)

from stallsight.functions.text import (
    is_missing,
    parse_price,
    root_category,
    split_and_trim,
)
from stallsight.operators.ranking import keep_latest, number_rows_within_groups

TEXT_COLUMNS = (
    "id",
    "product_name",
    "category",
    "product_description",
    "price",
    "location",
)
# Default names that pandas and Spark assign to an export's unnamed index column.
INDEX_COLUMNS = ("Unnamed: 0", "_c0")


def _text_columns(products: DataFrame) -> dict[str, Column]:
    return {
        name: col(name).cast("string")
        for name in TEXT_COLUMNS
        if name in products.columns
    }


def _missing_value_flags(products: DataFrame) -> dict[str, Column]:
    """Return a missing-value flag for each non-index column, with ``TEXT_COLUMNS`` first."""
    flags = {name: is_missing(text) for name, text in _text_columns(products).items()}
    for name, dtype in products.drop(*INDEX_COLUMNS, *TEXT_COLUMNS).dtypes:
        value = col(f"`{name}`")
        flags[name] = (
            is_missing(value.cast("string"))
            if dtype in ("string", "float", "double")
            else value.isNull()
        )
    return flags


def clean_products(products: DataFrame) -> DataFrame:
    """Drop the index column and rows with a missing value in any other column, and parse ``price`` as a number.

    Rules for absent columns are skipped, so an export without prices can still be cleaned.
    """
    columns = _text_columns(products)
    is_valid = lit(True)
    for missing_flag in _missing_value_flags(products).values():
        is_valid &= ~missing_flag
    if "price" in columns:
        columns["price"] = parse_price(columns["price"])
        is_valid &= columns["price"].isNotNull()
    return products.drop(*INDEX_COLUMNS).where(is_valid).withColumns(columns)


def get_rejected_products(products: DataFrame) -> DataFrame:
    """Return exactly the rows that ``clean_products`` drops, with their ``reason`` and ``missing_columns``."""
    columns = _text_columns(products)
    missing = array_compact(
        array(
            *(when(flag, name) for name, flag in _missing_value_flags(products).items())
        )
    )
    reason = when(size("missing_columns") > 0, "missing_value")
    if "price" in columns:
        reason = reason.when(parse_price(columns["price"]).isNull(), "bad_price")
    return (
        products.withColumn("missing_columns", missing)
        .withColumn("reason", reason)
        .dropna(subset="reason")
    )


def with_root_category(products: DataFrame) -> DataFrame:
    """Add the ``root_category`` column used to derive class labels."""
    return products.withColumn("root_category", root_category(col("category")))


def get_latest_listings(products: DataFrame) -> DataFrame:
    """Return the latest version of each cleaned product, with ``id`` renamed to ``product_id``."""
    return keep_latest(
        products.withColumnRenamed("id", "product_id"), ["product_id"], ["row_pos"]
    )


def _capitalize(word: Column) -> Column:
    """Uppercase the first character and lowercase the rest, even if it expands, as ``ß`` does to ``SS``."""
    upper_first = concat(upper(left(word, lit(1))), substr(word, lit(2)))
    first_char = left(upper_first, lit(1))
    return concat(first_char, substr(lower(upper_first), length(lower(first_char)) + 1))


def standardize_listings(listings: DataFrame) -> DataFrame:
    """Standardise category paths, locations and prices. Negative and infinite prices become null."""
    location_parts = split_and_trim(col("location"), ",")
    capitalized = transform(
        location_parts,
        lambda part: array_join(transform(split(part, " "), _capitalize), " "),
    )
    price = col("price")
    return listings.withColumn("places", capitalized).select(
        "product_id",
        split_and_trim(col("category"), "/").alias("category_path"),
        when(size("places") > 0, array_join("places", ", ")).alias("location"),
        when(size("places") > 1, element_at("places", -1)).alias("region"),
        when((price >= 0) & (price < float("inf")), price).alias("price"),
    )


def summarize_category_tree(standardized: DataFrame, samples: DataFrame) -> DataFrame:
    """Roll up listing counts, training image counts and price statistics for each node of the category tree.

    The median is exact. It is selected by position from a distributed sort, because Spark's built-in
    ``median`` would collect all prices of the largest category in one task.
    """
    image_counts = samples.groupBy("product_id").agg(count("*").alias("images"))
    paths = transform(
        "category_path",
        lambda _, index: array_join(F.slice("category_path", 1, index + 1), " / "),
    )
    node_listings = standardized.join(image_counts, "product_id", "left").select(
        "product_id",
        "price",
        "images",
        col("price").isNotNull().alias("priced"),
        posexplode(paths).alias("level", "path"),
    )
    ranked = number_rows_within_groups(
        node_listings, ["path", "priced"], ["price", "product_id"], "place", "peers"
    )
    is_median_row = F.abs(2 * col("place") + 1 - col("peers")) <= 1
    return ranked.groupBy("path", (col("level") + 1).alias("depth")).agg(
        count("*").alias("listings"),
        coalesce(F.sum("images"), lit(0)).alias("images"),
        F.min("price").alias("min_price"),
        avg(when(is_median_row, col("price"))).alias("median_price"),
        F.max("price").alias("max_price"),
    )

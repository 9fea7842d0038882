"""DuckDB reference queries for the catalogue jobs."""

from stallsight.plans.pictures_sql import FOLDER_LISTING_SQL
from stallsight.plans.site_sql import (
    CLEANED_PRODUCTS_SQL,
    LABELLED_LISTINGS_SQL,
    LABELLED_PRODUCTS_SQL,
    NULL_MARKERS_SQL,
    TRAINING_SET_SQL,
    VECTOR_INDEX_SQL,
    WHITESPACE_PATTERN,
)

REJECTED_PRODUCTS_SQL = f"""
SELECT row_pos, id, raw_price, CASE WHEN len(missing_columns) > 0 THEN 'missing_value' ELSE 'bad_price' END AS reason,
       missing_columns
FROM (
    SELECT row_pos, id, price AS raw_price,
           list_where(
               ['id', 'product_name', 'category', 'product_description', 'price', 'location'],
               list_transform(
                   [id, product_name, category, product_description, price, location],
                   lambda text: coalesce(text, '') IN {NULL_MARKERS_SQL}
               )
           ) AS missing_columns
    FROM products
    WHERE row_pos NOT IN (SELECT row_pos FROM ({CLEANED_PRODUCTS_SQL}))
)
"""

_PRODUCT_IMAGE_JOIN_BASE_SQL = f"""
SELECT product.row_pos AS product_row_pos, image.row_pos AS image_row_pos, product.id AS product_id,
       product.product_name, product.label, image.id AS image_id
FROM ({LABELLED_PRODUCTS_SQL}) product LEFT JOIN product_images image
"""

PRODUCTS_WITH_IMAGES_SQL = (
    f"{_PRODUCT_IMAGE_JOIN_BASE_SQL} ON image.product_id = product.id"
)

LEGACY_PRODUCTS_WITH_IMAGES_SQL = (
    f"{_PRODUCT_IMAGE_JOIN_BASE_SQL} ON image.id = product.id"
)


def _split_and_trim_sql(column: str, separator: str) -> str:
    trim_expr = f"trim(regexp_replace(piece, '{WHITESPACE_PATTERN}+', ' ', 'g'), ' ')"
    parts_expr = f"list_transform(string_split({column}, '{separator}'), lambda piece: {trim_expr})"
    return f"list_filter({parts_expr}, lambda piece: piece <> '')"


STANDARDIZED_LISTINGS_SQL = f"""
SELECT product_id, category_path,
       CASE WHEN len(places) > 0 THEN array_to_string(places, ', ') END AS location,
       CASE WHEN len(places) > 1 THEN places[-1] END AS region,
       CASE WHEN price >= 0 AND isfinite(price) THEN price END AS price
FROM (
    SELECT product_id, price, {_split_and_trim_sql("category", "/")} AS category_path,
           list_transform(
               {_split_and_trim_sql("location", ",")},
               lambda place: list_aggregate(
                   list_transform(string_split(place, ' '), lambda word: upper(word[1]) || lower(word[2:])),
                   'string_agg', ' '
               )
           ) AS places
    FROM ({LABELLED_LISTINGS_SQL})
)
"""

CATEGORY_TREE_SQL = f"""
SELECT array_to_string(category_path[:depth], ' / ') AS path, depth::INTEGER AS depth, count(*) AS listings,
       coalesce(sum(images), 0)::BIGINT AS images, min(price) AS min_price, median(price) AS median_price,
       max(price) AS max_price
FROM (SELECT *, unnest(range(1, len(category_path) + 1)) AS depth FROM ({STANDARDIZED_LISTINGS_SQL}))
LEFT JOIN (SELECT product_id, count(*) AS images FROM ({TRAINING_SET_SQL}) GROUP BY product_id) USING (product_id)
GROUP BY 1, 2
"""

IMAGE_COVERAGE_SQL = f"""
WITH with_row AS (SELECT id FROM product_images WHERE id IS NOT NULL),
     with_listing AS (SELECT image_id AS id FROM ({TRAINING_SET_SQL})),
     with_file AS (SELECT stem AS id FROM ({FOLDER_LISTING_SQL}) WHERE cleanable),
     with_vector AS (SELECT image_id AS id FROM ({VECTOR_INDEX_SQL}))
SELECT has_row, has_listing, has_file, has_vector, count(*) AS images, min(id) AS example_id
FROM (
    SELECT id, id IN (FROM with_row) AS has_row, id IN (FROM with_listing) AS has_listing,
           id IN (FROM with_file) AS has_file, id IN (FROM with_vector) AS has_vector
    FROM (FROM with_row UNION FROM with_file UNION FROM with_vector)
)
GROUP BY ALL
"""

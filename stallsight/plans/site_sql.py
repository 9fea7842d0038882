"""DuckDB reference queries for the derived tables shared across jobs."""

NULL_MARKERS_SQL = """(
    '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
    '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
)"""

WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"


def tokens_sql(text: str) -> str:
    """Return a SQL expression that splits ``text`` into lowercase tokens."""
    return rf"list_transform(regexp_extract_all(coalesce({text}, ''), '[\p{{L}}\p{{N}}]+'), lambda word: lower(word))"


def squared_distance_sql(left: str, right: str) -> str:
    """Return a SQL expression for the squared Euclidean distance between two vectors."""
    return f"list_sum(list_transform(list_zip({left}, {right}), lambda pair: (pair[1]::DOUBLE - pair[2]::DOUBLE) ** 2))"


def all_finite_sql(vector: str) -> str:
    """Return a SQL predicate that checks whether every element of ``vector`` is finite."""
    return f"len(list_filter({vector}, lambda value: isfinite(value))) = len({vector})"


CLEANED_PRODUCTS_SQL = rf"""
SELECT row_pos, id, product_name, category, product_description, TRY_CAST(bare AS DOUBLE) AS price, location
FROM (
    SELECT *, regexp_replace(regexp_replace(price, '[£,]', '', 'g'), '^[\t-\r ]+|[\t-\r ]+$', '', 'g') AS bare
    FROM products
    WHERE id NOT IN {NULL_MARKERS_SQL} AND product_name NOT IN {NULL_MARKERS_SQL} AND category NOT IN {NULL_MARKERS_SQL}
      AND product_description NOT IN {NULL_MARKERS_SQL} AND price NOT IN {NULL_MARKERS_SQL}
      AND location NOT IN {NULL_MARKERS_SQL}
)
WHERE regexp_full_match(bare, '(?i)[+-]?inf(inity)?')
   OR (regexp_full_match(bare, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
       AND isfinite(TRY_CAST(bare AS DOUBLE)))
"""

PRODUCTS_WITH_ROOT_CATEGORY_SQL = f"""
SELECT *,
       regexp_replace(split_part(category, '/', 1), '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')
           AS root_category
FROM ({CLEANED_PRODUCTS_SQL})
"""

CATEGORY_LABELS_SQL = f"""
SELECT root_category, (row_number() OVER (ORDER BY min(row_pos)) - 1)::INTEGER AS label,
       min(row_pos) AS first_row_pos, count(*) AS product_rows
FROM ({PRODUCTS_WITH_ROOT_CATEGORY_SQL})
GROUP BY root_category
"""

LABELLED_PRODUCTS_SQL = f"""
SELECT rooted.*, classes.label FROM ({PRODUCTS_WITH_ROOT_CATEGORY_SQL}) rooted
JOIN ({CATEGORY_LABELS_SQL}) classes USING (root_category)
"""

LABELLED_LISTINGS_SQL = f"""
SELECT id AS product_id, row_pos, product_name, category, product_description, price, location, root_category, label
FROM ({LABELLED_PRODUCTS_SQL})
QUALIFY row_pos = max(row_pos) OVER (PARTITION BY id)
"""

TRAINING_SET_SQL = f"""
SELECT image.id AS image_id, listing.product_id, listing.label,
       row_number() OVER (ORDER BY listing.row_pos, image.row_pos) - 1 AS sample_pos
FROM (SELECT * FROM product_images WHERE id IS NOT NULL QUALIFY row_pos = max(row_pos) OVER (PARTITION BY id)) image
JOIN ({LABELLED_LISTINGS_SQL}) listing USING (product_id)
"""

LATEST_VECTORS_SQL = r"""
SELECT * FROM (
    SELECT regexp_replace(image_key, '(?s)^\(''(.*)'',\)$', '\1') AS image_id, row_pos, embedding FROM image_embeddings
)
QUALIFY row_pos = max(row_pos) OVER (PARTITION BY image_id)
"""

VECTOR_INDEX_SQL = f"""
SELECT *, list_sum(list_transform(embedding, lambda value: value::DOUBLE ** 2)) AS squared_norm
FROM ({LATEST_VECTORS_SQL})
WHERE len(embedding) = 1000 AND {all_finite_sql("embedding")}
"""

LISTING_VECTORS_SQL = f"""
SELECT product_id, label, images, list(mean ORDER BY place) AS embedding
FROM (
    SELECT product_id, label, place, count(*) AS images, sum(value::DOUBLE) / count(*) AS mean
    FROM (
        SELECT product_id, label, unnest(embedding) AS value, unnest(range(1000)) AS place
        FROM ({TRAINING_SET_SQL}) JOIN ({VECTOR_INDEX_SQL}) USING (image_id)
    )
    GROUP BY product_id, label, place
)
GROUP BY product_id, label, images
"""

VECTOR_QUERIES_SQL = f"""
SELECT DISTINCT request_id, user_id, query_text, query_vector
FROM search_requests
WHERE endpoint = 'vector_search' AND len(query_vector) = 1000 AND {all_finite_sql("query_vector")}
"""

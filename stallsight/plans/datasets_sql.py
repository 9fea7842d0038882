"""DuckDB reference queries for the training-set jobs."""

from stallsight.plans.site_sql import (
    CATEGORY_LABELS_SQL,
    LABELLED_LISTINGS_SQL,
    LABELLED_PRODUCTS_SQL,
    TRAINING_SET_SQL,
    VECTOR_INDEX_SQL,
    tokens_sql,
)

POSITIONAL_TRAINING_SET_SQL = f"""
SELECT sample_pos, image_id, label, product_id, matched_row_pos
FROM (
    SELECT row_number() OVER (ORDER BY product.row_pos, image.row_pos) - 1 AS sample_pos,
           product.label, product.id AS product_id, image.row_pos AS matched_row_pos
    FROM ({LABELLED_PRODUCTS_SQL}) product
    LEFT JOIN product_images image ON image.id = product.id
)
LEFT JOIN (
    SELECT row_number() OVER (ORDER BY row_pos) - 1 AS sample_pos, id AS image_id FROM product_images
) USING (sample_pos)
"""

POSITIONAL_LABEL_AUDIT_SQL = f"""
SELECT legacy.label, classes.root_category, count(*) AS samples,
       count(*) FILTER (truth.label = legacy.label) AS right_label,
       count(*) FILTER (truth.label <> legacy.label) AS wrong_label,
       count(*) FILTER (truth.label IS NULL) AS unknown_image
FROM ({POSITIONAL_TRAINING_SET_SQL}) legacy
JOIN ({CATEGORY_LABELS_SQL}) classes ON classes.label = legacy.label
LEFT JOIN ({TRAINING_SET_SQL}) truth ON truth.image_id = legacy.image_id
GROUP BY 1, 2
"""

TRAINING_SET_SUMMARY_SQL = f"""
SELECT count(*) AS samples, (SELECT count(*) FROM ({CATEGORY_LABELS_SQL})) AS classes,
       count(DISTINCT label) AS classes_with_samples,
       coalesce(list(image_id ORDER BY sample_pos) FILTER (sample_pos < 5), []) AS first_images,
       any_value(image_id) FILTER (sample_pos = 111) AS image_111,
       any_value(label) FILTER (sample_pos = 111) AS label_111,
       arg_min(image_id, md5('42:preview:' || image_id)) AS preview_image,
       arg_min(label, md5('42:preview:' || image_id)) AS preview_label
FROM ({TRAINING_SET_SQL})
"""


def _split_quotas_sql(label_counts_sql: str, numerator: int, denominator: int) -> str:
    return f"""
    SELECT label, size,
           whole + (row_number() OVER (ORDER BY remainder DESC, label) <= wanted - sum(whole) OVER ())::INTEGER
               AS places
    FROM (
        SELECT *, wanted * size // total AS whole, wanted * size % total AS remainder
        FROM (
            SELECT *, sum(size) OVER () AS total, {numerator} * sum(size) OVER () // {denominator} AS wanted
            FROM ({label_counts_sql})
        )
    )
    """


STRATIFIED_SPLIT_SQL = f"""
WITH to_split AS ({TRAINING_SET_SQL}),
     train AS ({_split_quotas_sql("SELECT label, count(*) AS size FROM to_split GROUP BY label", 3, 5)}),
     val AS ({_split_quotas_sql("SELECT label, size - places AS size FROM train", 1, 2)})
SELECT image_id, label,
       CASE WHEN place <= train.places THEN 'train' WHEN place <= train.places + val.places THEN 'val'
           ELSE 'test' END AS split
FROM (SELECT *, row_number() OVER (PARTITION BY label ORDER BY md5('42:' || image_id), image_id) AS place FROM to_split)
JOIN train USING (label)
JOIN val USING (label)
"""

UNIFORM_SPLIT_SQL = f"""
SELECT image_id, label,
       CASE WHEN place <= floor(0.7e0 * total) THEN 'train'
            WHEN place <= floor(0.7e0 * total) + floor(0.15e0 * total) THEN 'val' ELSE 'test' END AS split
FROM (
    SELECT *, row_number() OVER (ORDER BY md5('42:' || image_id), image_id) AS place,
           (count(*) OVER ())::DOUBLE AS total
    FROM ({TRAINING_SET_SQL})
)
"""

SPLIT_PROFILE_SQL = f"""
SELECT policy, split, label, root_category, count(*) AS samples,
       count(*) / sum(count(*)) OVER (PARTITION BY policy, label) AS share_of_label,
       count(*) / sum(count(*)) OVER (PARTITION BY policy, split) AS share_of_split
FROM (
    SELECT 'stratified' AS policy, * FROM ({STRATIFIED_SPLIT_SQL})
    UNION ALL SELECT 'uniform', * FROM ({UNIFORM_SPLIT_SQL})
)
JOIN ({CATEGORY_LABELS_SQL}) USING (label)
GROUP BY policy, split, label, root_category
"""

MINIBATCH_ASSIGNMENTS_SQL = f"""
SELECT epoch, image_id, split, place // 32 AS batch_no, (place % 32)::INTEGER AS slot,
       (count(*) OVER (PARTITION BY epoch, split, place // 32))::INTEGER AS batch_size
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY epoch, split
        ORDER BY CASE WHEN split = 'train' THEN md5('42:' || epoch || ':' || image_id) END,
                 CASE WHEN split = 'train' THEN image_id END, sample_pos
    ) - 1 AS place
    FROM (
        SELECT image_id, split, sample_pos, unnest([1, 2]) AS epoch FROM ({STRATIFIED_SPLIT_SQL})
        JOIN ({TRAINING_SET_SQL}) USING (image_id)
    )
)
"""

MULTIMODAL_DATASET_SQL = f"""
SELECT image_id, product_id, listing.label, split, product_name, price, {tokens_sql("product_description")} AS tokens,
       embedding
FROM ({TRAINING_SET_SQL})
JOIN ({STRATIFIED_SPLIT_SQL}) USING (image_id)
JOIN ({LABELLED_LISTINGS_SQL}) listing USING (product_id)
LEFT JOIN ({VECTOR_INDEX_SQL}) USING (image_id)
"""

"""DuckDB SQL reference query for the image folder listing."""

FOLDER_LISTING_SQL = r"""
SELECT *, coalesce(file_name = min(file_name) FILTER (inspectable) OVER (), false) AS is_first
FROM (
    SELECT *,
           coalesce(NOT starts_with(file_name, '.') AND extension IN ('png', 'jpg', 'jpeg', 'bmp', 'gif'), false)
               AS cleanable,
           coalesce(extension IN ('png', 'jpg', 'jpeg', 'bmp', 'tiff'), false) AS inspectable
    FROM (
        SELECT file_name,
               CASE WHEN contains(file_name, '.') THEN regexp_extract(file_name, '(?s)^(.*)\.', 1)
                   ELSE file_name END AS stem,
               CASE WHEN contains(file_name, '.') THEN lower(string_split(file_name, '.')[-1]) END AS extension,
               octet_length(content) AS size_bytes
        FROM image_files
    )
)
"""

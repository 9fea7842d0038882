"""DuckDB reference queries for the TF-IDF text jobs."""

from stallsight.plans.site_sql import (
    LABELLED_LISTINGS_SQL,
    LISTING_VECTORS_SQL,
    VECTOR_QUERIES_SQL,
    tokens_sql,
)


def _tf_idf_sql(text_expr: str) -> str:
    return f"""
    SELECT product_id, token, count(*) AS term_count, count(*) OVER (PARTITION BY token) AS doc_count,
           term_count * ln((documents + 1) / (doc_count + 1)) AS tf_idf
    FROM (
        SELECT product_id, documents, unnest({tokens_sql(text_expr)}) AS token
        FROM (SELECT *, count(*) OVER () AS documents FROM ({LABELLED_LISTINGS_SQL}))
    )
    GROUP BY product_id, token, documents
    """


def _keyword_scores_sql(requests_sql: str) -> str:
    return f"""
    WITH listed AS (
             SELECT *, sqrt(sum(tf_idf ** 2) OVER (PARTITION BY product_id)) AS length
             FROM ({_tf_idf_sql("product_name || ' ' || product_description")})
         ),
         typed AS (
             SELECT request_id, token, sum(idf) AS weight,
                    sqrt(sum(sum(idf) ** 2) OVER (PARTITION BY request_id)) AS length
             FROM (SELECT request_id, unnest({tokens_sql("query_text")}) AS token FROM ({requests_sql}))
             JOIN (SELECT token, min(tf_idf / term_count) AS idf FROM listed GROUP BY token) USING (token)
             GROUP BY request_id, token
         )
    SELECT request_id, product_id, sum(weight * tf_idf / (typed.length * listed.length)) AS score
    FROM typed JOIN listed USING (token)
    WHERE weight > 0
    GROUP BY request_id, product_id
    """


DESCRIPTION_TF_IDF_SQL = _tf_idf_sql("product_description")

KEYWORD_SEARCH_SQL = f"""
SELECT request_id,
       (row_number() OVER (PARTITION BY request_id ORDER BY round(score, 9) DESC, product_id))::INTEGER AS rank,
       product_id, score
FROM ({_keyword_scores_sql("SELECT DISTINCT request_id, query_text FROM search_requests WHERE endpoint = 'text_search'")})
QUALIFY rank <= 5
"""

MULTIMODAL_SEARCH_SQL = f"""
SELECT request_id,
       (row_number() OVER (PARTITION BY request_id ORDER BY round(score, 9) DESC, product_id))::INTEGER AS rank,
       product_id, image_score, text_score, score
FROM (
    SELECT request_id, product_id, image_score, coalesce(words.score, 0) AS text_score,
           (image_score + text_score) / 2 AS score
    FROM (
        SELECT request_id, product_id,
               sqrt(list_dot_product(asked, asked) * list_dot_product(embedding, embedding)) AS lengths,
               coalesce(list_dot_product(asked, embedding) / nullif(lengths, 0), 0) AS image_score
        FROM (SELECT request_id, query_vector::DOUBLE[] AS asked FROM ({VECTOR_QUERIES_SQL})), ({LISTING_VECTORS_SQL})
    )
    LEFT JOIN ({_keyword_scores_sql(VECTOR_QUERIES_SQL)}) words USING (request_id, product_id)
)
QUALIFY rank <= 5
"""

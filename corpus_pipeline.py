"""Pipeline that turns raw documents into packed training sequences.

Each stage reads the full output of the previous stage. All stages except the last preserve the document
schema, and every result is written to Parquet, so losing an executor recomputes at most part of one stage.
Every stage returns an empty table for empty input, and extra input columns never collide with its own.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, struct, when

from stallsight.llm import corpus
from stallsight.llm.decontamination import drop_contaminated
from stallsight.llm.near_dedup import SimilarityConfig, drop_near_duplicates
from stallsight.llm.packing import pack_pieces
from stallsight.llm.quality import fit_quality_model, score_quality
from stallsight.llm.queries import EOS_TOKEN_ID, GOOD_FROM, SEQUENCE_LENGTH
from stallsight.llm.substring_dedup import remove_repeated_passages
from stallsight.llm.tokenization import tokenize_into_pieces
from stallsight.sources.sinks import read_output, write_table
from stallsight.sources.stages import StageCache
from stallsight.sources.tables import table_path
from stallsight.workspace import resolve_output_folder, session_settings


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a compression classifier trained on the ``labels`` table.

    Rows are scored on text only, so duplicate and null ids are kept. Null and empty texts carry no quality signal
    and are dropped. If there are no usable labels, all rows are kept.
    """
    docs = corpus.prepare_documents(docs)
    model = fit_quality_model(docs, corpus.read(spark, sf_dir, "labels"))
    return (
        score_quality(_nest_row(docs), model)
        .filter(col("score") >= GOOD_FROM)
        .select("row.*")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates (80% similarity on 5-word shingles), keeping the smallest id in each group.

    From this stage on, ``doc_id`` is unique and non-null; for duplicate ids, the row with the maximum text is kept.
    Texts with no words are never treated as near-duplicates.
    """
    return drop_near_duplicates(
        corpus.prepare_documents(docs), SimilarityConfig(shingle_words=5, threshold=0.8)
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-word passages that occur in an earlier document, and drop documents that lose all their words.

    ``n_chars`` is recomputed for edited text. Documents with nothing removed, including null and empty ones, are
    unchanged.
    """
    deduped = remove_repeated_passages(
        _nest_row(corpus.prepare_documents(docs)), window=50
    )
    is_unchanged = col("n_removed") == 0
    updated_row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    remaining = deduped.filter(is_unchanged | (col("n_removed") < col("n_words")))
    return remaining.select(
        when(is_unchanged, col("row")).otherwise(updated_row).alias("row")
    ).select("row.*")


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Null and empty texts are kept."""
    return drop_contaminated(
        corpus.prepare_documents(docs), corpus.read(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and its position in a packed sequence.

    A null or empty text becomes a single EOS token.
    """
    pieces = tokenize_into_pieces(
        corpus.prepare_documents(docs), SEQUENCE_LENGTH, EOS_TOKEN_ID
    )
    return pack_pieces(pieces, SEQUENCE_LENGTH).withColumn(
        "ids_crc32", crc32("token_ids")
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", keep_uncontaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each result under its stage name in ``out_dir``.

    A rerun with the same ``out_dir`` and input files skips completed stages.
    """
    out_path = resolve_output_folder(spark, out_dir)
    cache = StageCache(
        spark,
        out_path,
        [table_path(sf_dir, name) for name in ("documents", "labels", "benchmark")],
    )
    docs = corpus.read(spark, sf_dir, "documents")
    with session_settings(spark, corpus.SESSION_SETTINGS):
        for name, stage in STAGES:
            cache.run(
                name,
                lambda: write_table(stage(spark, docs, sf_dir), f"{out_path}/{name}"),
            )
            docs = read_output(spark, f"{out_path}/{name}")
    return docs


def _nest_row(docs: DataFrame) -> DataFrame:
    """Select id and text, nesting all columns in a ``row`` struct to avoid collisions with operator output columns."""
    return docs.select("doc_id", "text", struct("*").alias("row"))

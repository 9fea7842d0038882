"""Queries that run each corpus operator with production settings on its full input table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_size,
    array_union,
    coalesce,
    col,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    regexp_replace,
    sha2,
    sort_array,
    trim,
)

from stallsight.llm import corpus
from stallsight.llm.decontamination import flag_contaminated
from stallsight.llm.filter_audit import audit_standard_filters
from stallsight.llm.hard_negatives import mine_hard_negatives
from stallsight.llm.host_rules import evaluate_documents
from stallsight.llm.language_model import fit_masked_model, score_pseudo_likelihood
from stallsight.llm.license_rules import BASE_RULES, RULES
from stallsight.llm.licenses import scan_licenses
from stallsight.llm.near_dedup import SimilarityConfig, find_near_duplicate_groups
from stallsight.llm.packing import pack_pieces
from stallsight.llm.quality import fit_quality_model, score_quality
from stallsight.llm.sharding import assign_shards
from stallsight.llm.simhash_dedup import find_simhash_groups
from stallsight.llm.substring_dedup import remove_repeated_passages
from stallsight.llm.tokenization import tokenize_into_pieces
from stallsight.llm.toxicity import fit_toxicity, score_toxicity

NUM_SHARDS = 16
SEQUENCE_LENGTH = 1024
EOS_TOKEN_ID = 2
GOOD_FROM, TOXIC_FROM = 0.5, 0.3


@corpus.with_session_settings
def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents and return word counts and a hash of the remaining text."""
    deduplicated = remove_repeated_passages(_read_documents(spark, data_dir), window=50)
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), corpus.WHITESPACE_PATTERN, " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


@corpus.with_session_settings
def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic passages. A quarter of the labels is held out for evaluation."""
    documents = _read_documents(spark, data_dir)
    is_held_out = _id_hash_bucket(4) == 2
    model = fit_toxicity(
        documents, corpus.read(spark, data_dir, "labels").filter(~is_held_out)
    )
    return score_toxicity(documents, model).select(
        *_prediction_columns(is_held_out, TOXIC_FROM), "passages"
    )


def sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, checksum and position in 16 shards with equal row counts, stratified by source."""
    text_bytes = col("text").cast("binary")
    size = (coalesce(octet_length(text_bytes), lit(0)).cast("bigint") + 1).alias("size")
    checksum = coalesce(crc32(text_bytes), lit(0)).alias("text_crc32")
    documents = corpus.read(spark, data_dir, "documents")
    sharded = assign_shards(
        documents.select("doc_id", "source", size, checksum), NUM_SHARDS
    )
    balance_strategy = lit("rows").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        balance_strategy,
        "shard",
        "slot",
        grown_shard,
        "source",
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all licences detected in each document and where it mentions the four most common licence families."""
    base_detections = F.filter(
        "detections",
        lambda detection: detection["priority"] >= len(RULES) - len(BASE_RULES),
    )
    return scan_licenses(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        array_size(base_detections).cast("bigint").alias("n_base"),
        array_min(base_detections["start"]).cast("bigint").alias("first_word"),
        array_max(base_detections["start"]).cast("bigint").alias("last_word"),
        array_join(sort_array(array_distinct(base_detections["label"])), ",").alias(
            "base_labels"
        ),
        array_join(
            sort_array(array_union(base_detections["label"], "licenses")), ","
        ).alias("labels"),
        col("confidence").alias("score"),
    )


@corpus.with_session_settings
def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each document is good. A third of the labels is held out for evaluation."""
    documents = _read_documents(spark, data_dir)
    is_held_out = _id_hash_bucket(3) == 1
    model = fit_quality_model(
        documents, corpus.read(spark, data_dir, "labels").filter(~is_held_out)
    )
    return score_quality(documents, model).select(
        *_prediction_columns(is_held_out, GOOD_FROM), "size_difference"
    )


@corpus.with_session_settings
def lm_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudo-likelihood under a masked language model trained on the full corpus."""
    documents = _read_documents(spark, data_dir).select("doc_id", "text")
    return score_pseudo_likelihood(
        documents, fit_masked_model(documents), drop=["text"]
    )


@corpus.with_session_settings
def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into sequences of at most 1024 tokens and return their positions and token id checksums."""
    pieces = tokenize_into_pieces(
        _read_documents(spark, data_dir), SEQUENCE_LENGTH, EOS_TOKEN_ID
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids"),
        SEQUENCE_LENGTH,
    )


@corpus.with_session_settings
def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group (85% similarity on 3-word shingles) and whether it is kept."""
    return find_near_duplicate_groups(
        _read_documents(spark, data_dir),
        SimilarityConfig(shingle_words=3, threshold=0.85),
    )


@corpus.with_session_settings
def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether the document and its source pass the quality rules."""
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    evaluated = evaluate_documents(_read_documents(spark, data_dir), host="source")
    return evaluated.select(
        "doc_id", *metric_cols, "base_failed", "kept", "host", "host_failure_rate"
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items and return the matched items and their similarity."""
    flagged = flag_contaminated(
        _read_documents(spark, data_dir), corpus.read(spark, data_dir, "benchmark")
    )
    return flagged.select("doc_id", "contaminated", "similarity", "leaked_items")


def hard_negatives(
    spark: SparkSession, data_dir: str, anchor_every: int = 100
) -> DataFrame:
    """For each anchor in ``embeddings`` and each of its 5 positives, return the 5 negatives that score just below it."""
    return mine_hard_negatives(
        corpus.read(spark, data_dir, "embeddings"), col("vec_id") % anchor_every == 0
    )


@corpus.with_session_settings
def filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count kept, removed, redundantly removed and lost documents by source, ordering of five common filters and step."""
    return audit_standard_filters(
        _read_documents(spark, data_dir), corpus.read(spark, data_dir, "labels")
    )


@corpus.with_session_settings
def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash of 3-word shingles and its duplicate group at Hamming radius 2."""
    groups = find_simhash_groups(
        _read_documents(spark, data_dir), radius=2, shingle_words=3
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.repartition_if_small(corpus.read(spark, data_dir, "documents"))


def _id_hash_bucket(num_buckets: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_buckets


def _prediction_columns(is_held_out: Column, threshold: float) -> list[Column | str]:
    return [
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= threshold).cast("int").alias("predicted"),
    ]

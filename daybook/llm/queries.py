"""Predefined jobs over a directory containing ``documents.parquet`` and ``labels.parquet``."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm import (
    exact_dedup,
    line_dedup,
    mixing,
    near_dedup,
    quality_model,
    quality_rules,
    sentence_pieces,
    sharding,
)
from daybook.llm.columns import text_or_empty
from daybook.llm.corpus import LANGUAGE_MIX, Corpus, held_out

# DuckDB equivalent of ``exact_copies``.
EXACT_COPIES_SQL = r"""
WITH hashed AS (
    SELECT
        doc_id,
        sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents
)
SELECT
    doc_id,
    min(doc_id) OVER copies AS keep_id,
    count(*) OVER copies AS group_size,
    row_number() OVER (PARTITION BY text_sha256 ORDER BY doc_id) = 1 AS kept,
    text_sha256
FROM hashed
WINDOW copies AS (PARTITION BY text_sha256)
"""


def document_shards(
    spark: SparkSession, data_dir: str, num_shards: int = 16
) -> DataFrame:
    """Return each document's shard and slot, plus its shard after scaling out by one shard."""
    layout = sharding.build_uniform_layout(num_shards)
    docs = Corpus(spark, data_dir).documents.select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("bigint") + 1).alias("size"),
        F.crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    scaled_out_shard = sharding.shard_for_key(
        F.col("doc_id"), sharding.add_shard(layout)
    )
    assigned = sharding.assign_shards(docs, layout, order_by=["text_crc32", "size"])
    return assigned.withColumn("grown_shard", scaled_out_shard)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and whether deduplication keeps it."""
    return exact_dedup.mark_exact_duplicates(Corpus(spark, data_dir).documents)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, linking texts at least 85% similar."""
    return near_dedup.mark_near_duplicates(Corpus(spark, data_dir).documents)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with exact and near duplicates of earlier lines removed."""
    return line_dedup.dedup_lines(Corpus(spark, data_dir).texts)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score from a model trained without the held-out labels."""
    corpus = Corpus(spark, data_dir)
    model = quality_model.fit_quality_model(corpus.texts, corpus.quality_labels)
    scored = quality_model.score_quality(corpus.texts, model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality rules."""
    corpus = Corpus(spark, data_dir)
    crf = quality_rules.fit_line_crf(corpus.texts, corpus.quality_labels)
    return quality_rules.apply_quality_rules(corpus.texts, crf).drop("text")


def domain_mix(
    spark: SparkSession, data_dir: str, targets: Mapping[str, float] = LANGUAGE_MIX
) -> DataFrame:
    """Return each document's sampling rate and copy count for a same-size target language mix."""
    corpus = Corpus(spark, data_dir)
    model = mixing.fit_domain_model(corpus.texts, corpus.language_labels, list(targets))
    mixed = mixing.mix_domains(
        corpus.documents.select("doc_id", "source", "text"), model, targets
    )
    posteriors = {f"p_{domain}": F.col("posteriors")[domain] for domain in targets}
    return mixed.withColumns(posteriors).drop("text", "posteriors")


def piece_tokens(
    spark: SparkSession, data_dir: str, model_file: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they round-trip to its text."""
    vocabulary = sentence_pieces.load_vocabulary(model_file)
    return sentence_pieces.encode_and_verify(
        Corpus(spark, data_dir).texts, vocabulary
    ).select(
        "doc_id",
        "token_ids",
        F.array_size("token_ids").cast("bigint").alias("n_tokens"),
        "round_trip",
    )

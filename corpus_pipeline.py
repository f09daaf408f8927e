"""Pipeline that turns raw documents into the token ids of a training mix.

Each stage takes a Spark session, the previous stage's output, and the corpus directory, whose
labelled documents are used to train the models. Every stage except the last returns documents.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.corpus import LANGUAGE_MIX, Corpus
from daybook.llm.line_dedup import dedup_lines
from daybook.llm.minhash import TextSimilarity
from daybook.llm.mixing import fit_domain_model, mix_domains, explode_copies
from daybook.llm.near_dedup import drop_near_duplicates
from daybook.llm.quality_model import fit_quality_model, score_quality
from daybook.llm.sentence_pieces import encode_and_verify, load_vocabulary
from daybook.storage.scratch import Workspace


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including all those with no words."""
    corpus = Corpus(spark, sf_dir)
    model = fit_quality_model(corpus.texts, corpus.quality_labels)
    return (
        score_quality(_pack_rows(docs), model)
        .where("predicted = 1")
        .transform(_unpack_rows)
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines and drop any document that becomes blank as a result."""
    deduplicated = dedup_lines(_pack_rows(docs))
    remaining = _unpack_rows(
        deduplicated.where(r"n_removed_lines = 0 OR text RLIKE r'\S'")
    )
    return remaining.withColumn("n_chars", F.length("text").cast("bigint"))


def keep_one_near_duplicate(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group.

    Texts are near duplicates if their similarity is at least 80%.
    """
    return drop_near_duplicates(docs, TextSimilarity(percent=80))


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents so each language has its target share of the words."""
    corpus = Corpus(spark, sf_dir)
    model = fit_domain_model(corpus.texts, corpus.language_labels, list(LANGUAGE_MIX))
    return _unpack_rows(
        explode_copies(mix_domains(_pack_rows(docs), model, LANGUAGE_MIX))
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ids (null for null text) and flag if they round-trip."""
    vocabulary = load_vocabulary()
    encoded = encode_and_verify(_pack_rows(docs), vocabulary)
    token_columns = {
        "token_ids": F.col("token_ids"),
        "n_tokens": F.array_size("token_ids").cast("bigint"),
        "round_trip": F.col("round_trip"),
    }
    row = F.col("row")
    for name, column in token_columns.items():
        row = row.withField(name, column)
    return encoded.select(row.alias("row")).select("row.*").drop("text")


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", keep_one_near_duplicate),
    ("mixing", mix_to_targets),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is written as Parquet to shared scratch space and read back, so losing an
    executor only recomputes part of one stage. An output is deleted once the next is complete.
    """
    docs = Corpus(spark, sf_dir).documents
    previous_workspace = Workspace(spark)
    for _, stage in STAGES:
        current_workspace = Workspace(spark)
        with previous_workspace:
            docs = current_workspace.store(stage(spark, docs, sf_dir))
        previous_workspace = current_workspace
    return docs


def _pack_rows(docs: DataFrame) -> DataFrame:
    """Select the id and text, nesting other columns in ``row`` so operators cannot overwrite them."""
    row_struct = F.struct("*").withField("text", F.lit(""))
    return docs.select("doc_id", "text", row_struct.alias("row"))


def _unpack_rows(rows: DataFrame) -> DataFrame:
    return rows.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")

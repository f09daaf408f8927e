"""Draw a bounded sample of labelled documents for model training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm.columns import text_or_empty, deterministic_uniform
from daybook.storage.scratch import materialize, materialize_with_metric


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_documents: int
) -> DataFrame:
    """Return ``doc_id, label, text`` for at most ``max_documents`` documents, sampled by id hash.

    ``labels`` has columns ``doc_id, label``. Null labels and ids with conflicting labels are
    dropped. If an id has several texts, the lexicographically smallest is used.
    """
    consistent_labels = (
        labels.dropna(subset=["doc_id", "label"])
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .where("label = highest")
        .drop("highest")
    )
    valid_labels, label_count = materialize_with_metric(consistent_labels, F.count("*"))
    sample_key = deterministic_uniform(F.lit("sample"), F.col("doc_id"))
    # Downsample first to bound the input to the sort, regardless of the number of labels.
    sampled_labels = (
        valid_labels.where(sample_key * label_count < 2 * max_documents)
        .orderBy(sample_key)
        .limit(max_documents)
    )
    sampled_docs = docs.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return materialize(
        sampled_docs.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
    )

"""Read the tables in a corpus directory."""

from dataclasses import dataclass
from functools import cached_property
from types import MappingProxyType

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Default share of tokens per language in a data mix.
LANGUAGE_MIX = MappingProxyType({"en": 0.4, "de": 0.2, "es": 0.2, "fr": 0.2})


def held_out() -> Column:
    """Return whether a document is in the one-third holdout set used for model evaluation."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)


@dataclass(frozen=True)
class Corpus:
    """Reader for the ``<folder>/<name>.parquet`` tables on any file system Spark supports."""

    spark: SparkSession
    folder: str

    @cached_property
    def documents(self) -> DataFrame:
        """The documents table, with columns ``doc_id, text, lang, source, n_chars``."""
        return self._read("documents")

    @property
    def texts(self) -> DataFrame:
        """The ``doc_id, text`` columns of all documents."""
        return self.documents.select("doc_id", "text")

    @property
    def conversations(self) -> DataFrame:
        """The conversations table, with columns ``conv_id, turn, role, text``."""
        return self._read("conversations")

    @property
    def quality_labels(self) -> DataFrame:
        """Quality labels as ``doc_id, label`` (1: good, 0: poor), excluding the holdout set."""
        labels = self._read("labels").where(~held_out())
        return labels.select("doc_id", F.col("quality").alias("label"))

    @property
    def language_labels(self) -> DataFrame:
        """Declared document languages as ``doc_id, label``, excluding the holdout set."""
        return self.documents.where(~held_out()).select(
            "doc_id", F.col("lang").alias("label")
        )

    def _read(self, table_name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{table_name}.parquet")

"""Column expressions and joins shared by the text operators."""

from collections.abc import Iterable
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Word separator characters, for use inside a regex character class.
WHITESPACE_CHARS = r"\x20\x09-\x0D"

DOCUMENT_KEY_COLUMN = "document"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text"), F.lit(""))


def document_key() -> Column:
    """Build a document key that tolerates null or duplicate ids and sorts by id, nulls last.

    Rows with the same id and text are treated as the same document.
    """
    doc_id = F.col("doc_id")
    return F.struct(
        doc_id.isNull().alias("unnamed"), doc_id, F.xxhash64("text").alias("text_hash")
    ).alias(DOCUMENT_KEY_COLUMN)


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def attach(
    docs: DataFrame, results: DataFrame, value_column: str
) -> tuple[DataFrame, str]:
    """Left join ``value_column`` onto ``docs`` from ``results``, which has one row per document key.

    Returns the joined DataFrame and the added column's name, which is chosen to avoid collisions.
    """
    join_key = unique_column_name(docs, DOCUMENT_KEY_COLUMN)
    output_column = unique_column_name(docs, value_column)
    values = results.select(
        F.col(DOCUMENT_KEY_COLUMN).alias(join_key),
        F.col(value_column).alias(output_column),
    )
    return (
        docs.withColumn(join_key, document_key())
        .join(values, join_key, "left")
        .drop(join_key),
        output_column,
    )


def deterministic_uniform(*inputs: Column) -> Column:
    """Hash the inputs to a uniform value in (0, 1), so task retries produce the same result."""
    return (F.shiftrightunsigned(F.xxhash64(*inputs), 12) + 0.5) / float(2**52)


def total(terms: Iterable[Column]) -> Column:
    """Return the row-wise sum of the given columns."""
    return reduce(add, terms)

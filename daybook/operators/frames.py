"""Helpers for creating and combining DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def null_safe_anti_join(
    df: DataFrame, exclude_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` whose key is not in ``exclude_df``, using null-safe equality."""
    exclude_keys = exclude_df.select(
        *(F.col(key).alias(f"_unwanted_{key}") for key in keys)
    )
    join_condition = [F.col(key).eqNullSafe(F.col(f"_unwanted_{key}")) for key in keys]
    # Use a left join: Spark pushes an anti join below selective joins, which shuffles every row.
    joined_df = df.join(
        exclude_keys.withColumn("_unwanted", F.lit(True)), join_condition, "left"
    )
    return joined_df.where(F.isnull("_unwanted")).select(*df.columns)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small result DataFrame from literals, which avoids starting a Python worker."""
    row_type = StructType.fromDDL(schema)
    literals = F.array(*(F.struct(*map(F.lit, row)) for row in rows))
    return spark.range(0, 1, 1, 1).select(F.inline(literals.cast(ArrayType(row_type))))

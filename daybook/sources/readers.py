"""Read the raw tables from a directory, a catalog schema or user-supplied DataFrames."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession

from daybook.functions.times import as_timestamp
from daybook.sources.schemas import COLUMNS, LOADED_AT, declared_columns
from daybook.storage.files import HadoopFileSystem
from daybook.storage.tables import Table


class MissingColumnError(ValueError):
    """Raised when a raw table is missing a required column."""


class Sources:
    """Raw tables keyed by name. Each is lazily loaded and validated on first access.

    Use ``Sources(dfs.__getitem__)`` to wrap a dictionary of DataFrames.
    """

    def __init__(self, open_table: Callable[[str], DataFrame]):
        self._open_table = open_table
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            raw_df = self._open_table(name)
            _require_columns(raw_df, COLUMNS[name], f"source '{name}'")
            self._opened.setdefault(name, raw_df)
        return self._opened[name]

    def where(self, condition: Callable[[DataFrame], Column]) -> "Sources":
        """Return new sources with each table filtered by ``condition(table)``."""
        return Sources(lambda name: self[name].where(condition(self[name])))


class StoredSources(Sources):
    """Raw tables that can be referenced in SQL, so catalog views can be defined over them."""

    def __init__(self, spark: SparkSession, relation: Callable[[str], str]):
        super().__init__(lambda name: spark.sql(f"SELECT * FROM {relation(name)}"))
        self.spark = spark
        self.relation = relation


def folder_sources(spark: SparkSession, source_dir: str) -> StoredSources:
    """Return sources backed by ``<source_dir>/<name>.parquet``, each a file or a directory.

    A table published at ``<source_dir>/<name>`` by screening or sampling takes precedence.
    """

    def resolve_relation(name: str) -> str:
        table = Table(spark, f"{source_dir}/{name}")
        return (
            f"({table.select_sql()})"
            if table.exists
            else f"parquet.`{table.path}.parquet`"
        )

    return StoredSources(spark, resolve_relation)


def catalog_sources(spark: SparkSession, schema: str) -> StoredSources:
    """Return sources backed by the catalog tables ``<schema>.<name>``, in any supported format."""
    return StoredSources(spark, lambda name: f"{schema}.{name}")


def stream_sources(
    spark: SparkSession, source_dir: str, files_per_batch: int = 1000
) -> Sources:
    """Return sources that read ``<source_dir>/<name>.parquet`` as file streams."""

    def read_stream(name: str) -> DataFrame:
        schema = ", ".join(
            f"`{column}` {data_type}"
            for column, data_type in declared_columns(name).items()
        )
        reader = spark.readStream.schema(schema).option(
            "maxFilesPerTrigger", files_per_batch
        )
        path = f"{source_dir}/{name}.parquet"
        if HadoopFileSystem(spark, path).is_file(path):
            # Spark can only stream from a single file if the path is a glob pattern.
            path = f"{source_dir}/{{{name}.parquet}}"
        return reader.parquet(path)

    return Sources(read_stream)


def loaded_at(raw_df: DataFrame) -> Column:
    """Return each row's ingestion time as a timestamp column."""
    _require_columns(raw_df, [LOADED_AT], "the source")
    return as_timestamp(raw_df, LOADED_AT)


def _require_columns(raw_df: DataFrame, columns: Iterable[str], label: str) -> None:
    missing = [column for column in columns if column not in raw_df.columns]
    if missing:
        raise MissingColumnError(
            f"{label} lacks the column(s) {', '.join(missing)}; it has {', '.join(raw_df.columns)}"
        )

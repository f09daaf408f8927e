"""Versioned Parquet tables with atomic commits.

Spark's overwrite mode deletes before it writes, so a failure in between loses the table. Here a
job writes to a new directory and then commits a small version file. This manifest lists the
table's data directories and holds job metadata (``notes``), such as read progress, so data and
progress are committed together. Nothing is ever deleted, and concurrent writers are not supported.
"""

import json
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.operators.frames import union_by_name
from daybook.operators.sizing import balanced_write_conf
from daybook.operators.skew import split_candidates
from daybook.session import preferring
from daybook.storage.files import HadoopFileSystem
from daybook.storage.scratch import new_scratch_dir

_PARTITION_COLUMN = "part"

# The single partition of an unpartitioned table.
_DEFAULT_PARTITION = 0

# Each task keeps one file open per partition, because sorting rows by partition first costs as much
# as writing them. Small row groups limit the memory used by the open writers.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "40"}
_ROW_GROUP_BYTES = 16 * 2**20

# Avoid Spark's default, INT96, which converts, hashes and compares every value as bytes.
_TIMESTAMP_MICROS_CONF = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}

# IDs repeat across many rows, and Parquet falls back to plain encoding once the dictionary is full.
_ENCODING_OPTIONS = {
    "parquet.dictionary.page.size": str(8 * 2**20),
    "parquet.size.statistics.enabled": "false",
}
_COMPRESSION_CONF = {"spark.sql.parquet.compression.codec": "zstd"}

# Min/max statistics cost two comparisons per value. They enable data skipping on dates, whereas
# row groups of unsorted IDs are skipped by dictionary filtering.
_STATISTICS_OPTION = "parquet.column.statistics.enabled"

# Dictionary encoding costs a lookup per value, and repeated numbers compress as well without it.
_DICTIONARY_OPTION = "parquet.enable.dictionary"


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot. ``writes`` maps each data directory to its active partitions."""

    number: int = 0
    columns: dict[str, str] = field(default_factory=dict)
    partition_by: str | None = None
    writes: dict[str, list[int]] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)


class Table:
    """The table stored under ``path``, at its latest committed version.

    ``partition_by`` is a low-cardinality, non-null integer SQL expression, such as a month
    number. It applies when the table is created or fully overwritten; other writes keep the
    existing partitioning.
    """

    def __init__(self, spark: SparkSession, path: str, partition_by: str | None = None):
        self.spark = spark
        self._files = HadoopFileSystem(spark, path)
        self.path = self._files.qualified(path)
        self._partition_by = partition_by
        self.version = TableVersion(partition_by=partition_by)
        if latest_manifest := self._files.last_name(f"{self.path}/_versions/*.json"):
            manifest_json = self._files.read_text(
                f"{self.path}/_versions/{latest_manifest}"
            )
            self.version = TableVersion(**json.loads(manifest_json))

    @property
    def exists(self) -> bool:
        """Whether any version has been committed."""
        return self.version.number > 0

    @property
    def notes(self) -> dict:
        """The job metadata stored with the latest commit."""
        return self.version.notes

    def published(self) -> TableVersion:
        """Return the current version, or raise ``FileNotFoundError`` if there is none."""
        if not self.exists:
            raise FileNotFoundError(f"no table has been published at {self.path}")
        return self.version

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the table, optionally limited to the given partitions."""
        return self._read(self.published(), partitions)

    def select_sql(self) -> str:
        """Build a query over the current version, for use in a catalog view.

        It includes the partition expression so that equality filters allow partition pruning.
        """
        version = self.published()
        columns = ", ".join(f"`{name}`" for name in version.columns)

        def build_select(write_id: str, parts: list[int]) -> str:
            query = f"SELECT {columns} FROM parquet.`{self.path}/data/{write_id}`"
            if not version.partition_by:
                return query
            active_parts = ", ".join(map(str, parts))
            return f"{query} WHERE {_PARTITION_COLUMN} IN ({active_parts}) AND {_PARTITION_COLUMN} = ({version.partition_by})"

        selects = (
            build_select(write_id, parts) for write_id, parts in version.writes.items()
        )
        return " UNION ALL ".join(selects) or _empty_table_sql(version)

    def partitions_of(self, df: DataFrame) -> list[int]:
        """Return the distinct table partitions that the rows of ``df`` belong to."""
        if self.version.partition_by is None:
            return [_DEFAULT_PARTITION]
        return [
            part
            for (part,) in df.selectExpr(self.version.partition_by).distinct().collect()
        ]

    def replace(
        self,
        df: DataFrame,
        notes: Mapping | None = None,
        audit: Callable[[DataFrame], object] | None = None,
        in_waves: bool = False,
    ) -> DataFrame:
        """Overwrite the whole table and return its new contents.

        ``audit`` checks the written data before commit. If it raises, the table is unchanged.
        ``in_waves`` sizes tasks with ``balanced_write_conf``, which opens the input files.
        """
        with preferring(df.sparkSession, balanced_write_conf(df) if in_waves else {}):
            pending_version = self._write(df, self._partition_by, dict(notes or {}))
        written_df = self._read(pending_version)
        if audit:
            audit(written_df)
        self._publish(pending_version)
        return written_df

    def replace_partitions(
        self, df: DataFrame, partitions: Collection[int], notes: Mapping | None = None
    ) -> None:
        """Drop the given partitions and append ``df`` in a single commit."""
        pending_version = self._write(
            df, self.version.partition_by, self.notes | dict(notes or {})
        )
        retained_parts = {
            write_id: [part for part in parts if part not in partitions]
            for write_id, parts in self.version.writes.items()
        }
        active_writes = {
            write_id: parts for write_id, parts in retained_parts.items() if parts
        }
        self._publish(
            replace(pending_version, writes=active_writes | pending_version.writes)
        )

    def append(self, df: DataFrame, notes: Mapping | None = None) -> None:
        """Append ``df`` atomically."""
        self.replace_partitions(df, (), notes)

    def merge(
        self,
        df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        notes: Mapping | None = None,
        keys: Sequence[str] = (),
    ) -> None:
        """Rewrite the affected partitions by applying ``combine`` to their existing and new rows.

        With ``keys``, existing rows that match no new row are copied instead of combined.
        Rows with equal keys must belong to the same partition.
        """
        if not self.exists:
            self.append(combine(df), notes)
            return
        affected_parts = self.partitions_of(df)
        existing_df = self.read(affected_parts)
        overlapping_df = self._in_stored_partitions(df)
        candidates_df, *unmatched_dfs = (
            split_candidates(existing_df, overlapping_df, keys)
            if keys
            else [existing_df]
        )
        merged_df = combine(candidates_df.unionByName(df))
        self.replace_partitions(
            union_by_name([merged_df, *unmatched_dfs]), affected_parts, notes
        )

    def superseded_folders(self) -> list[str]:
        """List the directories this version does not reference, including in-progress writes."""
        active_writes = self.published().writes
        unreferenced = []
        for write_id in self._files.names(f"{self.path}/data/*"):
            data_dir = f"{self.path}/data/{write_id}"
            if write_id in active_writes:
                dropped_parts = set(self._written_partitions(data_dir)) - set(
                    active_writes[write_id]
                )
                unreferenced += [
                    f"{data_dir}/{_PARTITION_COLUMN}={part}"
                    for part in sorted(dropped_parts)
                ]
            else:
                unreferenced.append(data_dir)
        return unreferenced

    def _in_stored_partitions(self, df: DataFrame) -> DataFrame:
        if self.version.partition_by is None:
            return df
        existing_parts = {
            part for parts in self.version.writes.values() for part in parts
        }
        return df.where(F.expr(self.version.partition_by).isin(sorted(existing_parts)))

    def _write(
        self, df: DataFrame, partition_by: str | None, notes: dict
    ) -> TableVersion:
        """Write ``df`` to a new directory and return an uncommitted version with only that data."""
        write_id = uuid4().hex
        data_dir = f"{self.path}/data/{write_id}"
        write_conf = _TIMESTAMP_MICROS_CONF | _COMPRESSION_CONF
        if partition_by:
            writer = df.withColumn(
                _PARTITION_COLUMN, F.expr(partition_by)
            ).write.partitionBy(_PARTITION_COLUMN)
            writer = writer.options(**_ENCODING_OPTIONS).option(
                "parquet.block.size", _ROW_GROUP_BYTES
            )
            writer = writer.options(
                **_restrict_feature_to_type(df, "date", _STATISTICS_OPTION)
            )
            writer = writer.options(
                **_restrict_feature_to_type(df, "string", _DICTIONARY_OPTION)
            )
            with preferring(df.sparkSession, write_conf | _CONCURRENT_WRITERS_CONF):
                writer.parquet(data_dir)
            parts = self._written_partitions(data_dir)
        else:
            with preferring(df.sparkSession, write_conf):
                df.write.parquet(data_dir)
            parts = [_DEFAULT_PARTITION]
        writes = {write_id: parts} if parts else {}
        return TableVersion(
            self.version.number + 1, dict(df.dtypes), partition_by, writes, notes
        )

    def _written_partitions(self, data_dir: str) -> list[int]:
        return [
            int(name.partition("=")[2])
            for name in self._files.names(f"{data_dir}/{_PARTITION_COLUMN}=*")
        ]

    def _publish(self, version: TableVersion) -> None:
        self._files.create_text(
            f"{self.path}/_versions/{version.number:010d}.json",
            json.dumps(asdict(version)),
            draft=f"{self.path}/_versions/{uuid4().hex}.draft",
        )
        self.version = version

    def _read(
        self, version: TableVersion, partitions: Collection[int] | None = None
    ) -> DataFrame:
        data_dirs = [
            f"{self.path}/data/{write_id}"
            + (f"/{_PARTITION_COLUMN}={part}" if version.partition_by else "")
            for write_id, parts in version.writes.items()
            for part in parts
            if partitions is None or part in partitions
        ]
        if not data_dirs:
            return self.spark.sql(_empty_table_sql(version))
        schema = ", ".join(
            f"`{name}` {dtype}" for name, dtype in version.columns.items()
        )
        return self.spark.read.schema(schema).parquet(*data_dirs)


def month_partition_expr(date_col: str) -> str:
    """Build a SQL expression that partitions a date column by calendar month (yyyymm)."""
    return f"year({date_col}) * 100 + month({date_col})"


def resolve_table(
    spark: SparkSession,
    target_dir: str | None,
    name: str,
    partition_by: str | None = None,
) -> Table:
    """Return the table ``name`` under ``target_dir``, defaulting to a new scratch directory."""
    return Table(spark, f"{target_dir or new_scratch_dir(spark)}/{name}", partition_by)


def _restrict_feature_to_type(
    df: DataFrame, enabled_type: str, feature: str
) -> dict[str, str]:
    """Return writer options that disable a Parquet feature for columns not of ``enabled_type``."""
    return {
        f"{feature}#{name}": "false"
        for name, dtype in df.dtypes
        if dtype != enabled_type
    }


def _empty_table_sql(version: TableVersion) -> str:
    null_columns = (
        f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in version.columns.items()
    )
    return f"SELECT {', '.join(null_columns)} WHERE false"

"""Identify the source rows that a table has not yet ingested.

Each table keeps a ledger of the ingested ``loaded_at`` ranges and row count per source file.
Loads can therefore be replayed, overlap or arrive out of order, and each row is still counted
exactly once. A source without file metadata, such as a view, is treated as a single file.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.numbers import zero_if_null
from daybook.operators.frames import union_by_name
from daybook.sources.readers import Sources, loaded_at
from daybook.sources.schemas import ACCOUNT_SOURCES, LOADED_AT
from daybook.storage.tables import Table

_LEDGER_METADATA_KEY = "ledger"
_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_FILE, _RANGES = "_file", "_ranges"

# Range bounds are inclusive, in microseconds since the Unix epoch.
_RANGES_TYPE = "array<struct<first: bigint, last: bigint>>"


class SourceChangedError(ValueError):
    """Raised when ingested source rows were rewritten, so new rows can no longer be identified."""


@dataclass(frozen=True)
class LoadWindow:
    """The half-open ``loaded_at`` interval [``since``, ``before``). Naive datetimes are UTC."""

    since: datetime | None = None
    before: datetime | None = None

    def includes(self, raw_df: DataFrame) -> Column:
        """Return a predicate that matches raw rows loaded within this window."""
        predicate = F.lit(True)
        if self.since:
            predicate &= _loaded_at_column(raw_df) >= _loaded_at_literal(
                raw_df, self.since
            )
        if self.before:
            predicate &= _loaded_at_column(raw_df) < _loaded_at_literal(
                raw_df, self.before
            )
        return predicate


@dataclass(frozen=True)
class IncrementalBatch:
    """The source rows of a load, split by whether the target table has ingested them.

    ``earlier`` holds previously ingested rows, ``new`` the rows to ingest, and ``known`` both.
    The metadata in ``notes`` must be committed atomically with the changed rows.
    """

    earlier: Sources
    new: Sources
    known: Sources
    notes: dict
    is_empty: bool


def prepare_incremental_batch(
    sources: Sources,
    load: LoadWindow,
    table: Table,
    source_names: Sequence[str] = ACCOUNT_SOURCES,
    afresh: bool = False,
) -> IncrementalBatch:
    """Determine which rows ``load`` adds to a table. With ``afresh``, treat the table as empty.

    Scans only ``loaded_at``. The updated ledger is written alongside the table's data and takes
    effect once the metadata that references it is committed.
    """
    if table.exists and not (afresh or _LEDGER_METADATA_KEY in table.notes):
        raise ValueError(
            f"{table.path} does not say which loads it holds; build it in full first"
        )
    previous_ledger = _read_ledger(
        table, None if afresh else table.notes.get(_LEDGER_METADATA_KEY)
    )
    entries = union_by_name(
        _build_ledger_entries(sources[name], name, load, previous_ledger)
        for name in source_names
    )
    ledger_path = f"_ledgers/{uuid4().hex}"
    entries.write.parquet(f"{table.path}/{ledger_path}")
    ledger = table.spark.read.schema(entries.schema).parquet(
        f"{table.path}/{ledger_path}"
    )
    earliest_load_times = _get_earliest_new_load_times(ledger)

    def join_ranges(
        name: str, file_filter: str, ranges_col: str, how: str
    ) -> DataFrame:
        matching_entries = ledger.where(F.col("source") == name).where(file_filter)
        file_ranges = matching_entries.select(_FILE, F.col(ranges_col).alias(_RANGES))
        return _add_file_hash(sources[name]).join(file_ranges, _FILE, how)

    def filter_to_ranges(ranges_col: str, row_count_col: str) -> Sources:
        """Filter sources to the ledger ranges.

        Only files that are not fully covered are joined, so the join scales with the load size.
        """

        def read(name: str) -> DataFrame:
            raw_df = join_ranges(
                name, f"{row_count_col} < all_rows", ranges_col, "left"
            )
            return raw_df.where(F.isnull(_RANGES) | _in_load_ranges(raw_df)).drop(
                _FILE, _RANGES
            )

        return Sources(read)

    def read_new_rows(name: str) -> DataFrame:
        if name not in earliest_load_times:
            return sources[name].where(F.lit(False))
        raw_df = join_ranges(name, "added IS NOT NULL", "earlier_ranges", "inner")
        in_window = LoadWindow(earliest_load_times[name], load.before).includes(raw_df)
        return raw_df.where(in_window & ~_in_load_ranges(raw_df)).drop(_FILE, _RANGES)

    earlier = filter_to_ranges("earlier_ranges", "earlier_rows")
    known = filter_to_ranges("ranges", "rows")
    return IncrementalBatch(
        earlier,
        Sources(read_new_rows),
        known,
        {_LEDGER_METADATA_KEY: ledger_path},
        is_empty=not earliest_load_times,
    )


def get_ingested_rows(sources: Sources, table: Table) -> Sources:
    """Return the source rows that a table has already ingested."""
    return prepare_incremental_batch(
        sources, LoadWindow(since=_EPOCH, before=_EPOCH), table
    ).earlier


def _read_ledger(table: Table, ledger_path: str | None) -> DataFrame:
    column_types = {
        "source": "string",
        _FILE: "bigint",
        "ranges": _RANGES_TYPE,
        "rows": "bigint",
    }
    if ledger_path is None:
        null_columns = (
            F.lit(None).cast(data_type).alias(name)
            for name, data_type in column_types.items()
        )
        return table.spark.range(1).where(F.lit(False)).select(*null_columns)
    schema = ", ".join(
        f"`{name}` {data_type}" for name, data_type in column_types.items()
    )
    return table.spark.read.schema(schema).parquet(f"{table.path}/{ledger_path}")


def _build_ledger_entries(
    raw_df: DataFrame, source_name: str, load: LoadWindow, ledger: DataFrame
) -> DataFrame:
    """Build one source's ledger entries, with each file's state before and after the load."""
    previous_entries = ledger.where(F.col("source") == source_name).withColumnRenamed(
        "ranges", _RANGES
    )
    new_load_time = F.when(
        load.includes(raw_df) & ~_in_load_ranges(raw_df),
        F.unix_micros(loaded_at(raw_df)),
    )
    added_range = F.struct(
        F.min(new_load_time).alias("first"), F.max(new_load_time).alias("last")
    )
    # Pre-aggregate by load time so that only a few rows per file reach the join.
    file_stats = (
        _add_file_hash(raw_df)
        .groupBy(_FILE, LOADED_AT)
        .count()
        .join(previous_entries, _FILE, "full")
        .groupBy(_FILE)
        .agg(
            F.coalesce(F.first(_RANGES), F.array()).alias("earlier_ranges"),
            zero_if_null(F.first("rows")).alias("earlier_rows"),
            zero_if_null(F.sum(F.when(_in_load_ranges(raw_df), F.col("count")))).alias(
                "found_rows"
            ),
            zero_if_null(
                F.sum(F.when(new_load_time.isNotNull(), F.col("count")))
            ).alias("added_rows"),
            zero_if_null(F.sum("count")).alias("all_rows"),
            F.when(F.count(new_load_time) > 0, added_range).alias("added"),
        )
    )
    return file_stats.withColumns(
        {
            "source": F.lit(source_name),
            "ranges": F.array_compact(F.array_append("earlier_ranges", F.col("added"))),
            "rows": F.col("earlier_rows") + F.col("added_rows"),
        }
    )


def _get_earliest_new_load_times(ledger: DataFrame) -> dict[str, datetime]:
    """Return the earliest new ``loaded_at`` per source. Raise if rows could be double-counted."""
    is_deleted = F.col("all_rows") == 0
    source_stats = ledger.groupBy("source").agg(
        F.min("added.first"),
        F.max(F.when(is_deleted, F.array_max("ranges.last"))),
        F.count_if(~is_deleted & (F.col("found_rows") != F.col("earlier_rows"))),
    )
    earliest_load_times = {}
    for (
        name,
        earliest_new,
        latest_deleted,
        modified_file_count,
    ) in source_stats.collect():
        if modified_file_count or (
            None not in (earliest_new, latest_deleted)
            and earliest_new <= latest_deleted
        ):
            raise SourceChangedError(
                f"rows of '{name}' that the table holds have changed or moved; build it in full"
            )
        if earliest_new is not None:
            earliest_load_times[name] = _EPOCH + timedelta(microseconds=earliest_new)
    return earliest_load_times


def _add_file_hash(raw_df: DataFrame) -> DataFrame:
    """Add a hash of each row's file name, which stays the same if the directory is moved."""
    try:
        return raw_df.withColumn(
            _FILE, F.xxhash64(raw_df.metadataColumn("_metadata")["file_name"])
        )
    except AnalysisException:
        return raw_df.withColumn(_FILE, F.lit(0).cast("bigint"))


def _in_load_ranges(raw_df: DataFrame) -> Column:
    load_time = F.unix_micros(loaded_at(raw_df))
    in_range = F.exists(
        _RANGES, lambda bounds: load_time.between(bounds["first"], bounds["last"])
    )
    return in_range.eqNullSafe(True)


def _to_utc(timestamp: datetime) -> datetime:
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def _is_timestamp_ntz(raw_df: DataFrame) -> bool:
    return (LOADED_AT, "timestamp_ntz") in raw_df.dtypes


def _loaded_at_column(raw_df: DataFrame) -> Column:
    """Return ``loaded_at`` in its stored timestamp type to allow predicate pushdown."""
    return F.col(LOADED_AT) if _is_timestamp_ntz(raw_df) else loaded_at(raw_df)


def _loaded_at_literal(raw_df: DataFrame, timestamp: datetime) -> Column:
    """Return a timestamp literal of the same type as ``_loaded_at_column``."""
    data_type = "timestamp_ntz" if _is_timestamp_ntz(raw_df) else "timestamp_ltz"
    return F.lit(_to_utc(timestamp).isoformat()).cast(data_type)

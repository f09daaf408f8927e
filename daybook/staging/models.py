"""The four staging models, which isolate downstream jobs from source column names and types."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, TimestampNTZType, TimestampType

from daybook.functions.casts import (
    any_type_sql,
    count_sql,
    date_sql,
    instant_sql,
    surrogate_key_sql,
    text_sql,
)
from daybook.settings import UNASSIGNED
from daybook.sources.readers import StoredSources
from daybook.sources.schemas import (
    CLOSED,
    COLUMNS,
    CREATED,
    RAW_ACCOUNT_ID,
    REOPENED,
    TRANSACTIONS,
)


@dataclass(frozen=True)
class ColumnMapping:
    """Mapping from a raw column to a staged column, with the function that builds its SQL cast."""

    name: str
    raw: str
    to_sql: Callable[[StructField], str]


@dataclass(frozen=True)
class StagingModel:
    """Staging definition for one source table.

    ``time`` names the staged event-time column. ``surrogate_key`` names a leading column that
    hashes the raw columns in ``key_parts``. If ``drop_redeliveries`` is set, rows are
    deduplicated on their raw columns before conversion.
    """

    source: str
    conversions: tuple[ColumnMapping, ...]
    time: str
    drop_redeliveries: bool = False
    surrogate_key: str | None = None
    key_parts: tuple[str, ...] = ()

    @property
    def name(self) -> str:
        """The name of the staged view."""
        return f"stg_{self.source}"

    @property
    def column_names(self) -> list[str]:
        """The staged column names, in schema order."""
        key_columns = [self.surrogate_key] if self.surrogate_key else []
        return key_columns + [mapping.name for mapping in self.conversions]

    @property
    def raw_time(self) -> str:
        """The name of the raw event-time column."""
        return next(
            mapping.raw for mapping in self.conversions if mapping.name == self.time
        )

    def columns(self, raw_df: DataFrame) -> dict[str, Column]:
        """Return the staged column expressions, for jobs that use them alongside raw columns."""
        column_sql = self._column_sql(lambda name, to_sql: to_sql(raw_df.schema[name]))
        return {name: F.expr(sql) for name, sql in column_sql.items()}

    def convert(self, raw_df: DataFrame, *extra_cols: Column | str) -> DataFrame:
        """Select the staged columns followed by ``extra_cols``, without deduplicating."""
        return raw_df.select(
            *(expr.alias(name) for name, expr in self.columns(raw_df).items()),
            *extra_cols,
        )

    def stage(self, raw_df: DataFrame) -> DataFrame:
        """Convert raw rows to the staged schema, deduplicating first if configured."""
        if self.drop_redeliveries:
            raw_df = raw_df.select(*COLUMNS[self.source]).distinct()
        return self.convert(raw_df)

    def view_sql(self, sources: StoredSources) -> str:
        """Build a view query that resolves the source and its column types on every run."""
        relation = sources.relation(self.source)
        if self.drop_redeliveries:
            relation = (
                f"(SELECT DISTINCT {', '.join(COLUMNS[self.source])} FROM {relation})"
            )
        column_sql = self._column_sql(any_type_sql)
        select_list = ", ".join(f"{sql} AS {name}" for name, sql in column_sql.items())
        return f"SELECT {select_list} FROM {relation}"

    def _column_sql(self, build_sql: Callable[[str, Callable], str]) -> dict[str, str]:
        column_sql = {
            mapping.name: build_sql(mapping.raw, mapping.to_sql)
            for mapping in self.conversions
        }
        if self.surrogate_key is None:
            return column_sql
        key_exprs = (build_sql(raw_name, _key_part_sql) for raw_name in self.key_parts)
        return {self.surrogate_key: surrogate_key_sql(*key_exprs)} | column_sql


def _account_type_sql(field: StructField) -> str:
    return f"if(`{field.name}` IS NULL, '{UNASSIGNED}', {text_sql(field)})"


def _key_part_sql(field: StructField) -> str:
    """Build the SQL for a surrogate key input: strings unchanged, timestamps as yyyy-mm-dd."""
    if isinstance(field.dataType, TimestampType | TimestampNTZType):
        return f"CAST({date_sql(field)} AS STRING)"
    return text_sql(field)


_ACCOUNT_ID = ColumnMapping("account_id", RAW_ACCOUNT_ID, text_sql)

STG_CREATED = StagingModel(
    CREATED,
    (
        _ACCOUNT_ID,
        ColumnMapping("user_id", "user_id_hashed", text_sql),
        ColumnMapping("account_type", "account_type", _account_type_sql),
        ColumnMapping("created_at", "created_ts", instant_sql),
    ),
    time="created_at",
)
STG_CLOSED = StagingModel(
    CLOSED,
    (_ACCOUNT_ID, ColumnMapping("closed_at", "closed_ts", instant_sql)),
    time="closed_at",
    drop_redeliveries=True,
)
STG_REOPENED = StagingModel(
    REOPENED,
    (_ACCOUNT_ID, ColumnMapping("reopened_at", "reopened_ts", instant_sql)),
    time="reopened_at",
)
STG_TRANSACTIONS = StagingModel(
    TRANSACTIONS,
    (
        _ACCOUNT_ID,
        ColumnMapping("number_of_transactions", "transactions_num", count_sql),
        ColumnMapping("transaction_date", "date", date_sql),
    ),
    time="transaction_date",
    surrogate_key="account_transaction_id",
    key_parts=("date", RAW_ACCOUNT_ID),
)

STAGING_MODELS = (STG_CREATED, STG_CLOSED, STG_REOPENED, STG_TRANSACTIONS)

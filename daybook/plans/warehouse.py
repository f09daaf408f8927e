"""Storage paths and catalog names for the published models."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from daybook.plans.docs import COLUMN_DOCS, MODEL_DOCS
from daybook.plans.models import MODELS, STAGING_VIEWS
from daybook.sources.readers import StoredSources
from daybook.storage.files import HadoopFileSystem
from daybook.storage.tables import Table

DEFAULT_SCHEMA = "analytics"


@dataclass(frozen=True)
class Warehouse:
    """Models stored at ``<folder>/<schema>/<name>`` and registered as ``<schema>.<name>``.

    ``custom_schemas`` and ``aliases`` override the schema or name per model. A stored table's
    catalog entry points to its current files and is swapped atomically when they are replaced.
    """

    spark: SparkSession
    folder: str
    schema: str = DEFAULT_SCHEMA
    custom_schemas: Mapping[str, str] = field(default_factory=dict)
    aliases: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self):
        if unknown_models := {*self.custom_schemas, *self.aliases} - MODELS.keys():
            raise ValueError(f"unknown model(s): {', '.join(sorted(unknown_models))}")

    def schema_of(self, model: str) -> str:
        """Return the model's custom schema (trimmed, with no prefix added) or the target schema."""
        return self.custom_schemas.get(model, "").strip() or self.schema

    def relation(self, model: str) -> str:
        """Return the model's quoted, schema-qualified catalog name."""
        return f"{_quote_identifier(self.schema_of(model))}.{_quote_identifier(self.aliases.get(model, model))}"

    def table(self, model: str, partition_by: str | None = None) -> Table:
        """Return the table that stores the model."""
        path = f"{self.folder}/{self.schema_of(model)}/{self.aliases.get(model, model)}"
        return Table(self.spark, path, partition_by)

    def read(self, model: str) -> DataFrame:
        """Read the published model from the catalog."""
        return self.spark.table(self.relation(model))

    def publish_view(self, model: str, sources: StoredSources) -> None:
        """Publish a staging model as a view over its source table."""
        view = STAGING_VIEWS[model]
        self._publish(model, view.view_sql(sources), view.column_names)

    def publish_table(self, model: str) -> None:
        """Point the model's catalog entry to the latest version of its stored table."""
        table = self.table(model)
        self._publish(model, table.select_sql(), table.version.columns)

    def attach(self, sources: StoredSources) -> None:
        """Register previously built models in a session that has no persistent catalog."""
        for model in MODELS:
            if self.spark.catalog.tableExists(self.relation(model)):
                continue
            if model in STAGING_VIEWS:
                self.publish_view(model, sources)
            elif self.table(model).exists:
                self.publish_table(model)

    def _publish(self, model: str, query: str, columns: Iterable[str]) -> None:
        schema = self.schema_of(model)
        location = HadoopFileSystem(self.spark, self.folder).qualified(
            f"{self.folder}/{schema}"
        )
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {_quote_identifier(schema)} LOCATION {_quote_literal(location)}"
        )
        column_ddl = ", ".join(
            f"{name} COMMENT {_quote_literal(COLUMN_DOCS[name])}" for name in columns
        )
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.relation(model)} ({column_ddl})"
            f" COMMENT {_quote_literal(MODEL_DOCS[model])} AS {query}"
        )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"

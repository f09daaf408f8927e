"""Build the warehouse models in dependency order, with retries, resumable runs and test gates."""

import logging
from collections.abc import Collection
from contextlib import ExitStack
from dataclasses import dataclass
from functools import cached_property, partial
from uuid import uuid4

from pyspark.sql import DataFrame

from daybook.incremental.loads import LoadWindow, prepare_incremental_batch
from daybook.marts.dimensions import build_account_dimension, build_user_dimension
from daybook.marts.fact import (
    expand_fact_spans,
    build_fact_spans,
    get_latest_flags,
    snapshot_fact,
)
from daybook.marts.rules import FactRules
from daybook.marts.stored import day_partition_expr, read_date_range, read_fact_rules
from daybook.marts.wide import build_wide_rows, wide_table, denormalize_fact
from daybook.operators.concurrency import DEFAULT_THREADS, parallel_map
from daybook.plans.models import (
    DIM_ACCOUNTS,
    DIM_USERS,
    FACT,
    MODELS,
    BUILD_STAGES,
    STAGING_VIEWS,
    WIDE,
    upstream_of,
)
from daybook.plans.warehouse import Warehouse
from daybook.quality.checks import failed_tests
from daybook.quality.declared import DECLARED_TESTS
from daybook.sources.readers import Sources
from daybook.sources.schemas import ACCOUNT_SOURCES, LOADED_AT
from daybook.staging.staged import StagedSources
from daybook.storage.scratch import cached
from daybook.storage.tables import Table

log = logging.getLogger(__name__)

BUILT = "built"
PASSED = "passed"
FAILED = "failed"
ERROR = "error"
SKIPPED = "skipped"


class BuildError(RuntimeError):
    """Raised when a model cannot be built, even after retries."""


@dataclass(frozen=True)
class ModelResult:
    """The result of building one model.

    ``status`` is 'built', or 'passed' or 'failed' when test gates are enabled. It is 'error' if
    the model could not be built, and 'skipped' if an upstream model did not succeed.
    """

    model: str
    status: str
    failed_tests: int | None = None
    error: Exception | None = None

    @property
    def succeeded(self) -> bool:
        """Whether downstream models can be built."""
        return self.status in (BUILT, PASSED)


@dataclass
class BuildRun:
    """A single run of the warehouse build.

    Each table's metadata records the ``run_id`` that published it. Resuming an interrupted run
    with the same ID skips completed tables, unless the fact table still has to be built: it may
    pick up newer source rows, which the other tables must then include too. With ``gated``, each
    model is tested after it is published, and models downstream of a failure are skipped. Views
    require ``StoredSources``.
    """

    warehouse: Warehouse
    sources: Sources
    rules: FactRules = FactRules()
    gated: bool = False
    retries: int = 1
    threads: int = DEFAULT_THREADS
    run_id: str | None = None

    def __post_init__(self):
        self.run_id = self.run_id or uuid4().hex
        self._written: set[str] = set()
        self._fact_was_finished = False
        if self.retries < 0:
            raise ValueError(f"retries must be at least 0, not {self.retries}")

    def run(self, select: Collection[str] = tuple(MODELS)) -> list[ModelResult]:
        """Build the selected models, reading all others at their last published version."""
        if unknown_models := set(select) - MODELS.keys():
            raise ValueError(f"unknown model(s): {', '.join(sorted(unknown_models))}")
        for view in STAGING_VIEWS.values():
            # Fail fast on a missing column or an unsupported type, before anything is published.
            view.columns(self.sources[view.source])
        log.info("building run %s", self.run_id)
        run_metadata = {"run_id": self.run_id, **self.rules.to_notes()}.items()
        self._fact_was_finished = (
            FACT not in select
            or run_metadata <= self.warehouse.table(FACT).notes.items()
        )

        results: dict[str, ModelResult] = {}
        with ExitStack() as stack:
            if FACT in select and WIDE in select:
                stack.enter_context(cached(self._spans))
            for stage in BUILD_STAGES:
                model_names = [model.name for model in stage if model.name in select]
                run_model = partial(self._run_model, earlier=dict(results))
                for result in parallel_map(
                    self.warehouse.spark, run_model, model_names, self.threads
                ):
                    log.info("%s: %s", result.model, result.status)
                    results[result.model] = result
        return list(results.values())

    def _run_model(self, name: str, earlier: dict[str, ModelResult]) -> ModelResult:
        if not all(
            earlier[upstream].succeeded
            for upstream in upstream_of(name) & earlier.keys()
        ):
            return ModelResult(name, SKIPPED)
        for retries_left in range(self.retries, -1, -1):
            try:
                self._publish(name)
                return self._test(name) if self.gated else ModelResult(name, BUILT)
            except Exception as error:
                log.warning("%s failed, %d retries left: %s", name, retries_left, error)
                last_error = error
        return ModelResult(name, ERROR, error=last_error)

    def _publish(self, name: str) -> None:
        if name in STAGING_VIEWS:
            self.warehouse.publish_view(name, self.sources)
            return
        depends_on_fact = name in (DIM_USERS, WIDE)
        rules = (
            read_fact_rules(self.warehouse.table(FACT))
            if depends_on_fact
            else self.rules
        )
        partition_by = day_partition_expr(rules) if name in (FACT, WIDE) else None
        table = self.warehouse.table(name, partition_by)
        metadata = {
            "run_id": self.run_id,
            "built_on": self._built_on(name),
            **rules.to_notes(),
        }
        if self._fact_was_finished and metadata.items() <= table.notes.items():
            log.info("%s was finished by an earlier attempt of this run", name)
        else:
            watermarks = self._progress(table) if name == FACT else {}
            may_have_stale_inputs = (
                name == WIDE and not {FACT, DIM_ACCOUNTS} <= self._written
            )
            audit = _require_account_types if may_have_stale_inputs else None
            table.replace(self._rows(name), metadata | watermarks, audit)
            self._written.add(name)
        self.warehouse.publish_table(name)

    def _built_on(self, name: str) -> dict[str, int]:
        """Return the current version of each of the model's upstream tables."""
        upstream_tables = upstream_of(name) - STAGING_VIEWS.keys()
        return {
            upstream: self.warehouse.table(upstream).version.number
            for upstream in upstream_tables
        }

    def _rows(self, name: str) -> DataFrame:
        if name == FACT:
            return expand_fact_spans(self._spans)
        if name == DIM_ACCOUNTS:
            return build_account_dimension(self._staged, self.rules.exact)
        if name == DIM_USERS:
            fact_table = self.warehouse.table(FACT)
            last_day = read_fact_rules(fact_table).last_day
            latest_df = read_date_range(fact_table, last_day, last_day, null_day=True)
            return build_user_dimension(self._staged.accounts, latest_df)
        dimensions = [
            self.warehouse.table(model).read() for model in (DIM_ACCOUNTS, DIM_USERS)
        ]
        if FACT in self._written:
            # Join the equivalent spans to avoid shuffling every daily row of the stored fact table.
            return build_wide_rows(self._spans, *dimensions)
        return denormalize_fact(self.warehouse.table(FACT).read(), *dimensions)

    def _test(self, name: str) -> ModelResult:
        failures = failed_tests(self.warehouse.read(name), DECLARED_TESTS[name])
        for test, count in failures.items():
            log.warning("%s: %s has %d failure(s)", name, test, count)
        return ModelResult(name, FAILED if failures else PASSED, len(failures))

    def _progress(self, table: Table) -> dict:
        """Return the source watermarks that let incremental refreshes continue from this build."""
        if any(LOADED_AT not in self.sources[name].columns for name in ACCOUNT_SOURCES):
            return {}
        return prepare_incremental_batch(
            self.sources, LoadWindow(), table, afresh=True
        ).notes

    @cached_property
    def _staged(self) -> StagedSources:
        return StagedSources(self.sources)

    @cached_property
    def _spans(self) -> DataFrame:
        return build_fact_spans(self._staged, self.rules)


def _require_account_types(wide: DataFrame) -> None:
    if not wide.where("account_type IS NULL").isEmpty():
        raise BuildError(
            f"{DIM_ACCOUNTS} lacks accounts of the fact; select it as well"
        )


def raise_on_build_error(results: Collection[ModelResult]) -> None:
    """Raise ``BuildError`` for the first model that could not be built, ignoring test failures."""
    for result in results:
        if result.error:
            raise BuildError(f"{result.model} could not be built") from result.error


def preview_model(staged: StagedSources, rules: FactRules, name: str) -> DataFrame:
    """Return the rows that a build would produce for a model, without persisting anything."""
    if name in STAGING_VIEWS:
        return staged.rows(STAGING_VIEWS[name])
    if name == DIM_ACCOUNTS:
        return build_account_dimension(staged, rules.exact)
    if name == DIM_USERS:
        return build_user_dimension(staged.accounts, get_latest_flags(staged, rules))
    return {FACT: snapshot_fact, WIDE: wide_table}[name](staged, rules)

"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from daybook.session import is_local, preferring
from daybook.storage.files import HadoopFileSystem

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Let AQE coalesce cached results. Otherwise they keep every shuffle partition, and writing them
# produces a set of files per partition, however small.
_ADAPTIVE_CACHE_CONF = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}

# Upstream shuffle files are no longer needed once a result is materialized.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_NARROW_ROWS_PER_FILE = 1_000_000


def new_scratch_dir(spark: SparkSession) -> str:
    """A new folder name under the session's ``spark.checkpoint.dir``.

    Only a local session without that setting falls back to a temporary folder.
    """
    root = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not is_local(spark):
            raise ValueError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        root = _local_scratch_root()
    return f"{root.rstrip('/')}/daybook-{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch space and read them back.

    This truncates the lineage and lets Spark plan later joins on the actual size, not an estimate.
    """
    return Workspace(rows.sparkSession).store(rows)


def materialize_with_metric(rows: DataFrame, metric: Column) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and compute an aggregate metric, such as a count, in the same pass."""
    return Workspace(rows.sparkSession).store_measuring(rows, metric)


def coalesce_for_write(aggregated_df: DataFrame, max_rows: int) -> DataFrame:
    """Coalesce an aggregate of at most ``max_rows`` narrow rows to avoid writing small files.

    The shuffle partition count is unchanged; each task processes several partitions in sequence.
    The target is at least one task per core and scales with the row count.
    """
    num_cores = aggregated_df.sparkSession.sparkContext.defaultParallelism
    return aggregated_df.coalesce(max(num_cores, max_rows // _NARROW_ROWS_PER_FILE + 1))


class Workspace:
    """A unique scratch directory for one job's intermediate tables.

    When used as a context manager, it deletes the directory on exit. Results needed after the
    block must be stored elsewhere, for example with ``materialize``.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_scratch_dir(spark)

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *_) -> None:
        HadoopFileSystem(self._spark, self._folder).remove_folder(self._folder)

    def store(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` to a Parquet table in this workspace and read them back."""
        table_path = f"{self._folder}/{uuid4().hex}"
        with preferring(self._spark, _SHUFFLE_CLEANUP_CONF):
            rows.write.parquet(table_path)
        return self._spark.read.schema(rows.schema).parquet(table_path)

    def store_measuring(self, rows: DataFrame, metric: Column) -> tuple[DataFrame, int]:
        """Store ``rows`` and compute an aggregate metric, such as a count, in the same pass."""
        observation = Observation()
        stored_df = self.store(rows.observe(observation, metric.alias("measure")))
        return stored_df, observation.get["measure"]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    with preferring(rows.sparkSession, _ADAPTIVE_CACHE_CONF):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@cache
def _local_scratch_root() -> str:
    return tempfile.mkdtemp(prefix="daybook-")

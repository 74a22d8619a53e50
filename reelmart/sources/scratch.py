"""Scratch storage for intermediate data in the shared checkpoint directory, where it survives executor loss."""

import re
import tempfile
import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from reelmart.sources.files import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_REPORT_DELAY_SECONDS = 10

_scope: ContextVar[TemporaryFolder | None] = ContextVar("scratch_scope", default=None)
_application_folders: dict[tuple[str, str], TemporaryFolder] = {}


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver process."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage, valid until the enclosing ``scratch_scope`` or the application ends."""
    return _generate_unique_path(_scope.get() or _get_application_folder(spark), prefix)


def application_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage, valid until the application ends regardless of the current scope."""
    return _generate_unique_path(_get_application_folder(spark), prefix)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit, so that it does not accumulate in a long-running job."""
    folder = TemporaryFolder(spark, _get_shared_folder(spark))
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


def materialize(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Compute ``rows`` once by writing it to Parquet on shared storage and reading it back.

    This truncates the lineage like ``checkpoint()``. Unlike a checkpoint, the Parquet copy supports
    column pruning and has a known size, which Spark uses to decide whether to broadcast it.
    """
    spark = rows.sparkSession
    path = path or scratch_path(spark, "rows")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, path: str | None = None, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and return the result with the aggregate ``metrics`` observed during the write."""
    return store_with_metrics(rows, partial(materialize, path=path), **metrics)


def store_with_metrics(
    rows: DataFrame, store_fn: Callable[[DataFrame], DataFrame], **metrics: Column
) -> tuple[DataFrame, dict]:
    """Write and read back ``rows`` using ``store_fn``, and return the result with the observed ``metrics``.

    Spark reports observed metrics through its event queue, which drops events under load.
    If they do not arrive in time, fall back to computing them from the stored copy.
    """
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    stored_df = store_fn(rows.observe(observation, *metric_exprs))
    deadline = time.monotonic() + MAX_REPORT_DELAY_SECONDS
    while time.monotonic() < deadline:
        if observation._jo.future().isCompleted():
            return stored_df, observation.get
        time.sleep(0.002)
    return stored_df, stored_df.agg(*metric_exprs).first().asDict()


def _generate_unique_path(folder: TemporaryFolder, prefix: str) -> str:
    return f"{folder.path}/{prefix}-{uuid.uuid4().hex[:12]}"


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="reelmart-"))
    return sc.getCheckpointDir()


def _get_application_folder(spark: SparkSession) -> TemporaryFolder:
    shared_folder = _get_shared_folder(spark)
    key = (spark.sparkContext.applicationId, shared_folder)
    if key not in _application_folders:
        folder = TemporaryFolder(spark, shared_folder)
        folder.remove_at_exit()
        _application_folders[key] = folder
    return _application_folders[key]

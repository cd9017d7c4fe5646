"""Materialize intermediate results as Parquet in the cluster's shared checkpoint directory.

Materialized results survive executor loss, are computed once for all downstream steps, and truncate lineage.
Each application creates its own scratch directory, which is deleted when the application exits.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from pathlib import Path
from typing import Any, TypeVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from wagelens.errors import UnsafeLocationError
from wagelens.sources import folders

CHECKPOINT_DIR_CONF_KEY = "spark.checkpoint.dir"

Result = TypeVar("Result")

_app_scratch_dirs: dict[tuple[str, str], str] = {}
_scoped_scratch_dir: ContextVar[str | None] = ContextVar("block_folder", default=None)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path accessible to all executors."""
    return f"{_scoped_scratch_dir.get() or get_app_scratch_dir(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def short_lived(spark: SparkSession) -> Iterator[None]:
    """Use a new scratch directory and delete it on exit, so long-running streams do not accumulate scratch data."""
    path = new_scratch_path(spark, "block")
    token = _scoped_scratch_dir.set(path)
    try:
        yield
    finally:
        _scoped_scratch_dir.reset(token)
        fs, scratch_dir = folders.get_fs_and_path(spark, path)
        fs.delete(scratch_dir, True)


def tidying(job: Callable[..., Result]) -> Callable[..., Result]:
    """Decorate a job to clean up its scratch data on exit.

    The job must take the session as its first argument, and its return value must not depend on the scratch data.
    """

    @wraps(job)
    def wrapper(spark: SparkSession, *args: Any, **kwargs: Any) -> Result:
        with short_lived(spark):
            return job(spark, *args, **kwargs)

    return wrapper


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write the DataFrame to scratch storage and read it back."""
    path = new_scratch_path(rows.sparkSession, "step")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize the DataFrame and return it along with aggregate metrics over all rows.

    Metrics are collected during the write, so they need no extra pass and retried tasks are counted only once.
    """
    observation = Observation()
    materialized_df = materialize(
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return materialized_df, observation.get


def get_app_scratch_dir(spark: SparkSession) -> str:
    """Get or create the application's scratch directory, which is deleted when the application exits."""
    app_id = spark.sparkContext.applicationId
    shared_dir = _shared_folder(spark)
    if (app_id, shared_dir) not in _app_scratch_dirs:
        path = f"{shared_dir}/wagelens-{app_id}-{uuid.uuid4().hex}"
        fs, scratch_dir = folders.get_fs_and_path(spark, path)
        fs.mkdirs(scratch_dir)
        fs.deleteOnExit(scratch_dir)
        if fs.getScheme() == "file" and not _runs_in_one_process(spark):
            _require_shared_storage(spark, path)
        _app_scratch_dirs[app_id, shared_dir] = path
    return _app_scratch_dirs[app_id, shared_dir]


def _shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONF_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if _runs_in_one_process(spark):
        return f"file://{Path(tempfile.gettempdir()).as_posix()}"
    raise UnsafeLocationError(
        f"set {CHECKPOINT_DIR_CONF_KEY} to a folder that every executor can reach"
    )


def _runs_in_one_process(spark: SparkSession) -> bool:
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def _require_shared_storage(spark: SparkSession, folder: str) -> None:
    """Verify that the directory is on a shared mount, since node-local storage would cause silent data loss."""
    n_tasks = spark.sparkContext.defaultParallelism
    probe_path = f"{folder}/probe"
    spark.range(n_tasks, numPartitions=n_tasks).write.parquet(probe_path)
    if (
        sum(name.startswith("part-") for name in folders.children(spark, probe_path))
        < n_tasks
    ):
        raise UnsafeLocationError(
            f"{CHECKPOINT_DIR_CONF_KEY} names a folder that the executors do not share"
        )

"""Intermediate results, written to shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from wardlight.files import ManagedDirectory
from wardlight.session import is_local

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_scratch_folders: ContextVar[list[ManagedDirectory]] = ContextVar("scratch_folders")


@cache
def _get_local_root() -> str:
    return f"file:{tempfile.mkdtemp(prefix='wardlight-')}"


def _get_shared_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get(_CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if not is_local(spark):
        raise RuntimeError(
            f"set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    return _get_local_root()


def scratch_path(spark: SparkSession, name: str) -> str:
    """An unused path that ends in `name`, inside a new folder under `spark.checkpoint.dir`."""
    directory = ManagedDirectory(spark, _get_shared_root(spark), "wardlight")
    _scratch_folders.get([]).append(directory)
    return f"{directory.path}/{name}"


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch directories created inside the `with` block on exit.

    Lazy results may still depend on those directories, so write or collect them inside the block.
    """
    directories: list[ManagedDirectory] = []
    token = _scratch_folders.set(directories)
    try:
        yield
    finally:
        _scratch_folders.reset(token)
        for directory in directories:
            directory.remove()


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write `rows` to a scratch Parquet table and return a DataFrame that reads it back.

    This truncates the lineage and gives Spark accurate size statistics for broadcast decisions.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, label)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, label: str, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize `rows` and also return metrics observed during the write, such as a convergence check."""
    observation = Observation()
    observed = rows.observe(
        observation, *(expr.alias(name) for name, expr in metrics.items())
    )
    return materialize(observed, label), observation.get


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of the `with` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()

"""Scratch storage in the cluster's shared checkpoint directory, where data survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from nightledger.sources.files import resolve_hadoop_path

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create a uniquely named directory that is deleted when the application exits."""
    scratch_dir = f"{_get_shared_dir(spark)}/{label}-{uuid.uuid4().hex}"
    file_system, hadoop_path = resolve_hadoop_path(spark, scratch_dir)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return scratch_dir


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a directory from :func:`create_scratch_dir` and delete it when the ``with`` block exits."""
    scratch_dir = create_scratch_dir(spark, label)
    try:
        yield scratch_dir
    finally:
        _delete_scratch_dir(spark, scratch_dir)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write the DataFrame to a scratch table and read it back.

    This truncates the lineage, freezes non-deterministic results, and gives the optimizer
    accurate size statistics.
    """
    return _write_and_read(df, create_scratch_dir(df.sparkSession, label))


@contextmanager
def materialized(df: DataFrame, label: str) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the data when the ``with`` block exits. Do not read it afterwards."""
    with temporary_folder(df.sparkSession, label) as scratch_dir:
        yield _write_and_read(df, scratch_dir)


class RollingTable:
    """A scratch table that is replaced on each iteration, so at most two versions are stored at a time."""

    def __init__(self, label: str) -> None:
        self._label, self._folder = label, None

    def replace(self, df: DataFrame) -> DataFrame:
        """Materialize ``df``, which may derive from the previous version, and then delete that version."""
        scratch_dir = create_scratch_dir(df.sparkSession, self._label)
        materialized_df = _write_and_read(df, scratch_dir)
        if self._folder:
            _delete_scratch_dir(df.sparkSession, self._folder)
        self._folder = scratch_dir
        return materialized_df


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for an iterative fit and unpersist it on exit. Lost partitions are recomputed from lineage."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def _write_and_read(df: DataFrame, scratch_dir: str) -> DataFrame:
    df.write.parquet(f"{scratch_dir}/rows")
    return df.sparkSession.read.schema(df.schema).parquet(f"{scratch_dir}/rows")


def _delete_scratch_dir(spark: SparkSession, scratch_dir: str) -> None:
    """Delete a directory created by :func:`create_scratch_dir` in this application."""
    file_system, hadoop_path = resolve_hadoop_path(spark, scratch_dir)
    file_system.delete(hadoop_path, True)
    file_system.cancelDeleteOnExit(hadoop_path)


def _get_shared_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
        )
    return Path(_get_local_temp_dir().name).as_uri()


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return the temporary directory shared by all tasks in local mode. It is deleted when Python exits."""
    return tempfile.TemporaryDirectory(
        prefix="nightledger-", ignore_cleanup_errors=True
    )

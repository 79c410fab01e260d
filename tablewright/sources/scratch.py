"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import logging
import re
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tablewright.sources.files import hadoop_path, validate_output_paths, save

# Staging directories created in the innermost ``temporary_staging`` block.
_staged_in_scope: ContextVar[list | None] = ContextVar("staged_here", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one in local mode only."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tablewright-"))
    return sc.getCheckpointDir()


def resolve_output_dir(
    spark: SparkSession, out_dir: str | None, data_dir: str | None = None
) -> str:
    """Return ``out_dir``, defaulting to a unique path under the checkpoint directory.

    Raises ValueError if it resolves to ``data_dir``, since input tables must not be modified.
    """
    if out_dir is None:
        out_dir = f"{get_checkpoint_dir(spark)}/tablewright-output/{uuid4().hex}"
        logging.getLogger(__name__).info(
            "No output folder was given; writing to %s", out_dir
        )
    elif data_dir is not None:
        validate_output_paths(spark, data_dir, [out_dir])
    return out_dir


def stage(rows: DataFrame) -> DataFrame:
    """Materialize rows to shared storage and return a DataFrame backed by the staged files.

    This truncates the lineage, tolerates executor loss and provides size statistics.
    The files are deleted when the enclosing :func:`temporary_staging` block or application exits.
    """
    return _stage(_staged_in_scope.get(), rows)


@contextmanager
def temporary_staging() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a staging scope whose staged tables are deleted on exit.

    Yields a function that stages a result in the outer scope so it outlives the block. This
    context manager can also decorate a job whose result is read from saved files.
    """
    outer_scope = _staged_in_scope.get()
    staged_dirs = []
    token = _staged_in_scope.set(staged_dirs)
    try:
        yield partial(_stage, outer_scope)
    finally:
        _staged_in_scope.reset(token)
        for fs, fs_path in staged_dirs:
            fs.delete(fs_path, True)
            fs.cancelDeleteOnExit(fs_path)


def _stage(owner: list | None, rows: DataFrame) -> DataFrame:
    staging_dir = (
        f"{get_checkpoint_dir(rows.sparkSession)}/tablewright-staging/{uuid4().hex}"
    )
    staged_df = save(rows, staging_dir)
    fs, fs_path = hadoop_path(rows.sparkSession, staging_dir)
    fs.deleteOnExit(fs_path)
    if owner is not None:
        owner.append((fs, fs_path))
    return staged_df

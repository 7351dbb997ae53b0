"""Intermediate tables in the cluster's shared checkpoint directory.

A DataFrame that is read several times, or that feeds the next iteration of a loop, is written as
Parquet. This truncates its lineage, survives executor loss, and gives the optimizer its true size.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial
from threading import Lock
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Observation, SparkSession

from corate.functions.scalars import aliased_columns
from corate.sources.filesystem import locate

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)
_application_folders: dict[tuple[str, str], str] = {}
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_active_writer_counts: WeakKeyDictionary[SparkSession, int] = WeakKeyDictionary()
_writers_lock = Lock()


def checkpoint_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may leave it unset."""
    context = spark.sparkContext
    active_dir = context.getCheckpointDir()
    root = spark.conf.get("spark.checkpoint.dir", None) or active_dir
    if not root:
        if context.master.split("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="corate-")
    if not active_dir:
        context.setCheckpointDir(root)
    return root.rstrip("/")


def new_output_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in the checkpoint directory for output that outlives the application."""
    return f"{checkpoint_root(spark)}/corate-{name}-{uuid.uuid4().hex}"


def scratch_path(spark: SparkSession) -> str:
    """Return a unique path that is deleted when the enclosing scope, or else the application, ends."""
    return f"{_scope_folder.get() or application_folder(spark)}/{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[..., DataFrame]]:
    """Delete the intermediate tables written inside the ``with`` block on exit.

    Yields a version of ``materialize`` for results that must outlive the block.
    """
    materialize_in_parent_scope = partial(copy_context().run, materialize)
    folder = new_output_path(spark, "scratch")
    filesystem, path = locate(spark, folder)
    filesystem.mkdirs(path)
    token = _scope_folder.set(folder)
    try:
        yield materialize_in_parent_scope
    finally:
        _scope_folder.reset(token)
        filesystem.delete(path, True)


def materialize(
    rows: DataFrame, session: SparkSession | None = None, **options: str
) -> DataFrame:
    """Write ``rows`` to Parquet and return a scan of the result, in ``session`` if one is given."""
    spark = session or rows.sparkSession
    path = scratch_path(spark)
    with _shuffle_cleanup_enabled(rows.sparkSession):
        rows.write.options(**options).parquet(path)
    table = spark.read.schema(rows.schema).parquet(path)
    _materialized_paths[table] = path
    return table


def materialize_with_metrics(
    rows: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and evaluate the named SQL aggregates over them in the same pass."""
    observation = Observation()
    return (
        materialize(rows.observe(observation, *aliased_columns(aggregates))),
        observation.get,
    )


def drop_materialized(*tables: DataFrame) -> None:
    """Delete the files of tables returned by ``materialize``, once a loop no longer needs them."""
    for table in tables:
        if table in _materialized_paths:
            filesystem, path = locate(
                table.sparkSession, _materialized_paths.pop(table)
            )
            filesystem.delete(path, True)


def application_folder(spark: SparkSession) -> str:
    """Return this application's scratch directory, which is deleted when the application exits."""
    key = (spark.sparkContext.applicationId, checkpoint_root(spark))
    if key not in _application_folders:
        folder = new_output_path(spark, "scratch")
        filesystem, path = locate(spark, folder)
        filesystem.mkdirs(path)
        filesystem.deleteOnExit(path)
        _application_folders[key] = folder
    return _application_folders[key]


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete a write's shuffle files when it finishes instead of at garbage collection.

    The setting stays on while any thread is writing. An explicit session setting is left unchanged.
    """
    with _writers_lock:
        owns_setting = (
            spark in _active_writer_counts
            or spark.conf.get(_SHUFFLE_CLEANUP_KEY, None) is None
        )
        if owns_setting:
            _active_writer_counts[spark] = _active_writer_counts.get(spark, 0) + 1
            spark.conf.set(_SHUFFLE_CLEANUP_KEY, True)
    try:
        yield
    finally:
        if owns_setting:
            with _writers_lock:
                _active_writer_counts[spark] -= 1
                if not _active_writer_counts[spark]:
                    del _active_writer_counts[spark]
                    spark.conf.unset(_SHUFFLE_CLEANUP_KEY)

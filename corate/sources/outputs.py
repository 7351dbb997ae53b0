"""Publish job outputs to a fixed path, replacing earlier runs without deleting any files.

Each run stages its output in the sibling directory ``_<name>-runs`` and moves it to the target path
only after the write completes. The previous output is archived in that directory, which Spark's
readers skip because of its leading underscore. A failed rerun therefore leaves the previous output
in place, and a successful one can be rolled back.
"""

import uuid
from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from corate.sources.filesystem import locate

# Marker file that distinguishes this library's outputs from user directories, which are never modified.
OUTPUT_MARKER = "_CORATE_OUTPUT"


def replace_output(
    spark: SparkSession, path: str, write_fn: Callable[[str], None]
) -> None:
    """Call ``write_fn`` on a new staging directory, then publish that directory at ``path``."""

    def to_hadoop_path(uri: str):
        return locate(spark, uri)[1]

    filesystem, target = locate(spark, path)
    target = filesystem.makeQualified(target)
    if filesystem.exists(target) and not filesystem.exists(
        to_hadoop_path(f"{target}/{OUTPUT_MARKER}")
    ):
        raise FileExistsError(f"{path} exists, and is not the output of an earlier run")
    run_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    run_prefix = f"{target.getParent()}/_{target.getName()}-runs/{run_id}"
    write_fn(f"{run_prefix}-new")
    filesystem.createNewFile(to_hadoop_path(f"{run_prefix}-new/{OUTPUT_MARKER}"))

    archive_moves = (
        [(target, to_hadoop_path(f"{run_prefix}-superseded"))]
        if filesystem.exists(target)
        else []
    )
    for source, destination in [
        *archive_moves,
        (to_hadoop_path(f"{run_prefix}-new"), target),
    ]:
        if not filesystem.rename(source, destination):
            raise OSError(f"could not move {source} to {destination}")


def replace_table(df: DataFrame, path: str, *partition_by: str) -> None:
    """Replace the output at ``path`` with ``df``, written as Parquet."""
    replace_output(df.sparkSession, path, df.write.partitionBy(*partition_by).parquet)

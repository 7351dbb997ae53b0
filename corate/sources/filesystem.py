"""Path helpers for any Hadoop file system configured in the Spark session."""

from collections.abc import Iterable
from typing import Any

from pyspark.sql import SparkSession


def locate(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def list_completed_folders(spark: SparkSession, parent_dir: str) -> list[str]:
    """Return the sorted names of the folders in ``parent_dir`` that have a ``_SUCCESS`` marker."""
    filesystem, marker_glob = locate(spark, f"{parent_dir}/*/_SUCCESS")
    markers = filesystem.globStatus(marker_glob) or []
    return sorted(marker.getPath().getParent().getName() for marker in markers)


def total_size_bytes(spark: SparkSession, folders: Iterable[str]) -> int:
    """Return the total size in bytes of all files under ``folders``."""
    locations = (locate(spark, folder) for folder in folders)
    return sum(
        filesystem.getContentSummary(path).getLength() for filesystem, path in locations
    )

"""Run NumPy and Arrow kernels on the executors over size-limited record batches."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import closing
from importlib.resources import files
from importlib.resources.abc import Traversable
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from corate.plans.scratch import application_folder
from corate.sources.filesystem import locate

# Spark limits batches by row count, but a kernel's memory usage scales with batch size in bytes.
BATCH_BYTES = 4 << 20

Columns = Mapping[str, Any]

_shipped_apps: set[str] = set()
_ship_lock = threading.Lock()


def map_batches(
    df: DataFrame, kernel: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``kernel`` to size-limited batches of ``df``. Its output must match ``schema``."""
    return map_partitions(
        df, lambda batches: map(kernel, split_batches(batches)), schema
    )


def map_partitions(
    df: DataFrame,
    kernel: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Like ``map_batches``, but for a kernel that keeps state across a partition's batches."""
    ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in kernel(batches):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return df.mapInArrow(run_kernel, schema)


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield non-empty batches of at most ``max_bytes`` (or a single row), preserving row order."""
    for batch in batches:
        if batch.num_rows > 1 and batch.nbytes > max_bytes:
            mid = batch.num_rows // 2
            yield from split_batches([batch.slice(0, mid), batch.slice(mid)], max_bytes)
        elif batch.num_rows:
            yield batch


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return each string as UTF-8 bytes, treating null as empty."""
    return texts.cast(pa.binary()).fill_null(b"").to_pylist()


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments of these lengths, plus the end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    bounds = offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def ship_library(spark: SparkSession) -> None:
    """Ship the library to the executors once per application, so they don't need it installed."""
    with _ship_lock:
        if spark.sparkContext.applicationId in _shipped_apps:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for name, source in _iter_module_sources(files("corate"), "corate"):
                archive.writestr(name, source)
        zip_path = f"{application_folder(spark)}/corate-modules.zip"
        filesystem, path = locate(spark, zip_path)
        with closing(filesystem.create(path)) as stream:
            stream.write(buffer.getvalue())
        spark.sparkContext.addPyFile(filesystem.makeQualified(path).toString())
        _shipped_apps.add(spark.sparkContext.applicationId)


def _iter_module_sources(
    package_dir: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in package_dir.iterdir():
        if entry.is_dir():
            yield from _iter_module_sources(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()

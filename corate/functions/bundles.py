"""Arrow kernels that pack many narrow numeric rows into a few compressed rows for shuffling.

A *bundle* is one row for one destination ``block``. Each of its other columns holds a whole array.
"""

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Serialize these functions with each task so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_BUFFERED_ROWS = 1_000_000

Arrays = dict[str, np.ndarray]
Batches = Iterable[pa.RecordBatch]


def bundle_schema(names: Iterable[str]) -> str:
    """Return the DDL schema for bundles with the given array names."""
    return ", ".join(["block int", *(f"{name} binary" for name in names)])


def make_bundle(block: int, arrays: Arrays) -> pa.RecordBatch:
    """Compress arrays into a single bundle. The arrays may differ in length."""
    columns = {
        name: [array.dtype.char.encode() + compress_array(array)]
        for name, array in arrays.items()
    }
    return pa.record_batch({"block": pa.array([block], pa.int32())} | columns)


def deal(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Partition rows into bundles by ``block``. The rows must not contain nulls."""
    for table in _coalesce_batches(batches):
        arrays = {name: table[name].to_numpy() for name in table.column_names}
        yield from bundle_by_block(arrays.pop("block"), arrays)


def bundle_by_block(blocks: np.ndarray, arrays: Arrays) -> Iterator[pa.RecordBatch]:
    """Yield one bundle per block, with rows sorted by the first array."""
    order = np.lexsort((next(iter(arrays.values())), blocks))
    for rows in np.split(order, find_run_starts(blocks[order]))[1:]:
        yield make_bundle(
            blocks[rows[0]], {name: array[rows] for name, array in arrays.items()}
        )


def unpack_bundles(bundles: pa.Table) -> Arrays:
    """Decompress the bundles and concatenate their arrays by column."""

    def decode_array(data: pa.Buffer) -> np.ndarray:
        return np.frombuffer(decompress_bytes(data[1:]), chr(data[0]))

    empty = [np.empty(0, np.int64)]
    return {
        name: np.concatenate(
            [decode_array(cell.as_buffer()) for cell in bundles[name]] or empty
        )
        for name in bundles.column_names[1:]
    }


def unpack_bundles_by_block(batches: Batches) -> Iterator[Arrays]:
    """Yield the unpacked arrays for each block in a partition."""
    if batches := list(batches):
        bundles = pa.Table.from_batches(batches)
        for block in pc.unique(bundles["block"]):
            yield unpack_bundles(bundles.filter(pc.equal(bundles["block"], block)))


def repeated(key: str, batches: Batches) -> Iterator[pa.RecordBatch]:
    """Unpack and yield rows whose ``key`` is duplicated within a block, with their group size."""
    for arrays in unpack_bundles_by_block(batches):
        _, groups, sizes = np.unique(
            arrays[key], return_inverse=True, return_counts=True
        )
        table = pa.table(arrays | {f"{key}_size": sizes[groups]})
        yield from table.filter(sizes[groups] > 1).to_batches(MAX_BUFFERED_ROWS)


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal rows."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return np.flatnonzero(is_run_start)


def compress_array(values: np.ndarray) -> bytes:
    """Compress a numeric array losslessly with zstd, byte-shuffling it to group similar bytes."""
    byte_planes = (
        np.frombuffer(values.tobytes(), np.uint8).reshape(-1, min(values.itemsize, 8)).T
    )
    header = np.array(byte_planes.shape, np.int64).tobytes()
    return header + pa.compress(byte_planes.tobytes(), "zstd", asbytes=True)


def decompress_bytes(data: pa.Buffer) -> bytes:
    """Restore the raw bytes of an array compressed by ``compress_array``."""
    shape = np.frombuffer(data, np.int64, 2)
    byte_planes = pa.decompress(data[shape.nbytes :], shape.prod(), "zstd")
    return np.frombuffer(byte_planes, np.uint8).reshape(shape).T.tobytes()


def _coalesce_batches(batches: Batches) -> Iterator[pa.Table]:
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += len(batch)
        if n_rows >= MAX_BUFFERED_ROWS:
            yield pa.Table.from_batches(buffer)
            buffer, n_rows = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)

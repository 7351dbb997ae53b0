"""Arrow kernels that ``operators.overlap`` uses to compare sparse vectors block by block.

A *list* holds all entries for one value of the ``owner`` column, either id or feature. A block
receives each list it needs once, giving it a submatrix with all the entries for its pairs.
"""

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from corate.functions.bundles import (
    Arrays,
    Batches,
    make_bundle,
    unpack_bundles_by_block,
    find_run_starts,
)

# Serialize these functions with each task so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Metadata arrays that follow the entry columns in a bundle.
LIST_ARRAYS = ("lengths", "is_local", "askers", "targets")
PAIRS_PER_BATCH = 1 << 17


def send_lists(owner: str, onward: bool, batches: Batches) -> Iterator[pa.RecordBatch]:
    """Bundle each list for every ``block`` referenced by its entries or requests.

    A negative block means no destination. If ``onward`` is set, only the suffix starting at the
    first entry for the block is sent.
    """
    if not (batches := list(batches)):
        return
    sort_keys = dict.fromkeys([owner, "is_request", "id", "feature"], "ascending")
    table = (
        pa.Table.from_batches(batches).combine_chunks().sort_by(list(sort_keys.items()))
    )
    columns = {name: table[name].to_numpy() for name in table.column_names}
    is_request = columns.pop("is_request")
    blocks = columns.pop("block")
    starts = find_run_starts(columns[owner])
    list_ids = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(table)))
    stops = starts + np.bincount(list_ids[~is_request], minlength=len(starts))

    routed_rows = np.flatnonzero(blocks >= 0)
    routed_rows = routed_rows[np.argsort(blocks[routed_rows], kind="stable")]
    for rows in np.split(routed_rows, find_run_starts(blocks[routed_rows]))[1:]:
        block = blocks[rows[0]]
        first_rows = rows[find_run_starts(list_ids[rows])]
        offsets = first_rows if onward else starts[list_ids[first_rows]]
        lengths = stops[list_ids[first_rows]] - offsets
        (_, entry_rows), request_rows = (
            _expand_spans(offsets, lengths),
            rows[is_request[rows]],
        )
        entries = {
            name: values[offsets if _is_constant_per_list(owner, name) else entry_rows]
            for name, values in columns.items()
        }
        metadata = (
            lengths,
            blocks[entry_rows] == block,
            columns["id"][request_rows],
            columns["feature"][request_rows],
        )
        yield make_bundle(block, entries | dict(zip(LIST_ARRAYS, metadata)))


def all_pairs(carried: Sequence[str], batches: Batches) -> Iterator[pa.RecordBatch]:
    """Yield overlap statistics between a block's local ids and every id in their feature lists."""
    for arrays in unpack_bundles_by_block(batches):
        entries = _entries(arrays, "feature")
        lengths = arrays["lengths"]
        ids = entries["id"]
        starts = np.cumsum(lengths) - lengths
        local_idx = np.flatnonzero(arrays["is_local"])
        local_idx = local_idx[np.argsort(ids[local_idx], kind="stable")]
        list_ids = np.searchsorted(starts, local_idx, "right") - 1
        bounds = np.append(find_run_starts(ids[local_idx]), len(local_idx))
        for chunk in _iter_batch_slices(
            np.add.reduceat(lengths[list_ids], bounds[:-1])
        ):
            span = slice(bounds[chunk.start], bounds[chunk.stop])
            entry_idx, right = _expand_spans(
                starts[list_ids[span]], lengths[list_ids[span]]
            )
            left = local_idx[span][entry_idx]
            order = np.lexsort((ids[right], ids[left]))
            left, right = left[order], right[order]
            pair_starts = find_run_starts(ids[left], ids[right])
            yield pa.record_batch(
                _aggregate_overlaps(entries, carried, left, right, pair_starts)
            )


def asked_pairs(
    owner: str, carried: Sequence[str], batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Yield overlap statistics between each query id and the vectors containing its ``target``.

    Each row includes the neighbouring vector's value for the target feature.
    """
    for arrays in unpack_bundles_by_block(batches):
        entries = _entries(arrays, owner)
        features, columns = np.unique(entries["feature"], return_inverse=True)
        ids, rows = np.unique(entries["id"], return_inverse=True)
        matrix = _BlockEntries(rows, columns, len(features))

        is_known = np.isin(arrays["askers"], ids) & np.isin(arrays["targets"], features)
        query_rows = np.searchsorted(ids, arrays["askers"][is_known])
        targets = np.searchsorted(features, arrays["targets"][is_known])
        feature_order = np.argsort(columns)
        counts = np.bincount(columns)
        starts = (np.cumsum(counts) - counts)[targets]
        n_candidates = counts[targets]
        for chunk in _iter_batch_slices(n_candidates):
            request_idx, positions = _expand_spans(starts[chunk], n_candidates[chunk])
            candidates = feature_order[positions]
            for pair_idx, left, right in matrix.shared(
                query_rows[chunk][request_idx], rows[candidates]
            ):
                pair_starts = find_run_starts(pair_idx)
                matched = candidates[pair_idx[pair_starts]]
                target_values = {
                    "target": entries["feature"][matched],
                    "value_2": entries["value"][matched],
                }
                yield pa.record_batch(
                    _aggregate_overlaps(entries, carried, left, right, pair_starts)
                    | target_values
                )


class _BlockEntries:
    """A sparse index of a block's entries, sorted by row and column."""

    def __init__(self, rows: np.ndarray, columns: np.ndarray, width: int) -> None:
        keys = rows * width + columns
        self.width, self.order = width, np.argsort(keys)
        self.keys = keys[self.order]
        self.lengths = np.bincount(rows)
        self.starts = np.cumsum(self.lengths) - self.lengths

    def shared(
        self, left: np.ndarray, right: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Intersect row pairs, yielding the pair index and both entry indices per shared column."""
        left_is_shorter = self.lengths[left] <= self.lengths[right]
        shorter = np.where(left_is_shorter, left, right)
        key_offsets = (left + right - 2 * shorter) * self.width
        for chunk in _iter_batch_slices(self.lengths[shorter]):
            pair_idx, probe_idx = _expand_spans(
                self.starts[shorter[chunk]], self.lengths[shorter[chunk]]
            )
            lookup_keys = self.keys[probe_idx] + key_offsets[chunk][pair_idx]
            match_idx = np.searchsorted(self.keys[:-1], lookup_keys)
            is_match = self.keys[match_idx] == lookup_keys
            pair_idx = pair_idx[is_match] + chunk.start
            entry_idx = self.order[np.array([probe_idx[is_match], match_idx[is_match]])]
            yield pair_idx, *np.where(
                left_is_shorter[pair_idx], entry_idx, entry_idx[::-1]
            )


def _aggregate_overlaps(
    entries: Arrays,
    carried: Sequence[str],
    left: np.ndarray,
    right: np.ndarray,
    pair_starts: np.ndarray,
) -> Arrays:
    """Sum the moments of entries ``left`` and ``right`` over runs starting at ``pair_starts``."""
    pair_columns = {
        f"{name}_{suffix}": entries[name][entry_idx[pair_starts]]
        for name in ("id", *carried)
        for suffix, entry_idx in ((1, left), (2, right))
    }
    a = entries["value"][left]
    b = entries["value"][right]
    terms = {"sum_1": a, "sum_2": b, "sum_11": a * a, "sum_22": b * b, "sum_12": a * b}
    sums = {name: np.add.reduceat(term, pair_starts) for name, term in terms.items()}
    return pair_columns | {"n_common": np.diff(pair_starts, append=len(left))} | sums


def _entries(arrays: Arrays, owner: str) -> Arrays:
    return {
        name: (
            np.repeat(values, arrays["lengths"])
            if _is_constant_per_list(owner, name)
            else values
        )
        for name, values in arrays.items()
        if name not in LIST_ARRAYS
    }


def _is_constant_per_list(owner: str, column: str) -> bool:
    """Return whether the column is constant within a list, so it can be sent once per list."""
    return column == owner or (owner == "id" and column not in ("feature", "value"))


def _expand_spans(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the span index and absolute position of every element in the given spans."""
    span_ids = np.repeat(np.arange(len(lengths)), lengths)
    return span_ids, (starts + lengths - np.cumsum(lengths))[span_ids] + np.arange(
        len(span_ids)
    )


def _iter_batch_slices(lengths: np.ndarray) -> Iterator[slice]:
    """Batch spans up to a total length of ``PAIRS_PER_BATCH``. A longer span gets its own batch."""
    ends, start = np.cumsum(lengths), 0
    while start < len(lengths):
        limit = ends[start] - lengths[start] + PAIRS_PER_BATCH
        stop = max(int(np.searchsorted(ends, limit, "right")), start + 1)
        yield slice(start, stop)
        start = stop

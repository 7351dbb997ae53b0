"""Arrow kernels that ``operators.als`` uses to solve factor vectors block by block.

The codes of each axis are partitioned modulo the block count. Blocks exchange arrays as
*messages*: rows tagged with a destination ``block``, a ``kind`` and a ``part`` number within that
kind. Sender and receiver both sort vectors by code, so the codes do not need to be shuffled. Blocks
with the same number on both axes are co-located in one partition.
"""

import sys
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from corate.functions.bundles import (
    bundle_schema,
    bundle_by_block,
    compress_array,
    decompress_bytes,
    unpack_bundles,
)

# Serialize these functions with each task so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MESSAGES_SCHEMA = "block int, kind string, part int, data binary"
RATINGS_SCHEMA = bundle_schema(["own", "other", "stars", "split"])
ERRORS_SCHEMA = "round_no int, split int, n bigint, squares double, lengths double"
IDS_PER_BATCH = 4096
# Labels fit in 31 bits. A label collision only puts two communities in the same block.
MAX_LABEL_SIZE = 2000
LABELS_PER_SIZE = 1_000_003
NO_LABEL = 0

_MESSAGES_ARROW_SCHEMA = pa.schema(
    {"block": "int32", "kind": "string", "part": "int32", "data": "binary"}
)

Message = tuple[int, str, int, np.ndarray]


class Side(NamedTuple):
    """Block partitioning for one axis of the ratings matrix.

    ``hot`` and ``other_hot`` are the sorted hot-key codes of this axis and the other axis. Each
    rating belongs to one of ``n_splits`` splits: the first for training, the rest for evaluation.
    """

    axis: str
    n_blocks: int
    hot: np.ndarray
    other_hot: np.ndarray
    n_splits: int = 1

    def within(self, codes: np.ndarray, block: int) -> np.ndarray:
        """Return the ``codes`` that belong to ``block``."""
        return codes[codes % self.n_blocks == block]

    def recoded(self) -> "Side":
        """Return a copy re-encoded to match ``reassign_codes``. Hot ids stay in their blocks."""
        n = self.n_blocks
        hot, other_hot = (codes * n + codes % n for codes in (self.hot, self.other_hot))
        return self._replace(hot=hot, other_hot=other_hot)


class PartitionPlan(NamedTuple):
    """Shard counts (``pieces``) for large communities and blocks (``homes``) for linked ones.

    Both are keyed by label. Any other community is assigned to one block by hashing its label.
    """

    pieces: dict[int, int]
    homes: dict[int, int]


def hold(block: int, pairs: Iterable[tuple]) -> list[tuple]:
    """Collect the (block, message) pairs from ``build_block_layout`` into one layout table."""
    return [(block, _rows_to_table(message for _, message in pairs))]


def in_block(kernel: Callable, block: int, pairs: Iterable[tuple]) -> list[tuple]:
    """Run ``kernel`` on a block's layout and incoming messages. Key the output by that block."""
    items = [
        item for _, item in pairs if isinstance(item, pa.Table) or item[0] == block
    ]
    (layout,) = (item for item in items if isinstance(item, pa.Table))
    inbox = _rows_to_table(item for item in items if item is not layout)
    result = kernel(layout, inbox) if len(layout) else forward_retained_factors(inbox)
    return [(block, row) for row in zip(*result.to_pydict().values())]


def build_block_layout(side: Side, block: int, ratings: pa.Table) -> pa.Table:
    """Index a block's bundled ratings for solving and routing its factor vectors.

    A rating between a non-hot id and a hot id is stored only in the non-hot id's block.
    """
    arrays = unpack_bundles(ratings.drop_null())
    columns = [arrays[name] for name in ("own", "split", "other", "stars")]
    order = np.lexsort(columns[::-1])
    own, split, other, stars = (column[order] for column in columns)
    hot = side.within(side.hot, block)
    codes = np.union1d(own, hot)
    rows = np.searchsorted(codes, own).astype(np.int32)
    peers = other % side.n_blocks
    is_preaggregated = np.isin(other, side.other_hot) & ~np.isin(own, hot)
    slots = np.empty(len(own), np.int32)
    n_slots = 0
    messages = []
    for peer in range(side.n_blocks):
        peer_idx = np.flatnonzero(peers == peer)
        peer_hot = side.within(side.other_hot, peer)
        peer_codes, inverse = np.unique(
            np.append(other[peer_idx], peer_hot), return_inverse=True
        )
        slots[peer_idx] = n_slots + inverse[: len(peer_idx)]
        n_slots += len(peer_codes)
        sent = np.union1d(
            rows[peer_idx[~is_preaggregated[peer_idx]]], np.searchsorted(codes, hot)
        )
        agg_idx = peer_idx[is_preaggregated[peer_idx]]
        groups = (
            np.searchsorted(peer_hot, other[agg_idx]) * side.n_splits + split[agg_idx]
        )
        messages += [
            (block, "sent", peer, sent.astype(np.int32)),
            (block, "hot_rows", peer, rows[agg_idx]),
            (block, "hot_owners", peer, groups),
            (block, "hot_stars", peer, stars[agg_idx]),
        ]
    bounds = np.searchsorted(
        rows * side.n_splits + split, range(len(codes) * side.n_splits + 1)
    )
    arrays = {"codes": codes, "bounds": bounds, "slots": slots, "stars": stars}
    return _serialize_messages(
        messages + [(block, kind, 0, values) for kind, values in arrays.items()]
    )


def start(
    side: Side, rank: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Convert (code, factors) rows to retained-factor messages, routed to blocks by code."""
    for batch in batches:
        records = np.empty(len(batch), _factor_record_dtype(rank))
        records["code"] = batch["code"].to_numpy()
        records["factors"] = batch["factors"].flatten().to_numpy().reshape(-1, rank)
        blocks = records["code"] % side.n_blocks
        messages = [
            (block, side.axis, 0, records[blocks == block])
            for block in np.unique(blocks)
        ]
        yield from _serialize_messages(messages).to_batches()


def resume(side: Side, rank: int, layout: pa.Table, inbox: pa.Table) -> pa.Table:
    """Build the messages for the other axis from a block's retained factors."""
    retained, remaining = _split_retained_factors(side, rank, inbox)
    return _append_retained_factors(
        _build_outgoing_messages(
            side, _deserialize_messages(layout), retained["factors"]
        ),
        remaining,
    )


def solve(
    side: Side,
    rank: int,
    reg_param: float,
    layout: pa.Table,
    inbox: pa.Table,
    *,
    send: bool,
    keep: bool,
    measure_as: int | None = None,
) -> pa.Table:
    """Solve the regularized least-squares problem for each id in a block.

    ``send`` emits the factors to the other axis. ``keep`` retains them as messages whose kind is
    the axis name. Previously retained factors and ``errors`` messages are forwarded. If
    ``measure_as`` is set, the block's error statistics are emitted under that part number.
    """
    block = layout["block"][0].as_py()
    index = _deserialize_messages(layout)
    received = _deserialize_messages(inbox)
    codes, bounds = (
        np.frombuffer(index[kind, 0], np.int64) for kind in ("codes", "bounds")
    )
    slots = np.frombuffer(index["slots", 0], np.int32)
    stars = np.frombuffer(index["stars", 0])
    inputs = _joined(received, "vectors", np.float64).reshape(-1, rank)
    hot_idx = np.searchsorted(codes, side.within(side.hot, block))
    shape = (side.n_splits, rank + 1, rank + 2)
    hot_sums = np.zeros((len(hot_idx), *shape))
    if len(hot_idx):
        hot_sums += (
            _joined(received, "sums", np.float64)
            .reshape(-1, *hot_sums.shape)
            .sum(axis=0)
        )

    solved = np.empty(len(codes), _factor_record_dtype(rank))
    messages = []
    errors = []
    solved["code"] = codes
    for batch_start in range(0, len(codes), IDS_PER_BATCH):
        batch_stop = min(batch_start + IDS_PER_BATCH, len(codes))
        offsets = bounds[batch_start * side.n_splits : batch_stop * side.n_splits + 1]
        span = slice(offsets[0], offsets[-1])
        groups = _offsets_to_row_indices(offsets)
        sums = _compute_gram_matrices(
            groups, len(offsets) - 1, inputs.take(slots[span], axis=0), stars[span]
        )
        sums = sums.reshape(-1, *shape)
        in_batch = (batch_start <= hot_idx) & (hot_idx < batch_stop)
        sums[hot_idx[in_batch] - batch_start] += hot_sums[in_batch]
        gram, moments, counts = np.split(sums[:, 0, :rank], [rank, rank + 1], axis=2)
        factors = np.linalg.solve(gram + reg_param * counts * np.eye(rank), moments)[
            :, :, 0
        ]
        solved["factors"][batch_start:batch_stop] = factors
        if keep:
            messages.append(
                (block, side.axis, batch_start, solved[batch_start:batch_stop])
            )
        if measure_as is not None:
            errors.append(_compute_error_stats(sums, factors))
    if errors:
        messages.append((block, "errors", measure_as, np.sum(errors, axis=0)))
    if send:
        messages += _build_outgoing_messages(side, index, solved["factors"])
    return _append_retained_factors(messages, inbox)


def first_labels(side: Side, layout: pa.Table, inbox: pa.Table) -> pa.Table:
    """Send initial labels for label propagation. Non-hot ids with more ratings get higher ones."""
    index = _deserialize_messages(layout)
    codes, bounds = (
        np.frombuffer(index[kind, 0], np.int64) for kind in ("codes", "bounds")
    )
    n_ratings = np.diff(bounds[:: side.n_splits])
    labels = (
        np.minimum(n_ratings, MAX_LABEL_SIZE) * LABELS_PER_SIZE
        + codes % LABELS_PER_SIZE
    )
    labels[np.isin(codes, side.hot)] = NO_LABEL
    return _append_retained_factors(
        _replicate_values(side, index, labels.astype(np.int32)), inbox
    )


def vote(
    side: Side, layout: pa.Table, inbox: pa.Table, *, send: bool, keep: bool
) -> pa.Table:
    """Assign each id the most common label among its neighbours, taking the highest on ties.

    ``send`` and ``keep`` work as in ``solve``, with (label, rating count) as the retained vector.
    If ``send`` is false the labels are final, so the ``links`` between labels are retained too.
    """
    block = layout["block"][0].as_py()
    index = _deserialize_messages(layout)
    codes, bounds = (
        np.frombuffer(index[kind, 0], np.int64) for kind in ("codes", "bounds")
    )
    bounds = bounds[:: side.n_splits]
    slots = np.frombuffer(index["slots", 0], np.int32)
    neighbour_labels = _joined(_deserialize_messages(inbox), "vectors", np.int32)[slots]
    packed_keys = _offsets_to_row_indices(bounds) << 32 | neighbour_labels
    unique_keys, counts = np.unique(
        packed_keys[neighbour_labels != NO_LABEL], return_counts=True
    )
    best = np.full(len(codes), NO_LABEL, np.int64)
    np.maximum.at(best, unique_keys >> 32, counts << 32 | unique_keys & 0xFFFFFFFF)
    labels = best.astype(np.int32)
    if send:
        messages = list(_replicate_values(side, index, labels))
    else:
        messages = [
            (
                block,
                "links",
                0,
                _links(labels[_offsets_to_row_indices(bounds)], neighbour_labels),
            )
        ]
    if keep:
        records = np.empty(len(codes), _factor_record_dtype(2))
        records["code"], records["factors"] = codes, np.column_stack(
            [labels, np.diff(bounds)]
        )
        batch_starts = range(0, len(codes), IDS_PER_BATCH)
        messages += [
            (block, side.axis, i, records[i : i + IDS_PER_BATCH]) for i in batch_starts
        ]
    return _append_retained_factors(messages, inbox)


def reassign_codes(
    n_blocks: int, plan: PartitionPlan, codes: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Return order-preserving codes that map each label to its block or blocks in ``plan``.

    Unlabelled ids stay in their current block.
    """
    labels = labels.astype(np.int64)
    distinct, inverse = np.unique(labels, return_inverse=True)
    n_shards = np.array(
        [plan.pieces.get(label, 1) for label in distinct.tolist()], np.int64
    )[inverse]
    base_blocks = [
        plan.homes.get(label, label * 2_654_435_761 >> 24)
        for label in distinct.tolist()
    ]
    planned_blocks = np.array(base_blocks, np.int64)[inverse] + codes % n_shards
    target_blocks = np.where(labels == NO_LABEL, codes, planned_blocks)
    return codes * n_blocks + target_blocks % n_blocks


def announce(
    side: Side, plan: PartitionPlan, layout: pa.Table, inbox: pa.Table
) -> pa.Table:
    """Reassign a block's codes from its retained labels and send them to the other axis."""
    retained, remaining = _split_retained_factors(side, 2, inbox)
    codes = reassign_codes(
        side.n_blocks, plan, retained["code"], retained["factors"][:, 0]
    )
    return _append_retained_factors(
        _replicate_values(side, _deserialize_messages(layout), codes), remaining
    )


def move(
    side: Side, plan: PartitionPlan, layout: pa.Table, inbox: pa.Table
) -> pa.Table:
    """Bundle a block's ratings for repartitioning, using the reassigned codes of both axes."""
    index, (retained, remaining) = _deserialize_messages(
        layout
    ), _split_retained_factors(side, 2, inbox)
    rows, split = np.divmod(
        _offsets_to_row_indices(np.frombuffer(index["bounds", 0], np.int64)),
        side.n_splits,
    )
    if not len(rows):
        return _serialize_messages([])
    own = reassign_codes(
        side.n_blocks, plan, retained["code"], retained["factors"][:, 0]
    )[rows]
    other = _joined(_deserialize_messages(remaining), "vectors", np.int64)[
        np.frombuffer(index["slots", 0], np.int32)
    ]
    arrays = {
        "own": own,
        "other": other,
        "stars": np.frombuffer(index["stars", 0]),
        "split": split,
    }
    return pa.Table.from_batches(bundle_by_block(own % side.n_blocks, arrays))


def forward_retained_factors(inbox: pa.Table) -> pa.Table:
    """Return all messages except ``vectors`` and ``sums``. Empty blocks forward these too."""
    return inbox.filter(
        pc.invert(pc.is_in(inbox["kind"], pa.array(["vectors", "sums"])))
    )


def unpack(rank: int, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decode retained-factor messages into (code, factors) rows."""
    for batch in batches:
        for data in batch["data"]:
            records = np.frombuffer(
                _decompress_scalar(data), _factor_record_dtype(rank)
            )
            offsets = np.arange(len(records) + 1, dtype=np.int32) * rank
            factors = pa.ListArray.from_arrays(offsets, records["factors"].flatten())
            yield pa.record_batch({"code": records["code"].copy(), "factors": factors})


def unpack_errors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decode ``errors`` messages into rows matching ``ERRORS_SCHEMA``."""
    for batch in batches:
        for part, data in zip(batch["part"].to_pylist(), batch["data"]):
            counts, sq_errors, sq_norms = np.frombuffer(
                _decompress_scalar(data)
            ).reshape(3, -1)
            splits = np.arange(len(counts), dtype=np.int32)
            keys = {"round_no": np.full_like(splits, part), "split": splits}
            sums = {
                "n": counts.astype(np.int64),
                "squares": sq_errors,
                "lengths": sq_norms,
            }
            yield pa.record_batch(keys | sums)


def _links(own_labels: np.ndarray, other_labels: np.ndarray) -> np.ndarray:
    """Count the ratings between communities, as (lower label, [higher label, count]) records."""
    low = np.minimum(own_labels, other_labels).astype(np.int64)
    high = np.maximum(own_labels, other_labels)
    pairs, n = np.unique(
        (low << 32 | high)[(low != high) & (low != NO_LABEL)], return_counts=True
    )
    links = np.empty(len(pairs), _factor_record_dtype(2))
    links["code"], links["factors"] = pairs >> 32, np.column_stack(
        [pairs & 0xFFFFFFFF, n]
    )
    return links


def _replicate_values(side: Side, index: dict, values: np.ndarray) -> Iterator[Message]:
    """Yield one message per block of the other axis, with the values for the ids it needs."""
    part = _get_block_id(side, index)
    for peer in range(side.n_blocks):
        yield peer, "vectors", part, values[
            np.frombuffer(index["sent", peer], np.int32)
        ]


def _build_outgoing_messages(
    side: Side, index: dict, factors: np.ndarray
) -> Iterator[Message]:
    """Yield the factors and hot-id partial sums that each block of the other axis needs."""
    yield from _replicate_values(side, index, factors)
    part = _get_block_id(side, index)
    for peer in range(side.n_blocks):
        if n_hot := len(side.within(side.other_hot, peer)):
            groups = np.frombuffer(index["hot_owners", peer], np.int64)
            inputs = factors[np.frombuffer(index["hot_rows", peer], np.int32)]
            stars = np.frombuffer(index["hot_stars", peer])
            yield peer, "sums", part, _compute_gram_matrices(
                groups, n_hot * side.n_splits, inputs, stars
            )


def _compute_gram_matrices(
    groups: np.ndarray, n_groups: int, inputs: np.ndarray, stars: np.ndarray
) -> np.ndarray:
    """Compute each group's Gram matrix of inputs and stars, with its row count as a last column."""
    columns = [*np.ascontiguousarray(inputs.T), stars]
    sums = np.empty((len(columns), len(columns) + 1, n_groups))
    for i, j in zip(*np.triu_indices(len(columns))):
        sums[i, j] = sums[j, i] = np.bincount(groups, columns[i] * columns[j], n_groups)
    sums[:, -1] = np.bincount(groups, minlength=n_groups)
    return sums.transpose(2, 0, 1)


def _compute_error_stats(sums: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Return each split's rating count and its sums of squared errors and squared factor norms."""
    gram, counts = sums[..., :-1], sums[..., 0, -1]
    residual_coeffs = np.column_stack([factors, np.full(len(factors), -1.0)])
    sq_errors = np.einsum("ni,nsij,nj->s", residual_coeffs, gram, residual_coeffs)
    sq_norms = (
        np.einsum("nsii->s", gram[..., :-1, :-1]) + (factors**2).sum(axis=1) @ counts
    )
    return np.array([counts.sum(axis=0), np.maximum(sq_errors, 0), sq_norms])


def _offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def _get_block_id(side: Side, index: dict) -> int:
    return int(np.frombuffer(index["codes", 0], np.int64)[0] % side.n_blocks)


def _split_retained_factors(
    side: Side, rank: int, inbox: pa.Table
) -> tuple[np.ndarray, pa.Table]:
    """Return this side's retained factors, sorted by code, and the remaining messages."""
    is_own = pc.equal(inbox["kind"], side.axis)
    retained = np.frombuffer(
        b"".join(map(_decompress_scalar, inbox.filter(is_own)["data"])),
        _factor_record_dtype(rank),
    )
    return retained[np.argsort(retained["code"])], inbox.filter(pc.invert(is_own))


def _append_retained_factors(messages: Iterable[Message], inbox: pa.Table) -> pa.Table:
    result = _serialize_messages(messages)
    return pa.concat_tables(
        [result, forward_retained_factors(inbox).cast(result.schema)]
    )


def _factor_record_dtype(rank: int) -> np.dtype:
    return np.dtype([("code", np.int64), ("factors", np.float64, (rank,))])


def _deserialize_messages(messages: pa.Table) -> dict[tuple[str, int], bytes]:
    keys = zip(messages["kind"].to_pylist(), messages["part"].to_pylist())
    return {key: _decompress_scalar(data) for key, data in zip(keys, messages["data"])}


def _joined(messages: dict, kind: str, dtype: np.dtype) -> np.ndarray:
    keys = sorted(key for key in messages if key[0] == kind)
    return np.concatenate([np.frombuffer(messages[key], dtype) for key in keys])


def _serialize_messages(messages: Iterable[Message]) -> pa.Table:
    return _rows_to_table(
        (*header, compress_array(values)) for *header, values in messages
    )


def _rows_to_table(rows: Iterable[tuple]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(_MESSAGES_ARROW_SCHEMA.names, row)) for row in rows],
        _MESSAGES_ARROW_SCHEMA,
    )


def _decompress_scalar(data: pa.BinaryScalar) -> bytes:
    return decompress_bytes(data.as_buffer())

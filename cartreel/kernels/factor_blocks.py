"""User and item blocks for ALS: their stored matrix cells and their half-step computation.

Blocks store and exchange all data as *packets*, which pair ids with a raw array payload.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from enum import IntEnum, auto
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cartreel.kernels import layout
from cartreel.kernels.objectives import ONE, VALUE, VECTOR, Objective, compute_moments

PACKET_DDL = "block int, peer int, tag int, ids binary, payload binary, loss double"

_SCHEMA = pa.schema(
    dict.fromkeys(("block", "peer", "tag"), pa.int32())
    | {"ids": pa.binary(), "payload": pa.binary(), "loss": pa.float64()}
)
_CELL = np.dtype(
    [("other", "<i8"), ("weight", "<f8"), ("value", "<f8"), ("fold", "<i4")]
)
_EMPTY_IDS = np.zeros(0, np.int64)

# Ids are solved in one batch if their cell counts round up to the same power of this ratio.
_MAX_PADDING_RATIO = 1.3


class PacketType(IntEnum):
    """The content type of a packet. A block stores the first three types and receives the rest."""

    # Local ids and their cells, where ``other`` is an index into the vectors the block receives.
    CELLS = auto()
    # The peer's heavy (skewed) ids, with those of their cells whose ``other`` is a local id.
    GUESTS = auto()
    # Local ids whose vectors the peer needs.
    WANTS = auto()
    VECTORS = auto()
    MOMENTS = auto()
    GRAM = auto()
    # Weights, vectors and loss for a set of ids. Here ``peer`` identifies the side (user or item).
    RESULT = auto()
    # A solved block's results and routing data, bundled so that it can send its messages later.
    OUTBOX = auto()


class Packet(NamedTuple):
    block: int
    peer: int
    tag: int
    ids: np.ndarray
    payload: np.ndarray
    loss: float = 0.0


def packets_to_table(packets: Iterable[Packet]) -> pa.Table:
    """Build an Arrow table incrementally, so lazily generated packets are never all in memory."""
    rows, ids, payloads = [], bytearray(), bytearray()
    for packet in packets:
        ids += packet.ids.tobytes()
        payloads += packet.payload.tobytes()
        rows.append(packet._replace(ids=len(ids), payload=len(payloads)))
    columns = {name: [getattr(row, name) for row in rows] for name in _SCHEMA.names}
    for name, data in (("ids", ids), ("payload", payloads)):
        buffers = map(pa.py_buffer, (np.array([0, *columns[name]], np.int32), data))
        columns[name] = pa.Array.from_buffers(pa.binary(), len(rows), [None, *buffers])
    return pa.table(columns, schema=_SCHEMA)


def packets_from_table(
    table: pa.Table | pa.RecordBatch,
) -> dict[PacketType, list[Packet]]:
    """Decode packets, grouped by tag and sorted by peer. Each payload has one row per id."""
    packets = {tag: [] for tag in PacketType}
    chunks = map(layout.binary_bytes, filter(len, pa.table(table)["payload"].chunks))
    views = (
        data[start:stop]
        for data, offsets in chunks
        for start, stop in pairwise(offsets)
    )
    rows = zip(table.drop_columns("payload").to_pylist(), views)
    for row, data in sorted(rows, key=lambda pair: pair[0]["peer"]):
        ids, tag = np.frombuffer(row["ids"], np.int64), row["tag"]
        payload = data.view(
            _CELL if tag in (PacketType.CELLS, PacketType.GUESTS) else float
        )
        payload = payload.reshape(len(ids), -1) if len(ids) else payload
        packets[tag].append(
            Packet(row["block"], row["peer"], tag, ids, payload, row["loss"])
        )
    return packets


def _serialize_packets(packets: Iterable[Packet]) -> np.ndarray:
    """Serialize packets into one payload. Arrow pads streams to 8 bytes, so a float64 view is safe."""
    table = packets_to_table(packets)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write(table)
    return np.frombuffer(sink.getvalue())


def unpack_outbox(outbox: Packet) -> pa.Table:
    """Deserialize the packets in an outbox without copying them."""
    return pa.ipc.open_stream(pa.py_buffer(outbox.payload)).read_all()


def build_block_packets(cells: pa.Table, max_width: int) -> Iterator[Packet]:
    """Yield the packets that store a block's cells and request vectors from the opposite side.

    ``cells`` has the columns ``block, id, other, other_block, weight, value, fold``, plus a
    ``guest`` flag for cells that the block also stores on behalf of their ``other`` id.
    ``max_width`` is the length of the longest vector.
    """
    block = cells["block"][0].as_py()
    other_ids = layout.distinct(cells["other"])
    codes = pc.index_in(cells["other"], pa.array(other_ids)).to_numpy()
    other_blocks = np.zeros(len(other_ids), np.int32)
    packed = np.zeros(len(cells), _CELL)
    other_blocks[codes] = cells["other_block"].to_numpy()
    positions = layout.stable_argsort(layout.stable_argsort(other_blocks))
    batches = cells.to_batches()
    for batch, span in zip(batches, spans(map(len, batches))):
        packed["other"][span] = positions[codes[span]]
        for name in _CELL.names[1:]:
            packed[name][span] = batch[name].to_numpy()
    for ids, padded_cells in _padded_batches(cells["id"].to_numpy(), packed, max_width):
        yield Packet(block, block, PacketType.CELLS, ids, padded_cells)
    for other_block, indices in _group_indices(other_blocks):
        yield Packet(
            other_block, block, PacketType.WANTS, other_ids[indices], _EMPTY_IDS
        )

    guest_idx = np.flatnonzero(cells["guest"].to_numpy())
    packed["other"][guest_idx] = cells["id"].filter(cells["guest"]).to_numpy()
    for other_block, group in _group_indices(other_blocks[codes[guest_idx]]):
        for ids, padded_cells in _padded_batches(
            other_ids[codes[guest_idx[group]]], packed[guest_idx[group]], max_width
        ):
            yield Packet(block, other_block, PacketType.GUESTS, ids, padded_cells)


class FactorBlock:
    """A block of ids and their factor vectors, concatenated column-wise across objectives."""

    def __init__(self, stored: pa.Table, objectives: Sequence[Objective]) -> None:
        self._number = stored["block"][0].as_py()
        self._stored = packets_from_table(stored)
        local_packets = self._stored[PacketType.CELLS] + self._stored[PacketType.WANTS]
        self._ids = np.unique(
            np.concatenate([_EMPTY_IDS, *(packet.ids for packet in local_packets)])
        )
        self._objectives = objectives
        self._columns = spans(o.width for o in objectives)
        self._vectors = np.zeros((len(self._ids), self._columns[-1].stop))
        self._weights, self._losses = np.zeros((2, len(self._ids), len(objectives)))

    def start(self) -> None:
        self._vectors = np.hstack(
            [objective.start(self._ids) for objective in self._objectives]
        )

    def restore(self, results: Sequence[Packet]) -> None:
        """Restore the block's vectors from its result packets so they can be sent to peers."""
        sorted_results = sorted(results, key=lambda packet: packet.ids[0])
        n_objectives = len(self._objectives)
        self._ids = np.concatenate([packet.ids for packet in sorted_results])
        self._vectors = np.concatenate(
            [packet.payload[:, n_objectives:] for packet in sorted_results]
        )

    def solve(self, kind: str, messages: dict[PacketType, list[Packet]]) -> None:
        """Solve for each id's optimal vector over all its cells, including those in other blocks."""
        width = self._vectors.shape[1]
        other_vectors = [
            np.zeros((0, width)),
            *(p.payload.reshape(-1, width) for p in messages[PacketType.VECTORS]),
        ]
        gram = sum(
            (p.payload for p in messages[PacketType.GRAM]), np.zeros(width**2)
        ).reshape(width, width)
        sizes = [VECTOR + objective.width for objective in self._objectives]
        heavy_ids, remote_moments = sum_moments_by_id(
            messages[PacketType.MOMENTS], sum(size**2 for size in sizes)
        )
        for i, span in enumerate(spans(size**2 for size in sizes)):
            objective, cols = self._objectives[i], self._columns[i]
            moments = remote_moments[:, span].reshape(-1, sizes[i], sizes[i])
            lookup = _stack_rows([vectors[:, cols] for vectors in other_vectors])
            for _, _, _, ids, cells, _ in self._stored[PacketType.CELLS]:
                rows = _weighted(objective, lookup.take(cells["other"], axis=0), cells)
                weights = (rows[..., ONE] ** 2).sum(axis=1)
                self._adopt(
                    i, ids, weights, *objective.solve_rows(kind, rows, gram[cols, cols])
                )
                if len(heavy_ids):
                    is_heavy = np.isin(ids, heavy_ids)
                    moments[
                        np.searchsorted(heavy_ids, ids[is_heavy])
                    ] += compute_moments(rows[is_heavy])
            solution = objective.solve(kind, moments, gram[cols, cols])
            self._adopt(i, heavy_ids, moments[:, ONE, ONE], *solution)

    def mail(self, target_blocks: range) -> Iterator[Packet]:
        """Yield the messages that the opposite side's ``target_blocks`` need for their next half-step."""
        vector_requests, guest_packets = (
            [packet for packet in self._stored[tag] if packet.peer in target_blocks]
            for tag in (PacketType.WANTS, PacketType.GUESTS)
        )
        for _, peer, _, ids, _, _ in vector_requests:
            yield Packet(
                peer,
                self._number,
                PacketType.VECTORS,
                _EMPTY_IDS,
                self._vectors[self._at(ids)],
            )
        lookups = [
            _stack_rows([self._vectors[:, cols]])
            for cols in self._columns
            if guest_packets
        ]
        for _, peer, _, ids, cells, _ in guest_packets:
            positions = self._at(cells["other"])
            weighted_rows = (
                _weighted(o, lookup[positions], cells)
                for o, lookup in zip(self._objectives, lookups)
            )
            moments = np.hstack(
                [compute_moments(rows).reshape(len(ids), -1) for rows in weighted_rows]
            )
            yield Packet(peer, self._number, PacketType.MOMENTS, ids, moments)
        if any(objective.needs_gram for objective in self._objectives):
            gram = compute_moments(self._vectors)
            yield from (
                Packet(b, self._number, PacketType.GRAM, _EMPTY_IDS, gram)
                for b in target_blocks
            )

    def results(self, side: int) -> Iterator[Packet]:
        payload = np.hstack([self._weights, self._vectors])
        for start, stop in layout.split_by_cost(
            np.full(len(payload), 8 * payload.shape[1])
        ):
            ids = self._ids[start:stop]
            loss = self._losses[start:stop].sum()
            yield Packet(
                self._number, side, PacketType.RESULT, ids, payload[start:stop], loss
            )

    def outbox(self, side: int) -> Packet:
        packets = [
            *self._stored[PacketType.WANTS],
            *self._stored[PacketType.GUESTS],
            *self.results(side),
        ]
        return Packet(
            self._number,
            side,
            PacketType.OUTBOX,
            _EMPTY_IDS,
            _serialize_packets(packets),
        )

    def _at(self, ids: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._ids, ids)

    def _adopt(
        self, objective_idx: int, ids: np.ndarray, *solution: np.ndarray | float
    ) -> None:
        rows = self._at(ids)
        cols = self._columns[objective_idx]
        (
            self._weights[rows, objective_idx],
            self._vectors[rows, cols],
            self._losses[rows, objective_idx],
        ) = solution


def sum_moments_by_id(
    packets: Sequence[Packet], size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct ids in the moment packets and the summed payload for each id."""
    ids = np.unique(np.concatenate([_EMPTY_IDS, *(packet.ids for packet in packets)]))
    sums = np.zeros((len(ids), size))
    for packet in packets:
        sums[np.searchsorted(ids, packet.ids)] += packet.payload
    return ids, sums


def spans(lengths: Iterable[int]) -> list[slice]:
    """Return the slice that each array occupies when arrays of these lengths are concatenated."""
    return [slice(*bounds) for bounds in pairwise(accumulate(lengths, initial=0))]


def _stack_rows(parts: Sequence[np.ndarray]) -> np.ndarray:
    rows = np.ones((sum(map(len, parts)), VECTOR + parts[0].shape[1]))
    np.concatenate(parts, out=rows[:, VECTOR:])
    return rows


def _weighted(objective: Objective, rows: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """Set normalized values and weight the rows in place. Padding and held-out cells get weight 0."""
    rows[..., VALUE] = (cells["value"] - objective.mean) / objective.unit
    weights = cells["weight"]
    if objective.held_out is not None:
        weights = weights * (cells["fold"] != objective.held_out)
    rows *= np.sqrt(weights)[..., None]
    return rows


def _group_indices(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Return each distinct key with the indices where it occurs, both in ascending order."""
    order = layout.stable_argsort(keys)
    unique_keys, starts = np.unique(keys[order], return_index=True)
    return zip(unique_keys.tolist(), np.split(order, starts[1:]))


def _padded_batches(
    owner_ids: np.ndarray, cells: np.ndarray, width: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of ids with similar cell counts, with their cells as a right-padded matrix."""
    order = layout.stable_argsort(owner_ids)
    starts = layout.run_starts(owner_ids[order])
    ids = owner_ids[order[starts]]
    counts = np.diff(starts, append=len(owner_ids))
    for _, bucket in _group_indices(
        np.ceil(np.log(counts) / np.log(_MAX_PADDING_RATIO)).astype(np.int64)
    ):
        offsets = np.arange(counts[bucket].max())
        size = VECTOR + width
        for start, stop in layout.split_by_cost(
            np.full(len(bucket), 2 * size * max(len(offsets), size))
        ):
            batch_idx = bucket[start:stop, None]
            is_valid = offsets < counts[batch_idx]
            padded_cells = cells.take(order[starts[batch_idx] + offsets * is_valid])
            padded_cells["weight"] *= is_valid
            yield ids[batch_idx[:, 0]], padded_cells

"""Tests for peak memory per block when fitting the rating model, using synthetic ratings."""

import numpy as np
import pyarrow as pa

from cartreel.kernels.factor_blocks import PacketType, build_block_packets
from tests.support import measure_peak_bytes


def test_build_block_packets_peak_memory_is_close_to_input_size():
    num_ratings, weight_sums = 600_000, []
    ids, other_ids = np.random.default_rng(0).integers(20_000, size=(2, num_ratings))
    columns = {
        "id": ids,
        "other": other_ids,
        "other_block": (other_ids % 7).astype(np.int32),
    }
    columns |= dict.fromkeys(["block", "fold"], np.zeros(num_ratings, np.int32))
    columns |= dict.fromkeys(["weight", "value"], np.ones(num_ratings)) | {
        "guest": other_ids == 0
    }
    ratings = pa.Table.from_batches(pa.table(columns).to_batches(10_000))
    rating_packets = (
        packet
        for packet in build_block_packets(ratings, 9)
        if packet.tag == PacketType.CELLS
    )
    peak_bytes = measure_peak_bytes(
        lambda: weight_sums.extend(
            packet.payload["weight"].sum() for packet in rating_packets
        )
    )
    assert sum(weight_sums) == num_ratings and peak_bytes < 1.5 * ratings.nbytes

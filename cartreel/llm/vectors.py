"""Group and normalize embeddings for cosine similarity within a single task."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from cartreel.llm.arrays import run_offsets
from cartreel.llm.corpus import Batches, rebatch_by_key

# The non-embedding columns of a group of rows, and the matrix of their L2-normalized embeddings.
Block = tuple[dict[str, np.ndarray], np.ndarray]


def group_by_dimension(batch: pa.RecordBatch) -> Iterator[Block]:
    """Yield one L2-normalized float64 block per ``embedding`` dimension in the batch."""
    dimensions = batch["embedding"].value_lengths().to_numpy()
    for dimension in np.unique(dimensions):
        rows = batch.filter(dimensions == dimension)
        matrix = (
            rows["embedding"]
            .flatten()
            .to_numpy()
            .astype(np.float64)
            .reshape(-1, dimension)
        )
        # Scale by the largest magnitude first so that squaring does not overflow or underflow.
        matrix /= np.abs(matrix).max(axis=1, keepdims=True)
        matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
        other_columns = [name for name in rows.column_names if name != "embedding"]
        yield {
            name: rows[name].to_numpy(zero_copy_only=False) for name in other_columns
        }, matrix


def group_by_cell(batches: Batches) -> Iterator[list[Block]]:
    """Yield lists of blocks, one block per complete cell. Batches must be sorted by ``cell``."""
    for batch in rebatch_by_key(batches, "cell"):
        for columns, matrix in group_by_dimension(batch):
            yield [
                (
                    {name: column[start:stop] for name, column in columns.items()},
                    matrix[start:stop],
                )
                for start, stop in pairwise(run_offsets(columns["cell"]))
            ]

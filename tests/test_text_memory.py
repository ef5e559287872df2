"""Text search processes each tile in chunks whose size is independent of the tile size."""

import tracemalloc

import numpy as np
import pyarrow as pa

from cartreel.kernels import layout
from cartreel.kernels.postings import SparseEntries, Scores, scores_above_threshold
from cartreel.operators import neighbors
from cartreel.operators.tiles import Tile


def test_tile_with_many_queries_streams_neighbor_lists_in_batches():
    num_films, k, batch_size = 40_000, 30, 1_000
    films = pa.table(
        {"catalog_id": np.arange(num_films), "row_no": np.arange(num_films)}
    )

    def generate_scores(_):
        for start in range(0, num_films, batch_size):
            rows, columns = np.divmod(np.arange(batch_size * (k + 1)), k + 1)
            yield Scores(start + rows, columns, 1 / (1 + columns))

    batches = list(neighbors._tile_top_k(Tile(films, films, generate_scores), k))
    neighbor_lists = pa.concat_tables(batches)
    assert max(map(len, batches)) < num_films / 2
    assert neighbor_lists["catalog_id"].to_pylist() == list(range(num_films))
    _, flat_neighbors = layout.flatten_lists(neighbor_lists["neighbors"])
    assert np.array_equal(
        flat_neighbors.field("neighbor_id"), np.tile(np.arange(k), num_films)
    )


def test_common_terms_in_long_texts_are_not_all_densified(monkeypatch):
    monkeypatch.setattr(layout, "STRIP_BUDGET", 50_000)
    rng = np.random.default_rng(0)
    num_docs = 400
    doc_length = 500
    term_ids = np.concatenate(
        [rng.permutation(25 * doc_length)[:doc_length] for _ in range(num_docs)]
    )
    entries = SparseEntries(
        np.arange(num_docs).repeat(doc_length),
        term_ids,
        np.full(len(term_ids), doc_length**-0.5),
    )
    tracemalloc.start()
    try:
        (scores,) = scores_above_threshold(
            entries.at(slice(doc_length)),
            entries,
            lambda _, num_rows: np.zeros(num_rows),
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    shared_term_counts = np.bincount(
        entries.rows, np.isin(term_ids, term_ids[:doc_length])
    )
    assert np.allclose(scores.values, shared_term_counts / doc_length)
    assert peak_bytes < 4 * sum(array.nbytes for array in entries)

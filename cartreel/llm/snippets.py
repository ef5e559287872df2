"""Match the text snippets within one task against snippets from earlier documents."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from cartreel.llm.arrays import (
    RaggedArray,
    run_start_mask,
    expand_counts,
    lengths_to_offsets,
    records,
    run_offsets,
    slice_by_budget,
)
from cartreel.llm.run_index import RunLengthIndex

SPAN_DTYPE = np.dtype([("row", "<i8"), ("start", "<u4"), ("stop", "<u4")])

# A snippet's location. Snippets are compared within a ``group``; ``order`` ranks their documents.
LOCATION_DTYPE = np.dtype(
    {
        "names": ["group", "order", "row", "start", "size", "reach"],
        "formats": ["<u8", "<i8", "<i8", "<u4", "<u4", "<u4"],
    }
)

_INDEX_BYTES = 1 << 19


@dataclass(frozen=True)
class Snippets:
    """Text snippets and their locations (``places``), searched for matches of ``length`` bytes.

    Any two snippets that share a window of that length must be in the same group.
    """

    places: np.ndarray
    texts: RaggedArray
    length: int

    def take(self, indices: np.ndarray) -> Snippets:
        return Snippets(
            self.places.take(indices), self.texts.take(indices), self.length
        )

    def single_windows(self) -> Snippets:
        """Explode into one snippet per window, using the window's hash as its group key."""
        snippet_idx, window_offsets = expand_counts(
            self.texts.lengths - self.length + 1
        )
        sizes = np.full(len(window_offsets), self.length)
        texts = RaggedArray.from_slices(
            self.texts.values, self.texts.offsets[snippet_idx] + window_offsets, sizes
        )
        locations = self.places.take(snippet_idx)
        locations["start"] += window_offsets.astype(np.uint32)
        locations["group"], locations["size"] = texts.hashes(), self.length
        return Snippets(locations, texts, self.length)

    def repeated_spans(self) -> np.ndarray:
        """Return all long matches against earlier documents as ``SPAN_DTYPE`` records."""
        merged, content_ids, is_duplicate = self._chain()
        return merged._spans(content_ids, is_duplicate)

    def settle_copies(self) -> tuple[np.ndarray, Snippets]:
        """Return the spans of exact duplicates of earlier documents' snippets, and all other snippets."""
        merged, content_ids, is_duplicate = self._chain()
        shared_idx = np.flatnonzero(
            np.bincount(content_ids, is_duplicate)[content_ids] > 0
        )
        spans = merged.take(shared_idx)._spans(
            content_ids[shared_idx], is_duplicate[shared_idx]
        )
        return spans, merged.take(np.flatnonzero(~is_duplicate))

    def _chain(self) -> tuple[Snippets, np.ndarray, np.ndarray]:
        """Sort by content and document, assign content ids, and flag duplicates in later documents.

        Identical snippets that follow each other within one window length, as in periodic text, are
        merged into one, whose ``reach`` records how much further its matches extend.
        """
        locations, (_, content_ids) = self.places, self.texts.distinct()
        order = np.lexsort(
            (locations["start"], locations["row"], locations["order"], content_ids)
        )
        starts = locations["start"][order].astype(np.int64)
        content_ids = content_ids[order]
        last_starts = starts + locations["reach"][order]
        is_boundary = run_start_mask(content_ids, locations["row"][order]) | (
            starts > np.roll(last_starts, 1) + self.length
        )
        merged = self.take(order[is_boundary])
        content_ids = content_ids[is_boundary]
        merged.places["reach"] = (
            np.maximum.reduceat(last_starts, np.flatnonzero(is_boundary))
            - starts[is_boundary]
        )
        ranks = merged.places["order"]
        return (
            merged,
            content_ids,
            ranks > ranks[run_start_mask(content_ids)][content_ids],
        )

    def _spans(self, content_ids: np.ndarray, is_duplicate: np.ndarray) -> np.ndarray:
        """Compute spans, probing each content once for its first document and once for all later ones."""
        bounds = run_offsets(content_ids, is_duplicate)
        matches = list(self.take(bounds[:-1])._matches(is_duplicate[bounds[:-1]]))
        probe_idx, starts, stops = np.concatenate(
            [np.zeros((3, 0), np.int64), *matches], axis=1
        )
        match_idx, member_offsets = expand_counts(np.diff(bounds)[probe_idx])
        locations = self.places.take(bounds[probe_idx][match_idx] + member_offsets)
        starts = locations["start"] + starts[match_idx]
        stops = locations["start"] + stops[match_idx]
        return records(
            SPAN_DTYPE,
            row=locations["row"],
            start=starts,
            stop=stops + locations["reach"],
        )

    def _matches(self, is_duplicate: np.ndarray) -> Iterator[np.ndarray]:
        """Yield stacked snippet indices, starts and stops of maximal matches of at least one window."""
        snippet_idx, collection_ids, is_probe = _split_index_and_probe(
            self.places, is_duplicate
        )
        bounds = run_offsets(collection_ids)
        indexed_bytes = lengths_to_offsets(
            (self.texts.lengths[snippet_idx] + 1) * ~is_probe
        )[bounds]
        for chunk in slice_by_budget(indexed_bytes, _INDEX_BYTES - 1):
            selection = slice(bounds[chunk.start], bounds[chunk.stop])
            chunk_snippets = snippet_idx[selection]
            probe_mask = is_probe[selection]
            local_ids = collection_ids[selection] - collection_ids[selection.start]
            index = RunLengthIndex(
                self.texts.take(chunk_snippets[~probe_mask]), local_ids[~probe_mask]
            )
            statistics = index.matching_statistics(
                self.texts.take(chunk_snippets[probe_mask]), local_ids[probe_mask]
            )
            lengths = statistics.values
            positions = np.flatnonzero(
                (lengths >= self.length) & (np.roll(lengths, 1) != lengths + 1)
            )
            pattern_idx = statistics.owner(positions)
            starts = positions - statistics.offsets[pattern_idx]
            yield np.stack(
                [
                    chunk_snippets[probe_mask][pattern_idx],
                    starts,
                    starts + lengths[positions],
                ]
            )


def _split_index_and_probe(
    locations: np.ndarray, is_duplicate: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Recursively bisect each group's documents; return snippet indices, collection ids and a probe mask.

    The later half of every collection probes an index of the earlier half, so each snippet is
    compared with all earlier documents, and no others, in a logarithmic number of searches. A
    snippet flagged in ``is_duplicate`` needs only one search, against the preceding snippet.
    """
    snippet_idx = np.lexsort((locations["order"], locations["group"]))
    snippet_idx = snippet_idx[~is_duplicate[snippet_idx]]
    group_ids = np.cumsum(run_start_mask(locations["group"][snippet_idx])) - 1
    doc_idx = np.cumsum(run_start_mask(group_ids, locations["order"][snippet_idx]))
    bounds = run_offsets(group_ids)
    ranks = doc_idx - doc_idx[bounds[:-1]][group_ids]
    max_ranks = ranks[bounds[1:] - 1][group_ids]
    levels = np.arange(int(ranks.max(initial=0)).bit_length())[:, None]
    level, paired_idx = np.nonzero(ranks >> levels | 1 <= max_ranks >> levels)
    half_ids = ranks[paired_idx] >> level
    duplicate_pairs = (np.flatnonzero(is_duplicate)[:, None] + [-1, 0]).ravel()
    is_collection_start = np.append(
        run_start_mask(level, group_ids[paired_idx], half_ids >> 1),
        ~is_duplicate[duplicate_pairs],
    )
    is_probe = np.append(half_ids & 1 == 1, is_duplicate[duplicate_pairs])
    return (
        np.append(snippet_idx[paired_idx], duplicate_pairs),
        np.cumsum(is_collection_start),
        is_probe,
    )

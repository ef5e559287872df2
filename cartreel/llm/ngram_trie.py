"""One shard of a trigram model, stored as an Elias-Fano trie (Pibiri and Venturini, 2017).

A trigram ``older context word`` is stored on the path ``context, word, older``, so a single
traversal finds both the bigram and the trigram. Probabilities use Dirichlet smoothing::

    P(word | context)       = (c(context word) + a * P(word)) / (c(context) + a)
    P(word | older context) = (c(older context word) + b * P(word | context))
                              / (c(older context) + b)

The count ``c(older context)`` lives in another shard. However, the second formula factors into the
back-off weight ``b / (c(older context) + b)`` and a term that does not need that count. Each bigram
therefore applies the weight in advance for the next word, and trigrams store their probability
without it (Heafield et al., 2012). A text's total score is unchanged, and no cross-shard lookups
are needed.

``P(word)`` is factored out in the same way, since a shard has no count for a rare word that never
followed one of its contexts. Every token of a text is a context exactly once, so its ``P`` is
applied there, where its count is known. Bigrams and trigrams store only their log ratio to it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from cartreel.kernels.layout import stable_argsort
from cartreel.llm.arrays import factorize, find_sorted, lengths_to_offsets, slices
from cartreel.llm.elias_fano import EliasFano, PackedInts

# Key of the boundary token, which marks both the start and the end of a text.
BOUNDARY = 0

# Quantization step for log10 probabilities, shared by all shards.
LOG10_STEP = 1 / 64

# Number of key bits used to distinguish the words adjacent to a given context.
NEIGHBOR_BITS = 40

_RARE_FLAG = np.uint64(1 << NEIGHBOR_BITS - 1)
_QUERIES_PER_STEP = 1 << 15


@dataclass(frozen=True)
class Smoothing:
    """Smoothing parameters that set the weight of the lower-order models.

    ``a`` is ``bigram_prior * sqrt(c(context))``, as frequent contexts have more distinct
    successors, and ``b`` is ``trigram_prior``. ``P(word)`` is the add-one unigram estimate.

    ``rare_share`` does not affect scores. Counts of words below that relative frequency are
    shuffled to the shards that need them; all other counts are broadcast.
    """

    bigram_prior: float = 40.0
    trigram_prior: float = 1000.0
    rare_share: float = 2.5e-7


class Lexicon:
    """Frequent words and their counts, broadcast to every task (at most ``1 / rare_share`` words).

    A frequent word's *key* is its rank, which is cheap to shuffle. A rare word's key is its hash.
    """

    def __init__(
        self, hashes: np.ndarray, counts: np.ndarray, tokens: int, types: int
    ) -> None:
        self.size = len(counts)
        self.hashes = hashes
        self.counts = counts
        self._ranks = np.argsort(hashes).astype(np.uint64)
        self._ascending = hashes[self._ranks]
        self._mass = tokens + types + 1

    def keys(self, hashes: np.ndarray) -> np.ndarray:
        positions = find_sorted(self._ascending, hashes)
        return np.where(positions >= 0, self._ranks[positions], hashes | _RARE_FLAG)

    def rank(self, keys: np.ndarray) -> np.ndarray:
        """Return the rank of each word, or ``size`` for rare words."""
        return np.minimum(keys, self.size).astype(np.int64)

    def count(self, keys: np.ndarray, rare_counts: np.ndarray) -> np.ndarray:
        """Return the count of each word, falling back to ``rare_counts`` for rare words."""
        ranks = self.rank(keys)
        return np.where(
            ranks < self.size, self.counts.take(ranks, mode="clip"), rare_counts
        )

    def add_one(self, counts: np.ndarray) -> np.ndarray:
        return (counts + 1) / self._mass

    def add_one_log10(self, counts: np.ndarray) -> np.ndarray:
        return np.log10(self.add_one(counts))


class HotBigrams:
    """Global counts of hot bigrams, which are split across shards and cannot be counted locally."""

    def __init__(self, pairs: np.ndarray, counts: np.ndarray) -> None:
        order = np.argsort(pairs)
        self._pairs = pairs[order]
        self._counts = np.append(counts[order], 0)

    @staticmethod
    def pair(context_ranks: np.ndarray, word_ranks: np.ndarray) -> np.ndarray:
        return context_ranks << 32 | word_ranks

    def count(self, context_ranks: np.ndarray, word_ranks: np.ndarray) -> np.ndarray:
        """Return the count of each bigram, or 0 if it is not hot."""
        return self._counts[
            find_sorted(self._pairs, self.pair(context_ranks, word_ranks))
        ]


def quantize(probabilities: np.ndarray) -> np.ndarray:
    return np.rint(np.log10(probabilities) / LOG10_STEP).astype(np.int64)


def build_trie(
    ngrams: np.ndarray, lexicon: Lexicon, hot_bigrams: HotBigrams, smoothing: Smoothing
) -> pa.RecordBatch:
    """Build the trie arrays from ``context, word, older, value`` records; ``value`` is a count.

    Each bigram that ends in a rare word needs a *metadata record*, which has ``value`` 0 and
    stores that word's count in ``older``. Duplicate metadata records are allowed.
    """
    weights, arrays = ngrams["value"], {}
    is_metadata = (weights == 0) & (ngrams["word"] >= lexicon.size)
    neighbors = np.concatenate([ngrams["word"], ngrams["older"][~is_metadata]]).view(
        np.int64
    )
    rare_idx = np.flatnonzero(neighbors >= lexicon.size)
    unique_idx, ranks = factorize(neighbors[rare_idx])
    arrays["rare_words"] = EliasFano.encode(neighbors[rare_idx[unique_idx]])
    neighbors[rare_idx] = lexicon.size + ranks
    (word_ids, older_ids), vocab_size = np.split(
        neighbors, [len(ngrams)]
    ), lexicon.size + len(unique_idx)

    arrays["contexts"] = contexts = np.unique(ngrams["context"])
    context_idx = np.searchsorted(contexts, ngrams["context"])
    local_counts = np.bincount(context_idx, weights, len(contexts)).astype(np.int64)
    arrays["rare_counts"] = PackedInts.encode(
        np.where(contexts < lexicon.size, 0, local_counts)
    )
    counts = lexicon.count(contexts, local_counts)
    alpha = smoothing.bigram_prior * np.sqrt(counts)

    unique_idx, bigram_idx = factorize(context_idx * vocab_size + word_ids)
    parents = context_idx[unique_idx]
    ids = word_ids[unique_idx]
    global_counts = hot_bigrams.count(
        lexicon.rank(contexts)[parents], lexicon.rank(ids)
    )
    bigram_counts = np.maximum(np.bincount(bigram_idx, weights), global_counts)
    rare_word_counts = np.zeros(len(ids), np.int64)
    rare_word_counts[bigram_idx[is_metadata]] = ngrams["older"][is_metadata]
    priors = lexicon.add_one(lexicon.count(ids, rare_word_counts))
    log_priors = quantize(priors)
    probs = (bigram_counts + alpha[parents] * priors) / (counts + alpha)[parents]
    backoffs = smoothing.trigram_prior / (
        smoothing.trigram_prior + bigram_counts * (ids != BOUNDARY)
    )
    arrays |= _TrieLevel.encode("bigram", parents, ids, quantize(probs) - log_priors)
    arrays["backoffs"] = PackedInts.encode(quantize(backoffs))

    # The first word of a text has no two-word history, so it keeps its bigram probability.
    count_scale = (contexts != BOUNDARY)[parents] / smoothing.trigram_prior
    bigram_idx = bigram_idx[~is_metadata]
    weights = weights[~is_metadata]
    unique_idx, trigram_idx = factorize(bigram_idx * vocab_size + older_ids)
    parents = bigram_idx[unique_idx]
    probs = probs[parents] + count_scale[parents] * np.bincount(trigram_idx, weights)
    lifts = quantize(probs) - log_priors[parents]
    arrays |= _TrieLevel.encode("trigram", parents, older_ids[unique_idx], lifts)
    return pa.record_batch(
        {
            name: pa.ListArray.from_arrays([0, len(array)], array)
            for name, array in arrays.items()
        }
    )


class NgramTrie:
    """Queries the arrays produced by ``build_trie`` without copying or decompressing them."""

    def __init__(
        self, batch: pa.RecordBatch, lexicon: Lexicon, smoothing: Smoothing
    ) -> None:
        arrays = {name: batch[name].values.to_numpy() for name in batch.column_names}
        self._lexicon = lexicon
        self._smoothing = smoothing
        self._rare_words = EliasFano(arrays["rare_words"])
        self._contexts = arrays["contexts"]
        self._rare_counts = PackedInts(arrays["rare_counts"])
        self._backoffs = PackedInts(arrays["backoffs"])
        self._bigrams = _TrieLevel("bigram", arrays)
        self._trigrams = _TrieLevel("trigram", arrays)
        self._unknown = lexicon.size + len(self._rare_words)

    def query(self, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each record's context count and its quantized contribution to the text's score."""
        nodes = find_sorted(self._contexts, ngrams["context"])
        matched_rows = np.flatnonzero(nodes >= 0)
        counts = np.zeros(len(ngrams), np.int64)
        counts[matched_rows] = self._rare_counts[nodes[matched_rows]]
        counts = self._lexicon.count(ngrams["context"], counts)
        prior = self._smoothing.bigram_prior
        word_ids = self._ids(ngrams["word"])
        older_ids = self._ids(ngrams["older"])
        scores = quantize(prior / (prior + np.sqrt(counts)))

        # Sort queries into trie order so that each chunk reads only a short range of every level.
        matched_rows = matched_rows[
            stable_argsort(
                nodes[matched_rows] * (self._unknown + 1) + word_ids[matched_rows]
            )
        ]
        for chunk in slices(len(matched_rows), _QUERIES_PER_STEP):
            rows = matched_rows[chunk]
            found, bigrams = self._bigrams.find(nodes[rows], word_ids[rows])
            rows = rows[found]
            longest_match_lifts = self._bigrams.lifts[bigrams]
            found, trigrams = self._trigrams.find(bigrams, older_ids[rows])
            longest_match_lifts[found] = self._trigrams.lifts[trigrams]
            scores[rows] = longest_match_lifts + self._backoffs[bigrams]
        return counts, scores + quantize(self._lexicon.add_one(counts))

    def _ids(self, keys: np.ndarray) -> np.ndarray:
        ids = keys.astype(np.int64)
        rare_idx = np.flatnonzero(ids >= self._lexicon.size)
        positions, found = self._rare_words.successor(ids[rare_idx])
        ids[rare_idx] = np.where(found, self._lexicon.size + positions, self._unknown)
        return ids


class _TrieLevel:
    """The nodes of one trie level and their *lifts*: quantized log ratios to ``P(word)``.

    Pointers delimit each parent's children. Child ids are offset by the last encoded value of the
    previous parent, which makes the whole level a single ascending sequence.
    """

    def __init__(self, name: str, arrays: dict[str, np.ndarray]) -> None:
        self._pointers = EliasFano(arrays[f"{name}_pointers"])
        self._ids = EliasFano(arrays[f"{name}_ids"])
        self.lifts = PackedInts(arrays[f"{name}_lifts"])

    @staticmethod
    def encode(
        name: str, parents: np.ndarray, ids: np.ndarray, lifts: np.ndarray
    ) -> dict[str, np.ndarray]:
        pointers = lengths_to_offsets(np.bincount(parents))
        deltas = np.diff(ids, prepend=0)
        deltas[pointers[:-1]] = ids[pointers[:-1]] + 1
        return {
            f"{name}_pointers": EliasFano.encode(pointers),
            f"{name}_ids": EliasFano.encode(lengths_to_offsets(deltas)),
            f"{name}_lifts": PackedInts.encode(lifts),
        }

    def find(
        self, parents: np.ndarray, ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return whether each parent has a child with the given id, and the matches' positions."""
        start, stop = self._pointers[np.stack([parents, parents + 1])]
        positions, is_exact = self._ids.successor(self._ids[start] + ids + 1)
        found = is_exact & (positions <= stop)
        return found, positions[found] - 1

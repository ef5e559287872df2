"""Count the n-grams of a corpus with the stripes pattern (Lin and Dyer, 2010).

The *stripe* of a prefix counts the words that follow it. Each task pre-aggregates stripes for its
own texts, so a prefix is shuffled once rather than once per following word, and partial stripes are
merged element-wise. The end of a text segment counts as an empty word, so a stripe's total equals
the number of occurrences of its prefix, and the total of the empty prefix is the word count. Each
stripe covers two n-gram lengths, through its total and its elements, so every other prefix length
is skipped.

To handle skew, the stripe of a hot prefix is split into *slices* by the hash of the next word. Each
slice is merged by a different task and holds exact counts for its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    lit,
    octet_length,
    split,
    url_encode,
)

from cartreel.kernels.layout import to_list_array
from cartreel.llm import parcels
from cartreel.llm.arrays import (
    RaggedArray,
    run_start_mask,
    sliding_uint64,
    factorize,
    find_sorted,
    lengths_to_offsets,
    records,
    splitmix64,
)
from cartreel.llm.corpus import Batches, settle, text_batches
from cartreel.llm.parcels import BucketRecords, OutgoingRecords, assign_buckets
from cartreel.llm.splitting import lower_ascii, lookup_byte_flags, extract_masked_runs
from cartreel.operators.joins import repartition_if_small
from cartreel.session import get_parallelism

# N-grams never span a phrase delimiter. Spaces and tabs only separate words.
_IS_PHRASE_DELIMITER = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
_IS_WORD_BYTE = ~_IS_PHRASE_DELIMITER & ~np.isin(np.arange(256), list(b" \t"))

# An element's payload is its word, preceded by the prefix for the first element of a stripe. Every
# word is serialized with a trailing space, and the end-of-segment marker is a lone space.
_ELEMENT_DTYPE = np.dtype(
    [("count", "<i8"), ("prefix_bytes", "<u4"), ("word_bytes", "<u4"), ("sliced", "?")]
)
_MERGED_SCHEMA = "key binary, total bigint, words array<binary>, counts array<bigint>"
_END_MARKER = RaggedArray.from_lists([[]], np.uint8)

# Bytes of text per batch, small enough for the working arrays to stay in the CPU cache.
_BATCH_BYTES = 2 << 20

# Hot prefixes are detected from a sample, which affects only partitioning, not the counts.
_SAMPLE_FRACTION = 0.01
_MAX_HOT_PREFIXES = 1 << 20

# A slice gets one element per this many bytes of a bucket's text, about a tenth of the bucket's load.
_BYTES_PER_SLICE_ELEMENT = 32


def count_stripes(
    docs: DataFrame,
    max_words: int = 3,
    min_count: int = 10,
    bucket_bytes: int = 4 << 20,
) -> DataFrame:
    """Return materialized stripes ``lang, prefix, total, extensions`` for n-grams up to ``max_words``.

    Prefixes are space-joined and have ``max_words - 1`` words, ``max_words - 3`` and so on, or none.
    ``extensions`` maps each word that follows at least ``min_count`` times to its count, and rarer
    prefixes may be omitted. A hot prefix has one row per slice; sum their totals for its count.
    ``bucket_bytes`` is the amount of input text per merge task and does not affect the counts.
    """
    spark = docs.sparkSession
    language = coalesce(col("lang").cast("string"), lit("und"))
    # URL-encode the language so that any value is safe as the first word of a stripe key.
    texts = docs.select(url_encode(language).alias("lang"), col("text").cast("string"))
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_buckets = max(total_bytes // bucket_bytes + 1, get_parallelism(spark))
    max_elements = total_bytes * max_words
    slice_size = max(
        bucket_bytes // _BYTES_PER_SLICE_ELEMENT, max_elements // _MAX_HOT_PREFIXES
    )
    hot_prefixes = spark.sparkContext.broadcast(
        _HotPrefixes.of(texts, max_words, slice_size + 1)
    )

    def partition_stripes(batches: Batches) -> Iterator[OutgoingRecords]:
        for stripes in _build_local_stripes(batches, max_words):
            yield stripes.to_mail(
                np.minimum(hot_prefixes.value.slices(stripes.keys), num_buckets),
                num_buckets,
            )

    def aggregate_bucket(arrived: BucketRecords) -> pa.RecordBatch:
        return _MergedStripes.of(arrived, min_count).to_rows(min_count)

    bucketed = parcels.map_to_buckets(
        repartition_if_small(texts), partition_stripes, num_buckets
    )
    merged = parcels.reduce_buckets(
        bucketed,
        _ELEMENT_DTYPE,
        aggregate_bucket,
        _MERGED_SCHEMA,
        combine=_merge_partial_stripes,
    )
    stripes = merged.withColumn(
        "key", split(col("key").cast("string"), " ", 2)
    ).selectExpr(
        "url_decode(key[0]) as lang",
        "rtrim(key[1]) as prefix",
        "total",
        "map_from_arrays(transform(words, word -> rtrim(string(word))), counts) as extensions",
    )
    return settle(stripes)


class _LocalStripes(NamedTuple):
    """Partial stripes for one batch and prefix length. Tokens include words and languages."""

    tokens: RaggedArray
    token_hashes: np.ndarray
    # Per prefix: a row of token ids and the hash of those tokens.
    prefixes: np.ndarray
    keys: np.ndarray
    # Per element, sorted by prefix and then word hash: prefix index, word id and count.
    owners: np.ndarray
    words: np.ndarray
    counts: np.ndarray

    def to_mail(self, slice_counts: np.ndarray, num_buckets: int) -> OutgoingRecords:
        """Serialize and bucket the elements, splitting prefixes into ``slice_counts`` word-hash ranges."""
        fanouts = slice_counts[self.owners]
        bucket_ids = assign_buckets(self.keys, num_buckets)[self.owners]
        hot_indices = np.flatnonzero(fanouts > 1)
        word_hashes = (self.token_hashes[self.words[hot_indices]] >> 32).astype(
            np.int64
        )
        bucket_ids[hot_indices] = (
            bucket_ids[hot_indices] + (word_hashes * fanouts[hot_indices] >> 32)
        ) % num_buckets

        is_stripe_start = run_start_mask(self.owners, bucket_ids)
        prefix_length = self.prefixes.shape[1]
        prefix_tokens = self.prefixes[self.owners[is_stripe_start]]
        offsets = lengths_to_offsets(is_stripe_start * prefix_length + 1)
        token_ids = np.empty(offsets[-1], np.int32)
        token_ids[offsets[1:] - 1] = self.words
        token_ids[offsets[:-1][is_stripe_start, None] + np.arange(prefix_length)] = (
            prefix_tokens
        )
        lengths = self.tokens.lengths.astype(np.uint32)
        elements = records(
            _ELEMENT_DTYPE, count=self.counts, word_bytes=lengths[self.words]
        )
        elements["prefix_bytes"][is_stripe_start] = sum(
            lengths[column] for column in prefix_tokens.T
        )
        elements["sliced"][hot_indices] = True
        return OutgoingRecords(
            elements, bucket_ids, self.tokens.take(token_ids).merge(offsets)
        )


def _build_local_stripes(batches: Batches, max_words: int) -> Iterator[_LocalStripes]:
    """Yield the partial stripes of each text batch, one prefix length at a time."""
    for rows, texts in text_batches(batches, _BATCH_BYTES):
        raw_words, word_starts = extract_masked_runs(
            lower_ascii(texts), lookup_byte_flags(texts, _IS_WORD_BYTE)
        )
        if not len(raw_words):
            continue
        doc_offsets = np.searchsorted(word_starts, texts.offsets)
        segment_starts = np.searchsorted(
            word_starts, np.flatnonzero(lookup_byte_flags(texts, _IS_PHRASE_DELIMITER))
        )
        languages = RaggedArray.from_binary(rows["lang"])
        tokens, hashes, token_ids = _index_tokens_by_hash(
            RaggedArray.concatenate([_END_MARKER, languages, raw_words])
        )
        end_id = token_ids[0]
        word_ids = token_ids[1 + len(texts) :]
        next_word_ids = np.roll(word_ids, -1)
        next_word_ids[np.concatenate([doc_offsets, segment_starts]) - 1] = end_id

        first_indices, prefix_ids = factorize(token_ids[1 : 1 + len(texts)])
        prefixes = token_ids[1 + first_indices, None]
        prefix_ids = np.repeat(prefix_ids, np.diff(doc_offsets))
        keys = hashes[prefixes[:, 0]]
        positions = np.arange(len(word_ids))
        for remaining in reversed(range(max_words)):
            first_indices, element_ids = factorize(prefix_ids * len(tokens) + word_ids)
            element_prefixes = prefix_ids[first_indices]
            element_words = word_ids[first_indices]
            if len(word_ids) and (remaining % 2 == 0 or remaining == max_words - 1):
                counts = np.bincount(element_ids)
                yield _LocalStripes(
                    tokens,
                    hashes,
                    prefixes,
                    keys,
                    element_prefixes,
                    element_words,
                    counts,
                )
            if not remaining:
                break
            prefixes = np.column_stack([prefixes[element_prefixes], element_words])
            keys = splitmix64(keys)[element_prefixes] + hashes[element_words]
            can_extend = word_ids != end_id
            prefix_ids = element_ids[can_extend]
            positions = positions[can_extend]
            word_ids = next_word_ids[positions]
            positions = positions + 1


def _index_tokens_by_hash(
    tokens: RaggedArray,
) -> tuple[RaggedArray, np.ndarray, np.ndarray]:
    """Return the space-terminated distinct tokens, their sorted hashes, and each input token's id."""
    distinct, codes = tokens.distinct()
    hashes = distinct.hashes()
    order = np.argsort(hashes)
    ranks = np.empty(len(hashes), np.int32)
    ranks[order] = np.arange(len(hashes))
    return distinct.take(order).terminated(ord(" ")), hashes[order], ranks[codes]


class _MergedStripes(NamedTuple):
    """Distinct prefixes and words, with one count per (prefix, word) pair, sorted by prefix."""

    prefixes: RaggedArray
    sliced: np.ndarray
    vocabulary: RaggedArray
    owners: np.ndarray
    words: np.ndarray
    counts: np.ndarray

    @staticmethod
    def of(arrived: BucketRecords, min_total: int = 0) -> _MergedStripes:
        """Sum partial stripes element-wise, keeping all slices and stripes that may reach ``min_total``."""
        elements = arrived.records
        sizes = np.column_stack([elements["prefix_bytes"], elements["word_bytes"]])
        texts = RaggedArray.from_lengths(arrived.content, sizes.ravel())
        is_stripe_start = sizes[:, 0] > 0
        stripe_ids = np.cumsum(is_stripe_start) - 1
        prefix_indices = 2 * np.flatnonzero(is_stripe_start)
        is_sliced = elements["sliced"][is_stripe_start]
        totals = np.bincount(stripe_ids, elements["count"])

        # Most prefixes are rare. Prune them early, using the total per hash slot as an upper bound.
        slots = _hash_text_ends(texts, prefix_indices)
        is_candidate = is_sliced | (np.bincount(slots, totals)[slots] >= min_total)
        prefixes, prefix_ids = texts.take(prefix_indices[is_candidate]).distinct()
        is_sliced = np.bincount(prefix_ids, is_sliced[is_candidate]) > 0
        candidate_indices = np.flatnonzero(is_candidate[stripe_ids])
        prefix_ids = prefix_ids.astype(np.int64)[
            np.cumsum(is_stripe_start[candidate_indices]) - 1
        ]

        vocabulary, word_ids = texts.take(2 * candidate_indices + 1).distinct()
        first_indices, element_ids = factorize(prefix_ids * len(vocabulary) + word_ids)
        counts = np.bincount(element_ids, elements["count"][candidate_indices]).astype(
            np.int64
        )
        return _MergedStripes(
            prefixes,
            is_sliced,
            vocabulary,
            prefix_ids[first_indices],
            word_ids[first_indices],
            counts,
        )

    def to_rows(self, min_count: int) -> pa.RecordBatch:
        """Return the total and frequent words of each slice and each stripe reaching ``min_count``."""
        is_frequent_word = (self.counts >= min_count) & (self.vocabulary.lengths > 1)[
            self.words
        ]
        totals = np.bincount(self.owners, self.counts).astype(np.int64)
        prefix_ids = self.owners[is_frequent_word]
        words = (
            self.vocabulary.to_binary()
            .take(self.words[is_frequent_word])
            .cast(pa.binary())
        )
        columns = {
            "key": self.prefixes.to_binary(),
            "total": totals,
            "words": to_list_array(prefix_ids, words, len(totals)),
            "counts": to_list_array(
                prefix_ids, self.counts[is_frequent_word], len(totals)
            ),
        }
        return pa.record_batch(columns).filter(self.sliced | (totals >= min_count))


def _hash_text_ends(texts: RaggedArray, indices: np.ndarray) -> np.ndarray:
    """Hash the first and last 8 bytes of the selected non-empty texts into ``len(indices)`` slots."""
    windows, starts, stops = (
        sliding_uint64(texts.values),
        *texts.offsets[[indices, indices + 1]],
    )
    unused_bits = (8 * np.maximum(8 - (stops - starts), 0)).astype(np.uint64)
    head, tail = (
        windows[positions] << unused_bits
        for positions in (starts, np.maximum(stops - 8, starts))
    )
    return assign_buckets(splitmix64(head) + tail, len(indices))


def _merge_partial_stripes(arrived: BucketRecords) -> BucketRecords:
    """Combine partial stripes into one element per (prefix, word) pair."""
    prefixes, is_sliced, vocabulary, prefix_ids, word_ids, counts = _MergedStripes.of(
        arrived
    )
    prefix_indices = np.where(run_start_mask(prefix_ids), prefix_ids + 1, 0)
    text_indices = np.column_stack(
        [prefix_indices, word_ids + 1 + len(prefixes)]
    ).ravel()
    texts = RaggedArray.concatenate([_END_MARKER, prefixes, vocabulary]).take(
        text_indices
    )
    sizes = {"prefix_bytes": texts.lengths[0::2], "word_bytes": texts.lengths[1::2]}
    elements = records(
        _ELEMENT_DTYPE, count=counts, sliced=is_sliced[prefix_ids], **sizes
    )
    return BucketRecords(arrived.bucket, elements, texts.values)


@dataclass(frozen=True)
class _HotPrefixes:
    """Sorted hashes of the prefixes that need multiple slices, with the slice count for each."""

    keys: np.ndarray
    counts: np.ndarray

    @staticmethod
    def of(texts: DataFrame, max_words: int, slice_size: int) -> _HotPrefixes:
        compute_lengths = partial(_stripe_lengths, max_words=max_words)
        lengths = texts.sample(_SAMPLE_FRACTION, seed=0).mapInArrow(
            compute_lengths, "key bigint, elements bigint"
        )
        num_slices = ceil(F.sum("elements") / (_SAMPLE_FRACTION * slice_size)).alias(
            "slices"
        )
        hot_keys = (
            lengths.groupBy("key")
            .agg(num_slices)
            .filter("slices > 1")
            .toArrow()
            .sort_by("key")
        )
        return _HotPrefixes(hot_keys["key"].to_numpy(), hot_keys["slices"].to_numpy())

    def slices(self, hashes: np.ndarray) -> np.ndarray:
        return np.append(self.counts, 1)[find_sorted(self.keys, hashes.view(np.int64))]


def _stripe_lengths(batches: Batches, max_words: int) -> Batches:
    for stripes in _build_local_stripes(batches, max_words):
        prefix_ids, lengths = np.unique(stripes.owners, return_counts=True)
        yield pa.record_batch(
            {"key": stripes.keys[prefix_ids].view(np.int64), "elements": lengths}
        )

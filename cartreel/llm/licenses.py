"""Detect license notices in a corpus, including reworded or reordered ones.

The first pass computes the corpus frequency of each template word to define a global token order.
The second splits each text into overlapping blocks and runs a set containment join against the
templates (see ``set_join``). The templates are broadcast to avoid shuffling the texts.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    lit,
    size,
    sort_array,
)

from cartreel.kernels.layout import to_list_array
from cartreel.llm.arrays import RaggedArray, run_start_mask, expand_counts
from cartreel.llm.corpus import Batches, WorkerSingleton, map_texts, text_batches
from cartreel.llm.license_notices import NOTICES, LICENSE_PHRASES, LicenseTemplate
from cartreel.llm.set_join import PrefixIndex
from cartreel.llm.splitting import lower_ascii, extract_masked_runs
from cartreel.operators.joins import repartition_if_small

# Caps the broadcast size. The full texts of all common licenses total only a few megabytes.
MAX_TEMPLATE_BYTES = 32 << 20

# Lookup table of word bytes in lowercased text: digits, a-z and all non-ASCII bytes.
_WORD_BYTES = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])
_MIN_STRIDE = 8

_FINDINGS_SCHEMA = (
    "n_words bigint, mentions array<struct<start: bigint, label: string>>, "
    "notices array<struct<start: bigint, stop: bigint, template: bigint, containment: double, "
    "named: boolean, label: string>>"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = NOTICES,
    phrases: Mapping[str, str] = LICENSE_PHRASES,
    containment: float = 0.8,
) -> DataFrame:
    """Return ``doc_id, n_words, mentions, notices`` per row, with zero-based word positions.

    Words are runs of digits, letters and non-ASCII characters, with ASCII letters lowercased.
    ``mentions`` lists the ``start`` and ``label`` of every phrase occurrence.

    ``notices`` lists every block ``start, stop`` that contains at least the fraction
    ``containment`` of the distinct words in a ``template``. A template's stride is its length
    rounded up to a power of two, with a minimum of 8. Blocks are two strides long and start one
    stride apart, so a notice at any position fits entirely within some block. ``named`` is true if
    the block also contains the template's key phrase. Both lists are sorted by ``start``, with
    ties broken by phrase or template order.

    Null text is treated as empty, and long texts are never truncated. Null ids and duplicate rows
    are preserved. Empty input returns no rows, and other columns are ignored.
    """
    patterns = [
        *phrases,
        *(t.key_phrase for t in templates),
        *(t.text for t in templates),
    ]
    pattern_bytes = _to_ragged(patterns)
    if len(pattern_bytes.values) > MAX_TEMPLATE_BYTES:
        raise ValueError(
            f"Scan for at most {MAX_TEMPLATE_BYTES} bytes of templates at a time"
        )
    words, word_offsets = _split_words(pattern_bytes)
    if not np.diff(word_offsets).all() or not 0 < containment <= 1:
        raise ValueError(
            "Every phrase and template needs a word, and containment must be a share"
        )
    vocabulary = _sort_by_frequency(docs, words.distinct()[0].to_binary())
    scanner = WorkerSingleton(
        docs.sparkSession, _LicenseScanner, vocabulary, templates, phrases, containment
    )
    return map_texts(
        docs.select("doc_id", "text"),
        lambda texts: scanner.get().scan(texts),
        _FINDINGS_SCHEMA,
    )


def summarize_licenses(findings: DataFrame) -> DataFrame:
    """Flatten each row of ``scan_licenses`` output into a summary row.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` summarize the mentions. ``labels``
    also includes the labels of notices whose key phrase matched (``named``). ``score`` is the
    highest containment among those notices, or 0 if there are none.
    """

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    mentions = col("mentions")
    named_notices = F.filter("notices", lambda notice: notice["named"])
    return findings.select(
        "doc_id",
        "n_words",
        size(mentions).cast("long").alias("n_base"),
        array_min(mentions["start"]).alias("first_word"),
        array_max(mentions["start"]).alias("last_word"),
        format_labels(mentions["label"]).alias("base_labels"),
        format_labels(concat(mentions["label"], named_notices["label"])).alias(
            "labels"
        ),
        coalesce(array_max(named_notices["containment"]), lit(0.0)).alias("score"),
    )


def _to_ragged(texts: Sequence[str]) -> RaggedArray:
    return RaggedArray.from_binary(pa.array(texts, pa.large_string()))


def _split_words(texts: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
    """Return all words in a batch and each text's offsets into them."""
    words, starts = extract_masked_runs(lower_ascii(texts), _WORD_BYTES[texts.values])
    return words, np.searchsorted(starts, texts.offsets)


def _tokens(texts: RaggedArray, vocabulary: pa.Array) -> RaggedArray:
    """Encode each text as token ids. Out-of-vocabulary words map to ``len(vocabulary)``."""
    words, word_offsets = _split_words(texts)
    token_ids = pc.index_in(words.to_binary(), vocabulary).fill_null(len(vocabulary))
    return RaggedArray(token_ids.to_numpy(), word_offsets)


def _sort_by_frequency(docs: DataFrame, vocabulary: pa.Array) -> pa.Array:
    """Sort the vocabulary by ascending corpus frequency."""
    vocab_broadcast = docs.sparkSession.sparkContext.broadcast(vocabulary)
    vocab_size = len(vocabulary)

    def count_tokens(batches: Batches) -> Batches:
        counts = np.zeros(vocab_size + 1, np.int64)
        for _, texts in text_batches(batches):
            counts += np.bincount(
                _tokens(texts, vocab_broadcast.value).values, minlength=vocab_size + 1
            )
        seen_ids = np.flatnonzero(counts[:vocab_size])
        yield pa.record_batch({"token": seen_ids, "n": counts[seen_ids]})

    partial_counts = repartition_if_small(docs.select("text")).mapInArrow(
        count_tokens, "token bigint, n bigint"
    )
    totals = partial_counts.groupBy("token").agg(F.sum("n").alias("n")).toArrow()
    frequencies = np.bincount(
        totals["token"].to_numpy(), totals["n"].to_numpy(), vocab_size
    )
    return vocabulary.take(np.argsort(frequencies, kind="stable"))


class _LicenseScanner:
    """Matches texts against tokenized phrases and one prefix index of templates per stride."""

    def __init__(
        self,
        vocabulary: pa.Array,
        templates: Sequence[LicenseTemplate],
        phrases: Mapping[str, str],
        containment: float,
    ) -> None:
        self._vocabulary = vocabulary
        self._phrases = _tokens(_to_ragged(list(phrases)), vocabulary)
        self._phrase_labels = pa.array(list(phrases.values()), pa.string())
        self._key_phrases = _tokens(
            _to_ragged([t.key_phrase for t in templates]), vocabulary
        )
        self._template_labels = pa.array([t.label for t in templates], pa.string())
        template_tokens = _tokens(_to_ragged([t.text for t in templates]), vocabulary)
        ids_by_stride = defaultdict(list)
        self._indexes = []
        for template_id, length in enumerate(template_tokens.lengths.tolist()):
            ids_by_stride[max(1 << (length - 1).bit_length(), _MIN_STRIDE)].append(
                template_id
            )
        for stride, template_ids in ids_by_stride.items():
            token_sets = [
                template_tokens[template_id].tolist() for template_id in template_ids
            ]
            index = PrefixIndex(token_sets, len(vocabulary) + 1, containment)
            self._indexes.append((stride, np.array(template_ids), index))

    def scan(self, texts: RaggedArray) -> list:
        """Compute the ``scan_licenses`` output columns for a batch."""
        tokens = _tokens(texts, self._vocabulary)
        return [tokens.lengths, self._mentions(tokens), self._notices(tokens)]

    def _mentions(self, tokens: RaggedArray) -> pa.Array:
        matches = [
            _places(tokens, self._phrases[phrase_id])
            for phrase_id in range(len(self._phrases))
        ]
        starts = np.concatenate([np.zeros(0, np.int64), *matches])
        phrase_ids = np.repeat(
            np.arange(len(matches)), [len(positions) for positions in matches]
        )
        order = np.argsort(starts, kind="stable")
        row_indices = tokens.owner(starts[order])
        fields = [
            starts[order] - tokens.offsets[row_indices],
            self._phrase_labels.take(phrase_ids[order]),
        ]
        return to_list_array(
            row_indices,
            pa.StructArray.from_arrays(fields, ["start", "label"]),
            len(tokens),
        )

    def _notices(self, tokens: RaggedArray) -> pa.Array:
        empty_columns = (*np.zeros((3, 0), np.int64), np.zeros(0))
        columns = list(map(np.concatenate, zip(empty_columns, *self._matches(tokens))))
        order = np.lexsort((columns[2], columns[0]))
        starts, stops, template_ids, containments = (
            column[order] for column in columns
        )
        has_key_phrase = np.zeros(len(starts), bool)
        for template_id in np.unique(template_ids):
            mask = template_ids == template_id
            key_phrase = self._key_phrases[template_id]
            positions = _places(tokens, key_phrase)
            upper_bounds = np.searchsorted(
                positions, stops[mask] - len(key_phrase), "right"
            )
            has_key_phrase[mask] = (
                np.searchsorted(positions, starts[mask]) < upper_bounds
            )
        row_indices = tokens.owner(starts)
        fields = {
            "start": starts - tokens.offsets[row_indices],
            "stop": stops - tokens.offsets[row_indices],
            "template": template_ids,
            "containment": containments,
            "named": has_key_phrase,
            "label": self._template_labels.take(template_ids),
        }
        return to_list_array(
            row_indices, pa.record_batch(fields).to_struct_array(), len(tokens)
        )

    def _matches(self, tokens: RaggedArray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield matching blocks in chunks of ``(starts, stops, template_ids, containments)``."""
        for stride, template_ids, index in self._indexes:
            starts, stops = _blocks(tokens, stride)
            hits = np.flatnonzero(index.indexed[tokens.values])
            is_candidate = np.searchsorted(hits, starts) < np.searchsorted(hits, stops)
            starts = starts[is_candidate]
            stops = stops[is_candidate]
            token_sets = _token_sets(
                tokens.values, starts, stops, len(self._vocabulary)
            )
            for block_ids, local_template_ids, containments in index.join(token_sets):
                yield starts[block_ids], stops[block_ids], template_ids[
                    local_template_ids
                ], containments


def _places(tokens: RaggedArray, phrase: np.ndarray) -> np.ndarray:
    """Return the batch offsets of exact phrase matches that do not cross a text boundary."""
    starts = np.flatnonzero(tokens.values == phrase[0])
    starts = starts[starts + len(phrase) <= tokens.offsets[tokens.owner(starts) + 1]]
    for offset, token in enumerate(phrase[1:], 1):
        starts = starts[tokens.values[starts + offset] == token]
    return starts


def _blocks(tokens: RaggedArray, stride: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each block's start and stop offsets in the batch. A text's last block reaches its end."""
    row_indices, block_indices = expand_counts(
        np.maximum(-(-tokens.lengths // stride) - 1, tokens.lengths > 0)
    )
    starts = tokens.offsets[row_indices] + block_indices * stride
    return starts, np.minimum(starts + 2 * stride, tokens.offsets[row_indices + 1])


def _token_sets(
    tokens: np.ndarray, starts: np.ndarray, stops: np.ndarray, oov_id: int
) -> RaggedArray:
    """Return the distinct in-vocabulary tokens of each block, in ascending order."""
    block_ids, offsets = expand_counts(stops - starts)
    token_ids = tokens[starts[block_ids] + offsets]
    keys = np.sort((block_ids * oov_id + token_ids)[token_ids != oov_id])
    block_ids, token_ids = np.divmod(keys[run_start_mask(keys)], oov_id)
    return RaggedArray.from_lengths(
        token_ids, np.bincount(block_ids, minlength=len(starts))
    )

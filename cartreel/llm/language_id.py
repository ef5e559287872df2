"""Language identification using prediction by partial matching (PPM; Cleary and Witten, 1984).

Each language has a tree of byte contexts with next-byte counts. A byte is encoded in the longest
context in which it was observed, plus the cost of an escape from every longer context (Moffat's
method C, with exclusion). Counts are not updated while a text is encoded, and the language with the
shortest code length is predicted.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    octet_length,
    shiftrightunsigned,
    substring,
    xxhash64,
)

from cartreel.llm.arrays import RaggedArray, factorize, find_sorted, run_offsets
from cartreel.llm.corpus import (
    Batches,
    WorkerSingleton,
    filter_texts,
    map_texts,
    text_batches,
)
from cartreel.operators.joins import lookup
from cartreel.sources.scratch import materialize

UNDETERMINED = "und"

# Start-of-text padding. This byte never occurs in UTF-8.
_START_BYTE = 0xFF

# Allowance for one unseen word, so that a single word cannot get a very short text rejected.
_SLACK_BITS = 64


@dataclass(frozen=True)
class LanguageModel:
    """One static PPM model for each of ``languages``, which are in alphabetical order."""

    languages: tuple[str, ...]
    classifier: WorkerSingleton

    @staticmethod
    def fit(
        labelled: DataFrame, order: int = 3, sample_bytes: int = 16 << 20
    ) -> LanguageModel:
        """Fit a model with contexts of up to ``order`` bytes on ``text, lang`` rows.

        Training uses a pseudo-random sample of at most ``sample_bytes``, split equally among the
        languages, which also bounds the model size. Rows with a missing language or text are
        skipped, and duplicate texts are counted once.
        """
        if not 0 <= order <= 6:
            raise ValueError("The order must be between 0 and 6")

        def count_ngrams(batches: Batches) -> Batches:
            for rows, texts in text_batches(batches):
                labels = rows["lang"].dictionary_encode()
                for code, lang in enumerate(labels.dictionary):
                    lang_texts = texts.take(
                        np.flatnonzero(labels.indices.to_numpy() == code)
                    )
                    ngrams, counts = np.unique(
                        _encode_ngrams(lang_texts, order), return_counts=True
                    )
                    columns = [
                        pa.repeat(lang, len(ngrams)),
                        ngrams.astype(np.int64),
                        counts,
                    ]
                    yield pa.record_batch(columns, ["lang", "gram", "n"])

        sample = _sample_training_texts(labelled, sample_bytes)
        partial_counts = sample.mapInArrow(
            count_ngrams, "lang string, gram bigint, n bigint"
        )
        totals = (
            partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
        )
        totals = totals.sort_by("lang")
        labels = totals["lang"].combine_chunks().dictionary_encode()
        ngrams = totals["gram"].to_numpy()
        counts = totals["n"].to_numpy()
        bounds = pairwise(run_offsets(labels.indices.to_numpy()))
        ngram_stats = [
            (ngrams[start:stop], counts[start:stop]) for start, stop in bounds
        ]
        classifier = WorkerSingleton(
            labelled.sparkSession, _Classifier, ngram_stats, order
        )
        return LanguageModel(tuple(labels.dictionary.to_pylist()), classifier)

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id, lang_pred, score, bits_per_byte`` per row, based only on its full text.

        ``score`` is the posterior probability of the predicted language under a uniform prior, and
        ties are broken alphabetically. A text that is null or has no letters is labelled ``und``
        with score 0 and null ``bits_per_byte``, as is every text if the model has no languages.
        Duplicate rows are preserved, empty input returns no rows, and other columns are ignored.
        """
        labels = [*self.languages, UNDETERMINED]
        classifier = self.classifier

        def predict_batch(texts: RaggedArray) -> list:
            lang_idx, scores, bit_rates = classifier.get().classify(texts)
            return [
                pa.array(labels).take(lang_idx),
                scores,
                pa.array(bit_rates, mask=np.isnan(bit_rates)),
            ]

        schema = "lang_pred string, score double, bits_per_byte double"
        return map_texts(docs.select("doc_id", "text"), predict_batch, schema)

    def keep_identified(
        self,
        docs: DataFrame,
        min_score: float = 0.5,
        max_bits_per_byte: float = 8.0,
        min_saving: float | None = None,
    ) -> DataFrame:
        """Return the rows identified as one of the model's languages, unchanged.

        A text is rejected if it is ``und``, if no language reaches ``min_score``, or if the best
        language needs more than ``max_bits_per_byte``. The default limit rejects texts that the
        model cannot compress at all.

        These thresholds still accept an unknown language written in a known script. To reject it,
        set ``min_saving``: a text must then save at least that fraction of the bits per byte saved
        on the training texts of its predicted language. A language closely related to a known one
        may still pass.
        """
        classifier = self.classifier

        def is_identified(texts: RaggedArray) -> np.ndarray:
            lang_idx, scores, bit_rates = classifier.get().classify(texts)
            mask = (scores >= min_score) & (bit_rates <= max_bits_per_byte)
            if min_saving is not None:
                max_rates = 8 - min_saving * (
                    8 - classifier.get().usual_rates[lang_idx]
                )
                mask &= (bit_rates - max_rates) * texts.lengths <= _SLACK_BITS
            return mask

        return filter_texts(docs, is_identified)


def _sample_training_texts(labelled: DataFrame, sample_bytes: int) -> DataFrame:
    """Sample ``lang, text`` rows in hash order until each language's byte quota is reached.

    Very long texts sort last, so that a single text cannot dominate the sample.
    """
    size = octet_length("text")
    valid = labelled.select(
        col("lang").cast("string"),
        col("text").cast("string"),
        (shiftrightunsigned(xxhash64("text"), 11) / 2.0**53).alias("draw"),
    ).filter(col("lang").isNotNull() & (size > 0))
    lang_stats = materialize(
        valid.groupBy("lang").agg(
            F.sum(size).alias("bytes"), F.min("draw").alias("lowest")
        )
    )
    quota = max(sample_bytes // max(lang_stats.count(), 1), 1)
    # Prefilter to about twice the quota to keep the window sort below small.
    prefilter = col("draw") <= greatest("lowest", 2 * quota / col("bytes"))
    candidates = (
        lookup(valid, lang_stats, ["lang"])
        .filter(prefilter)
        .select(valid.columns)
        .distinct()
    )
    window = Window.partitionBy("lang").orderBy(size > quota // 16, "draw", "text")
    sampled = candidates.withColumn(
        "room", quota - F.sum(size).over(window) + size
    ).filter("room > 0")
    truncated = substring(col("text").cast("binary"), 1, col("room").cast("int"))
    return sampled.select("lang", truncated.alias("text"))


def _encode_ngrams(texts: RaggedArray, order: int) -> np.ndarray:
    """Pack each byte and its ``order`` preceding bytes into an integer, current byte lowest."""
    ngrams = texts.values.astype(np.uint32 if order < 4 else np.uint64)
    starts = texts.offsets[:-1][texts.lengths > 0]
    lagged = texts.values
    for lag in range(1, order + 1):
        lagged = np.roll(lagged, 1)
        lagged[starts] = _START_BYTE
        ngrams |= lagged.astype(ngrams.dtype) << 8 * lag
    return ngrams


def _last_bytes(ngrams: np.ndarray, num_bytes: int) -> np.ndarray:
    return ngrams & ((1 << 8 * num_bytes) - 1)


class _ContextLevel:
    """One level of a context tree: all contexts of one length and their next-byte counts."""

    def __init__(
        self, ngrams: np.ndarray, counts: np.ndarray, parent: _ContextLevel | None
    ) -> None:
        self.length = parent.length + 1 if parent else 0
        self.grams, ngram_idx = np.unique(
            _last_bytes(ngrams, self.length + 1), return_inverse=True
        )
        self.counts = np.bincount(ngram_idx, counts)
        self.contexts, context_idx = np.unique(self.grams >> 8, return_inverse=True)
        self.totals = np.bincount(context_idx, self.counts)
        self.kinds = np.bincount(context_idx)
        # PPM exclusion: after an escape, the parent context ignores its counts of bytes seen here.
        self.excluded = np.zeros(len(self.contexts))
        if parent:
            parent_idx = find_sorted(parent.grams, _last_bytes(self.grams, self.length))
            self.excluded = np.bincount(context_idx, parent.counts[parent_idx])


class _ContextTree:
    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, order: int) -> None:
        self._depths = [_ContextLevel(ngrams, counts, None)]
        for _ in range(order):
            self._depths.append(_ContextLevel(ngrams, counts, self._depths[-1]))

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given its context."""
        probs = np.ones(len(ngrams))
        excluded = np.zeros(len(ngrams))
        pending = np.ones(len(ngrams), bool)
        for level in reversed(self._depths):
            rows = np.flatnonzero(pending)
            nodes = find_sorted(
                level.contexts, _last_bytes(ngrams[rows] >> 8, level.length)
            )
            rows, nodes = rows[nodes >= 0], nodes[nodes >= 0]
            ngram_idx = find_sorted(
                level.grams, _last_bytes(ngrams[rows], level.length + 1)
            )
            weight = np.where(
                ngram_idx >= 0, level.counts[ngram_idx], level.kinds[nodes]
            )
            probs[rows] *= weight / (
                level.totals[nodes] - excluded[rows] + level.kinds[nodes]
            )
            excluded[rows], pending[rows] = level.excluded[nodes], ngram_idx < 0
        probs[pending] /= 256 - len(self._depths[0].grams)
        return -np.log2(probs)

    def usual_rate(self) -> float:
        """Return the mean bits per byte on the training texts."""
        deepest = self._depths[-1]
        return np.average(self.bits(deepest.grams), weights=deepest.counts)


class _Classifier:
    """PPM classifier with one context tree per language, built from its n-gram counts."""

    def __init__(
        self, ngram_stats: list[tuple[np.ndarray, np.ndarray]], order: int
    ) -> None:
        self._order = order
        self._trees = [
            _ContextTree(ngrams, counts, order) for ngrams, counts in ngram_stats
        ]

    @cached_property
    def usual_rates(self) -> np.ndarray:
        """Mean bits per byte on the training texts, by language index. NaN for ``und``."""
        return np.array([*(tree.usual_rate() for tree in self._trees), np.nan])

    def classify(self, texts: RaggedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's language index, score and bits per byte. The last index is ``und``."""
        lang_idx = np.full(len(texts), len(self._trees))
        scores = np.zeros(len(texts))
        bit_rates = np.full(len(texts), np.nan)
        strings = texts.to_binary().view(pa.large_string())
        has_letter = pc.match_substring_regex(strings, r"\p{L}").to_numpy(
            zero_copy_only=False
        )
        if self._trees and has_letter.any():
            bits = self._code_lengths(texts)[:, has_letter]
            lang_idx[has_letter] = bits.argmin(axis=0)
            scores[has_letter] = 1 / np.exp2(bits.min(axis=0) - bits).sum(axis=0)
            bit_rates[has_letter] = bits.min(axis=0) / texts.lengths[has_letter]
        return lang_idx, scores, bit_rates

    def _code_lengths(self, texts: RaggedArray) -> np.ndarray:
        """Return code lengths in bits, indexed by language and text.

        Counts are static, so each distinct n-gram is scored only once.
        """
        encoded = pa.array(_encode_ngrams(texts, self._order)).dictionary_encode()
        ngrams = encoded.dictionary.to_numpy()
        codes = encoded.indices.to_numpy().astype(np.intp)
        sort_idx, ranks = factorize(ngrams)
        ngram_bits = (
            tree.bits(ngrams[sort_idx].astype(np.int64))[ranks] for tree in self._trees
        )
        return np.array(
            [RaggedArray(bits.take(codes), texts.offsets).sums() for bits in ngram_bits]
        )

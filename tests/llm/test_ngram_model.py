"""Test the sharded n-gram trie's scores against a dictionary-based reference model."""

from __future__ import annotations

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException

from cartreel.llm import parcels
from cartreel.llm.elias_fano import EliasFano, PackedInts
from cartreel.llm.ngram_model import NgramModel
from cartreel.llm.ngram_trie import LOG10_STEP, Smoothing
from cartreel.llm.queries import trigram_scores
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    make_random_text,
    load_sample_rows,
    encode_utf8,
)
from tests.support import assert_same_rows, get_data_dir, tuples

END = None


def trigrams(text):
    tokens = [END, END, *encode_utf8(text).lower().split(), END]
    return list(zip(tokens, tokens[1:], tokens[2:]))


class ReferenceNgramModel:
    def __init__(self, texts, smoothing=Smoothing()):
        ngrams = [ngram for text in texts for ngram in trigrams(text)]
        self.smoothing = smoothing
        self.tokens = len(ngrams)
        self.triples = Counter(ngrams)
        self.pairs = Counter(ngram[1:] for ngram in ngrams)
        self.words = Counter(ngram[2] for ngram in ngrams)
        self.mass = len(ngrams) + len(self.words) + 1

    def unigram(self, word):
        return (self.words[word] + 1) / self.mass

    def bigram(self, context, word):
        count = self.words[context]
        prior_weight = self.smoothing.bigram_prior * math.sqrt(count) or 1.0
        return (self.pairs[context, word] + prior_weight * self.unigram(word)) / (
            count + prior_weight
        )

    def backoff(self, prev_context, context):
        prior = self.smoothing.trigram_prior
        return (
            1.0
            if context is END
            else prior / (self.pairs[prev_context, context] + prior)
        )

    def trigram(self, prev_context, context, word):
        if context is END:
            return self.bigram(context, word)
        prior = self.smoothing.trigram_prior
        smoothed_count = self.triples[
            prev_context, context, word
        ] + prior * self.bigram(context, word)
        return smoothed_count / (self.pairs[prev_context, context] + prior)

    def stored_factors(self, prev_context, context, word):
        """Return the factors of a trigram's probability that the trie quantizes separately."""
        backoff = self.backoff(prev_context, context)
        if self.pairs[context, word]:
            return [backoff, self.trigram(prev_context, context, word) / backoff]
        return [
            backoff,
            self.bigram(context, word) / self.unigram(word),
            self.unigram(word),
        ]

    def row(self, text):
        ngrams = trigrams(text)
        counts = [self.words[word] for _, _, word in ngrams]
        factors = [factor for ngram in ngrams for factor in self.stored_factors(*ngram)]
        score = (
            sum(round(math.log10(factor) / LOG10_STEP) for factor in factors)
            * LOG10_STEP
        )
        unigram_score = sum(math.log10((count + 1) / self.mass) for count in counts)
        return len(ngrams), sum(map(bool, counts)), unigram_score, score


@given(st.lists(st.integers(-(2**54), 2**54) | st.integers(0, 3)))
def test_packed_ints_round_trip(values):
    packed = PackedInts(PackedInts.encode(np.array(values, np.int64)))
    assert packed[np.arange(len(values))].tolist() == values


@given(st.data(), st.sampled_from([5, 300, 2**45]))
def test_elias_fano_access_and_successor_search(data, max_value):
    values = np.array(
        sorted(data.draw(st.lists(st.integers(0, max_value), max_size=200))), np.int64
    )
    targets = np.array(
        [*values, *data.draw(st.lists(st.integers(0, 3 * max_value)))], np.int64
    )
    sequence = EliasFano(EliasFano.encode(values))
    assert sequence[np.arange(len(sequence))].tolist() == values.tolist()
    positions, is_match = sequence.successor(targets)
    assert positions.tolist() == np.searchsorted(values, targets).tolist()
    assert is_match.tolist() == np.isin(targets, values).tolist()


def test_elias_fano_overhead_is_about_two_bits_per_value():
    values = np.cumsum(np.random.default_rng(0).integers(0, 2048, 10_000))
    assert 8 * EliasFano.encode(values).nbytes / len(values) < 12.2


def test_reference_probabilities_sum_to_one_per_context():
    model = ReferenceNgramModel(
        ["a b a c a b", "b a d", "", "e a b"], Smoothing(2.0, 3.0, rare_share=0.1)
    )
    for context in [
        (END, END),
        (END, b"a"),
        (b"b", b"a"),
        (b"c", b"b"),
        (b"a", b"unseen"),
    ]:
        total = sum(model.trigram(*context, word) for word in [*model.words, b"unseen"])
        assert total == pytest.approx(1)


@pytest.mark.parametrize(("shard_tokens", "rare_share"), [(10**6, 2.5e-7), (150, 2e-3)])
def test_scores_match_reference_on_edge_cases(
    spark, tmp_path, shard_tokens, rare_share
):
    train_rows = [*make_edge_case_rows(3000), (40, "the " * 2000 + "end")]
    eval_rows = [
        *train_rows,
        (50, make_random_text(9, 500)),
        (51, "never seen words"),
        (52, "THE the ka"),
    ]
    smoothing = Smoothing(3.0, 5.0, rare_share)
    model_dir = str(tmp_path / "model")
    NgramModel.fit(documents(spark, train_rows), model_dir, smoothing, shard_tokens)
    scores_df = (
        NgramModel.load(spark, model_dir)
        .score(documents(spark, eval_rows))
        .drop("perplexity")
    )
    reference = ReferenceNgramModel([text for _, text in train_rows], smoothing)
    assert_same_rows(
        scores_df, [(doc_id, *reference.row(text)) for doc_id, text in eval_rows]
    )


@pytest.mark.parametrize("rare_share", [0.1, 1.0])
def test_rare_words_excluded_from_broadcast_keep_their_probability(
    spark, tmp_path, rare_share
):
    texts = ["a b " * 100, *["a often"] * 20, *["often seldom"] * 3, "a once"]
    smoothing = Smoothing(rare_share=rare_share)
    model_dir = str(tmp_path / "model")
    model = NgramModel.fit(
        documents(spark, list(enumerate(texts))), model_dir, smoothing
    )
    eval_rows = list(
        enumerate(["b unseen", "b once", "b seldom", "b often", *sorted(set(texts))])
    )
    actual = sorted(tuples(model.score(documents(spark, eval_rows)).drop("perplexity")))
    unseen_score, once_score, seldom_score, often_score = (
        row[-1] for row in actual[:4]
    )
    assert unseen_score < once_score < seldom_score < often_score
    assert_same_rows(
        actual,
        [(doc_id, *ReferenceNgramModel(texts).row(text)) for doc_id, text in eval_rows],
    )


def test_skewed_bigram_is_distributed_across_shards(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(parcels, "_BUFFER_BYTES", 500)
    rows = [(i, " ".join(f"w{i}x{j} of the" for j in range(100))) for i in range(30)]
    model = NgramModel.fit(
        documents(spark, rows), str(tmp_path / "model"), shard_tokens=1000
    )
    tries = (
        pa.ipc.open_file(path).get_batch(0)
        for path in (tmp_path / "model/tries").iterdir()
    )
    shard_sizes = [
        len(EliasFano(trie["trigram_ids"].values.to_numpy())) for trie in tries
    ]
    assert max(shard_sizes) < 1.3 * np.mean(shard_sizes)
    reference = ReferenceNgramModel([text for _, text in rows])
    eval_rows = [rows[0], (99, "new of the of the")]
    expected = [(doc_id, *reference.row(text)) for doc_id, text in eval_rows]
    assert_same_rows(
        model.score(documents(spark, eval_rows)).drop("perplexity"), expected
    )


def test_ignores_partial_write_and_raises_on_missing_shard(spark, tmp_path):
    docs = documents(spark, [(1, "a b a")])
    tries_dir = tmp_path / "model/tries"
    model = NgramModel.fit(docs, str(tmp_path / "model"), shard_tokens=1)
    shard_paths = list(tries_dir.iterdir())
    assert len(shard_paths) == model.shards.count

    # Simulate the partial file left behind when an executor is lost mid-write.
    (tries_dir / "000000-lost.draft").write_bytes(b"ARROW1")
    expected = [(1, *ReferenceNgramModel(["a b a"]).row("a b a"))]
    assert_same_rows(model.score(docs).drop("perplexity"), expected)

    for path in shard_paths:
        path.unlink()
    with pytest.raises(PythonException, match="FileNotFoundError"):
        model.score(docs).collect()


def test_handles_empty_input(spark, tmp_path):
    model = NgramModel.fit(documents(spark, []), str(tmp_path / "model"))
    assert tuples(model.score(documents(spark, []))) == []
    assert tuples(model.score(documents(spark, [(1, "a b")]))) == [
        (1, 3, 0, 0.0, 0.0, 1.0)
    ]


def test_sample_dataset_scores_match_reference_and_beat_unigram_baseline(spark):
    rows = [(i, zlib.crc32(b"%d" % i) % 7 == 2, text) for i, text in load_sample_rows()]
    reference = ReferenceNgramModel(
        [text for _, held_out, text in rows if not held_out]
    )
    actual = tuples(trigram_scores(spark, get_data_dir("sf0.001")).drop("perplexity"))
    expected = [(i, held_out, *reference.row(text)) for i, held_out, text in rows]
    assert_same_rows(
        actual, [(*row[:4], reference.tokens, *row[4:]) for row in expected]
    )
    assert (
        sum(
            score - unigram_score
            for _, held_out, *_, unigram_score, score in actual
            if held_out
        )
        > 0
    )

"""Score texts with an unpruned word trigram language model.

The model is as large as the corpus, so it is never broadcast. It is sharded by context word, with
each shard stored as an Elias-Fano trie in its own file (see ``ngram_trie``), and a text's trigrams
are shuffled to their shards. To handle skew, a hot context is salted across shards by the next
word, and a hot bigram is further salted by the preceding word. File names are derived from shard
ids, so tasks do not need a file listing either.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, octet_length

from cartreel.llm import parcels
from cartreel.llm.arrays import RaggedArray, expand_counts, factorize, records
from cartreel.llm.blobs import create_blob, open_blob, publish_blob
from cartreel.llm.corpus import Batches, WorkerSingleton, RowKey, settle, text_batches
from cartreel.llm.ngram_trie import (
    BOUNDARY,
    LOG10_STEP,
    NEIGHBOR_BITS,
    HotBigrams,
    Lexicon,
    NgramTrie,
    Smoothing,
    build_trie,
)
from cartreel.llm.parcels import BucketRecords, OutgoingRecords, assign_buckets
from cartreel.llm.splitting import lower_ascii, split_words
from cartreel.operators.joins import repartition_if_small
from cartreel.session import get_parallelism
from cartreel.sources.files import write_text_atomically, to_qualified_uri, read_text

# ``value`` holds a count during training and the source row's key during scoring.
_GRAM = np.dtype(
    [("context", "<u8"), ("word", "<u8"), ("older", "<u8"), ("value", "<i8")]
)
_SUBTOTAL = np.dtype(
    [
        ("row", "<i8"),
        ("tokens", "<u4"),
        ("unknown", "<u4"),
        ("steps", "<i8"),
        ("base", "<f8"),
    ]
)
_WORD_COUNT_SCHEMA = "hash bigint, count bigint"
_BIGRAM_COUNT_SCHEMA = "pair bigint, count bigint"
_RARE_BIGRAM_SCHEMA = "context bigint, hash bigint"
_SHARD_SCHEMA = "shard bigint"
_SCORE_SCHEMA = (
    "row bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)

# A hot context or bigram is split until each part is at most this fraction of a shard.
_CONTEXT_SHARE = 1 / 16


@dataclass(frozen=True)
class NgramModel:
    """A persisted trigram model. Texts are split on ASCII whitespace, with ASCII letters lowercased
    and one end token appended. Words are identified by their hashes.
    """

    tokens: int
    shard_tokens: int
    shards: _ShardRouter

    @staticmethod
    def fit(
        docs: DataFrame,
        folder: str,
        smoothing: Smoothing = Smoothing(),
        shard_tokens: int = 1_200_000,
    ) -> NgramModel:
        """Count all n-grams in the corpus and write the model to a new folder.

        ``shard_tokens`` bounds per-task memory and does not affect scores. Null text is treated as
        empty, and duplicate rows are all counted. With empty input, every token has probability 1.
        """
        spark = docs.sparkSession
        texts = repartition_if_small(docs.select("text"))
        grouped_words = texts.mapInArrow(_count_words, _WORD_COUNT_SCHEMA).groupBy(
            "hash"
        )
        word_counts = settle(
            grouped_words.agg(F.sum("count").alias("count")), f"{folder}/words"
        )
        vocab_size, num_tokens = word_counts.agg(
            F.count("*"), coalesce(F.sum("count"), lit(0))
        ).first()
        num_shards = max(-(-num_tokens // shard_tokens), get_parallelism(spark))
        settings = {
            "smoothing": asdict(smoothing),
            "tokens": num_tokens,
            "types": vocab_size,
            "shards": num_shards,
            "shard_tokens": shard_tokens,
            # This threshold also caps the number of broadcast hot bigrams at 1 / rare_share.
            "part_tokens": int(
                num_tokens * max(_CONTEXT_SHARE / num_shards, smoothing.rare_share)
            )
            + 1,
        }
        lexicon = _load_lexicon(spark, folder, settings)
        hot_threshold = settings["part_tokens"]
        grouped_bigrams = texts.mapInArrow(
            partial(_count_bigrams, lexicon, hot_threshold), _BIGRAM_COUNT_SCHEMA
        ).groupBy("pair")
        bigram_counts = grouped_bigrams.agg(F.sum("count").alias("count"))
        hot_bigrams = settle(
            bigram_counts.filter(col("count") >= hot_threshold), f"{folder}/pairs"
        )

        model = NgramModel._open(spark, folder, settings, lexicon)
        counts = parcels.map_to_buckets(texts, model.shards.count_trigrams, num_shards)
        counts = counts.union(
            parcels.map_to_buckets(hot_bigrams, model.shards.reserve_pairs, num_shards)
        )
        rare_words = word_counts.filter(~_is_frequent(settings))
        if not rare_words.isEmpty():
            rare_bigrams = texts.mapInArrow(
                partial(_find_rare_bigrams, lexicon), _RARE_BIGRAM_SCHEMA
            )
            rare_word_counts = rare_bigrams.join(rare_words.hint("merge"), "hash")
            counts = counts.union(
                parcels.map_to_buckets(
                    rare_word_counts, model.shards.note_counts, num_shards
                )
            )
        written_shards = parcels.reduce_buckets(
            counts, _GRAM, model.shards.write, _SHARD_SCHEMA, combine=_sum_ngram_counts
        )
        empty_shards = (
            spark.range(num_shards)
            .toDF("shard")
            .join(settle(written_shards), "shard", "left_anti")
        )
        settle(empty_shards.mapInArrow(model.shards.write_empty, _SHARD_SCHEMA))
        write_text_atomically(spark, folder, "model.json", json.dumps(settings))
        return model

    @staticmethod
    def load(spark: SparkSession, folder: str) -> NgramModel:
        settings = json.loads(read_text(spark, f"{folder}/model.json"))
        return NgramModel._open(
            spark, folder, settings, _load_lexicon(spark, folder, settings)
        )

    @staticmethod
    def _open(
        spark: SparkSession, folder: str, settings: dict, lexicon: WorkerSingleton
    ) -> NgramModel:
        hot_bigrams = (
            spark.read.schema(_BIGRAM_COUNT_SCHEMA).parquet(f"{folder}/pairs").toArrow()
        )
        shards = _ShardRouter(
            to_qualified_uri(spark, folder),
            settings["shards"],
            settings["part_tokens"],
            Smoothing(**settings["smoothing"]),
            lexicon,
            WorkerSingleton(
                spark,
                HotBigrams,
                hot_bigrams["pair"].to_numpy(),
                hot_bigrams["count"].to_numpy(),
            ),
        )
        return NgramModel(settings["tokens"], settings["shard_tokens"], shards)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id, n_tokens, n_known, base_score, score, perplexity`` for each row.

        ``score`` is the log10 probability of the whole text under this model, and ``base_score`` is
        the same under an add-one unigram model. ``n_known`` counts the tokens seen in training.

        Null text is treated as empty, so it has only the end token. Duplicate rows are preserved,
        and empty input returns no rows. Text length is unlimited, and other columns are ignored.
        """
        spark = docs.sparkSession
        shards = self.shards
        docs = docs.select("doc_id", "text")
        # A row produces at most one subtotal per shard, and at most one per two bytes of text.
        max_row_subtotals = least(
            coalesce(octet_length("text"), lit(0)) / 2 + 1, lit(shards.count)
        )
        max_subtotals = int(docs.agg(F.sum(max_row_subtotals)).first()[0] or 0)
        num_buckets = max(
            max_subtotals // self.shard_tokens + 1, get_parallelism(spark)
        )

        def query_shard(shard_queries: BucketRecords) -> Iterator[OutgoingRecords]:
            counts, quantized_scores = shards.read(shard_queries.bucket).query(
                shard_queries.records
            )
            base_scores = shards.lexicon.get().add_one_log10(counts)
            sums = _sum_by_row(
                shard_queries.records["value"],
                None,
                counts == 0,
                quantized_scores,
                base_scores,
            )
            yield OutgoingRecords(sums, assign_buckets(sums["row"], num_buckets))

        row_key = RowKey.of(docs)
        texts = repartition_if_small(row_key.distinct(docs).drop("doc_id"))
        queries = parcels.map_to_buckets(texts, shards.ask, shards.count)
        subtotals = parcels.reshuffle(
            queries, _GRAM, query_shard, num_buckets, divisible=True
        )
        scores = settle(
            parcels.reduce_buckets(
                subtotals, _SUBTOTAL, _merge_subtotals, _SCORE_SCHEMA
            )
        )
        scored = row_key.add(docs).drop("text").join(scores, "row").drop("row")
        return scored.withColumn(
            "perplexity", F.pow(10.0, -col("score") / col("n_tokens"))
        )


@dataclass(frozen=True)
class _ShardRouter:
    """Executor-side model state that routes trigrams to shards and reads and writes shard files."""

    folder: str
    count: int
    part_tokens: int
    smoothing: Smoothing
    lexicon: WorkerSingleton
    hot_pairs: WorkerSingleton

    def reserve_pairs(self, batches: Batches) -> Iterator[OutgoingRecords]:
        """Emit a zero-count trigram per salt of each hot bigram, so all of its shards contain it."""
        for batch in batches:
            pair_indices, salts = expand_counts(
                batch["count"].to_numpy() // self.part_tokens + 1
            )
            ranks = np.concatenate(
                np.divmod(batch["pair"].to_numpy()[pair_indices], 1 << 32)
            )
            hashes = np.concatenate(
                [salts.astype(np.uint64) << 2, self.lexicon.get().hashes[ranks]]
            )
            yield self._address(
                hashes, *np.arange(len(hashes)).reshape(3, -1), np.zeros_like(salts)
            )

    def note_counts(self, batches: Batches) -> Iterator[OutgoingRecords]:
        """For each bigram ending in a rare word, send that word's count to the bigram's shard."""
        for batch in batches:
            hashes = np.concatenate([batch["context"], batch["hash"]]).view(np.uint64)
            context, word = np.arange(len(hashes)).reshape(2, -1)
            outgoing = self._address(hashes, word, context, word, np.zeros_like(word))
            outgoing.records["older"] = batch["count"].to_numpy()
            yield outgoing

    def count_trigrams(self, batches: Batches) -> Iterator[OutgoingRecords]:
        for _, texts in text_batches(batches):
            hashes, tokens = _tokenize(texts)
            older, context, word = _trigrams(tokens)
            _, bigram_codes = factorize(context * len(hashes) + word)
            first_indices, trigram_codes = factorize(bigram_codes * len(hashes) + older)
            counts = np.bincount(trigram_codes)
            yield self._address(
                hashes,
                older[first_indices],
                context[first_indices],
                word[first_indices],
                counts,
            )

    def ask(self, batches: Batches) -> Iterator[OutgoingRecords]:
        for rows, texts in text_batches(batches):
            hashes, tokens = _tokenize(texts)
            row_keys = np.repeat(rows["row"].to_numpy(), tokens.lengths)
            yield self._address(hashes, *_trigrams(tokens), row_keys)

    def _address(
        self,
        hashes: np.ndarray,
        older: np.ndarray,
        context: np.ndarray,
        word: np.ndarray,
        values: np.ndarray,
    ) -> OutgoingRecords:
        """Build trigram records and assign their shards. Words are indices into ``hashes``."""
        lexicon = self.lexicon.get()
        keys = lexicon.keys(hashes)
        truncated_keys = keys & np.uint64((1 << NEIGHBOR_BITS) - 1)
        salt_counts = lexicon.count(keys, 0) // self.part_tokens + 1
        routing_hashes = (hashes >> 2).view(np.int64)
        context_salt_counts = salt_counts[context]
        ranks = lexicon.rank(keys)
        shard_ids = routing_hashes[context] + routing_hashes[word] % context_salt_counts
        both_hot = np.flatnonzero((context_salt_counts > 1) & (salt_counts > 1)[word])
        bigram_counts = self.hot_pairs.get().count(
            ranks[context[both_hot]], ranks[word[both_hot]]
        )
        shard_ids[both_hot] += routing_hashes[older[both_hot]] % (
            bigram_counts // self.part_tokens + 1
        )
        ngrams = records(
            _GRAM,
            context=keys[context],
            word=truncated_keys[word],
            older=truncated_keys[older],
            value=values,
        )
        return OutgoingRecords(ngrams, shard_ids % self.count)

    def write(self, shard_counts: BucketRecords) -> pa.RecordBatch:
        trie = self._build(shard_counts.records)
        temp_blob, stream = create_blob(
            f"{self.folder}/tries", shard_counts.bucket, ".draft"
        )
        with stream, pa.ipc.new_file(stream, trie.schema) as writer:
            writer.write_batch(trie)
        publish_blob(
            f"{self.folder}/tries", temp_blob, _trie_filename(shard_counts.bucket)
        )
        return pa.record_batch({"shard": [shard_counts.bucket]})

    def write_empty(self, batches: Batches) -> Batches:
        """Write empty tries for shards with no training data, so a missing file is always an error."""
        for batch in batches:
            for shard in batch["shard"].to_pylist():
                yield self.write(
                    BucketRecords(shard, np.zeros(0, _GRAM), np.zeros(0, np.uint8))
                )

    def read(self, shard: int) -> NgramTrie:
        with open_blob(f"{self.folder}/tries", _trie_filename(shard)) as source:
            trie_batch = pa.ipc.open_file(source).get_batch(0)
        return NgramTrie(trie_batch, self.lexicon.get(), self.smoothing)

    def _build(self, ngrams: np.ndarray) -> pa.RecordBatch:
        return build_trie(
            ngrams, self.lexicon.get(), self.hot_pairs.get(), self.smoothing
        )


def _trie_filename(shard: int) -> str:
    return f"{shard:06d}.arrow"


def _is_frequent(settings: dict) -> Column:
    """Return a filter for words frequent enough for the lexicon. The end token always passes."""
    min_count = settings["tokens"] * settings["smoothing"]["rare_share"]
    return (col("count") >= min_count) | (col("hash") == BOUNDARY)


def _load_lexicon(spark: SparkSession, folder: str, settings: dict) -> WorkerSingleton:
    """Load the frequent words, with the end token first and the rest by descending count."""
    num_tokens = settings["tokens"]
    word_counts = spark.read.schema(_WORD_COUNT_SCHEMA).parquet(f"{folder}/words")
    frequent_words = word_counts.filter(_is_frequent(settings)).toArrow()
    hashes = frequent_words["hash"].to_numpy().view(np.uint64)
    counts = frequent_words["count"].to_numpy()
    if not num_tokens:
        hashes = np.array([BOUNDARY], np.uint64)
        counts = np.array([0])
    order = np.lexsort((hashes, -counts, hashes != BOUNDARY))
    return WorkerSingleton(
        spark, Lexicon, hashes[order], counts[order], num_tokens, settings["types"]
    )


def _tokenize(texts: RaggedArray) -> tuple[np.ndarray, RaggedArray]:
    """Return the hashes of a batch's distinct tokens, and each text encoded as indices into them."""
    words, word_offsets = split_words(lower_ascii(texts))
    distinct_words, codes = words.distinct()
    tokens = RaggedArray(codes.astype(np.int64) + 1, word_offsets).terminated(BOUNDARY)
    return np.insert(distinct_words.hashes(), 0, BOUNDARY), tokens


def _trigrams(tokens: RaggedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return ``older, context, word`` per token. Each end token is also the next text's start token."""
    context = np.roll(tokens.values, 1)
    return (
        np.where(context == BOUNDARY, BOUNDARY, np.roll(context, 1)),
        context,
        tokens.values,
    )


def _count_words(batches: Batches) -> Batches:
    for _, texts in text_batches(batches):
        hashes, tokens = _tokenize(texts)
        yield pa.record_batch(
            {"hash": hashes.view(np.int64), "count": np.bincount(tokens.values)}
        )


def _count_bigrams(lexicon: WorkerSingleton, floor: int, batches: Batches) -> Batches:
    """Yield partial counts of bigrams whose words each occur at least ``floor`` times."""
    for _, texts in text_batches(batches):
        hashes, tokens = _tokenize(texts)
        keys = lexicon.get().keys(hashes)
        ranks = lexicon.get().rank(keys)
        counts = lexicon.get().count(keys, 0)
        is_hot = (counts >= floor)[tokens.values]
        positions = np.flatnonzero(is_hot & np.roll(is_hot, 1))
        bigrams = HotBigrams.pair(
            ranks[tokens.values[positions - 1]], ranks[tokens.values[positions]]
        )
        yield pa.record_batch(
            list(np.unique(bigrams, return_counts=True)), ["pair", "count"]
        )


def _find_rare_bigrams(lexicon: WorkerSingleton, batches: Batches) -> Batches:
    """Yield both word hashes of each bigram ending in a rare word, deduplicated per batch."""
    for _, texts in text_batches(batches):
        hashes, tokens = _tokenize(texts)
        is_rare = lexicon.get().keys(hashes) >= lexicon.get().size
        positions = np.flatnonzero(is_rare[tokens.values])
        bigrams = np.unique(
            tokens.values[positions - 1] * len(hashes) + tokens.values[positions]
        )
        context, word = hashes.view(np.int64)[np.stack(np.divmod(bigrams, len(hashes)))]
        yield pa.record_batch({"context": context, "hash": word})


def _sum_ngram_counts(arrived: BucketRecords) -> BucketRecords:
    ngrams = arrived.records
    keys = np.column_stack([ngrams["context"], ngrams["word"], ngrams["older"]])
    distinct_keys, codes = RaggedArray(
        keys.ravel(), 3 * np.arange(len(ngrams) + 1)
    ).distinct()
    context, word, older = distinct_keys.values.reshape(-1, 3).T
    counts = np.bincount(codes, ngrams["value"])
    aggregated = records(_GRAM, context=context, word=word, older=older, value=counts)
    return arrived._replace(records=aggregated)


def _sum_by_row(row_keys: np.ndarray, *columns: np.ndarray | None) -> np.ndarray:
    """Sum ``columns``, given in ``_SUBTOTAL`` field order, by row key. ``None`` counts records."""
    first_indices, codes = factorize(row_keys)
    sums = {
        name: np.bincount(codes, weights)
        for name, weights in zip(_SUBTOTAL.names[1:], columns)
    }
    return records(_SUBTOTAL, row=row_keys[first_indices], **sums)


def _merge_subtotals(subtotals: BucketRecords) -> pa.RecordBatch:
    sums = _sum_by_row(*(subtotals.records[name] for name in _SUBTOTAL.names))
    token_counts = sums["tokens"].astype(np.int64)
    return pa.record_batch(
        {
            "row": sums["row"],
            "n_tokens": token_counts,
            "n_known": token_counts - sums["unknown"],
            "base_score": sums["base"],
            "score": sums["steps"] * LOG10_STEP,
        }
    )

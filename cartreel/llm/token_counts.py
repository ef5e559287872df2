"""Compute exact token counts with a two-tier map-side lookup, without shuffling pre-tokens.

A byte-level BPE tokenizer encodes each pre-token independently, so a text's token count is the sum
of their encoded lengths. A broadcast hash table holds the lengths of the frequent pre-tokens. The
rest are encoded locally through a per-worker cache.
"""

from __future__ import annotations

import json
import re
from functools import cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length
from tokenizers import Regex, normalizers, pre_tokenizers

from cartreel.llm.arrays import RaggedArray
from cartreel.llm.corpus import (
    Batches,
    WorkerSingleton,
    map_texts,
    text_batches,
    sanitize_texts,
)
from cartreel.llm.pieces import (
    PieceCache,
    PieceTable,
    encode_each,
    load_plain_tokenizer,
)
from cartreel.llm.splitting import (
    build_character_classes,
    split_at_boundaries,
    pre_token_starts,
)


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    table_size: int = 1 << 17,
    cache_size: int = 1 << 20,
    sample_bytes: int = 8 << 20,
) -> DataFrame:
    """Return ``doc_id, n_bytes, n_tokens`` for every row, using a byte-level ``tokenizers`` model.

    No special tokens are added, and one that appears literally in a text counts as a single token.
    The broadcast table holds the ``table_size`` most frequent pre-tokens in a sample of about
    ``sample_bytes``, and each worker caches ``cache_size`` more. These three settings affect only
    performance.

    Null texts are treated as empty and have no tokens. Duplicate rows are each counted, and empty
    input returns no rows. Texts are never truncated, and other columns are ignored.
    """
    spark = docs.sparkSession
    definition = Path(tokenizer_path).read_text("utf-8")
    special_tokens = _get_special_tokens(json.loads(definition))
    pre_tokenizer = WorkerSingleton(
        spark, _PreTokenizer, _tokenizer_character_classes(), special_tokens
    )
    encoder = WorkerSingleton(spark, _build_cached_encoder, definition, cache_size)
    texts = sanitize_texts(docs)

    frequent_pieces = _sample_frequent_pre_tokens(
        texts, pre_tokenizer, encoder, table_size, sample_bytes
    )
    table = PieceTable.empty(len(frequent_pieces))
    table.add(RaggedArray.from_binary(frequent_pieces["piece"].combine_chunks()))
    # The trailing zero is a placeholder for lookup misses, which index the last entry.
    known_lengths = np.append(frequent_pieces["length"].to_numpy(), 0).astype(np.int32)
    broadcast_table = spark.sparkContext.broadcast(
        (table.keys, table.slots, known_lengths)
    )

    def count_batch(batch: RaggedArray) -> list[np.ndarray]:
        keys, slots, table_lengths = broadcast_table.value
        pieces, doc_offsets = pre_tokenizer.get().split(batch)
        distinct, codes = pieces.distinct()
        entries = PieceTable(keys, slots).find(distinct)
        lengths = table_lengths[entries]
        misses = np.flatnonzero(entries < 0)
        lengths[misses] = encoder.get().encode(distinct.take(misses)).lengths
        return [batch.lengths, RaggedArray(lengths[codes], doc_offsets).sums()]

    return map_texts(texts, count_batch, "n_bytes bigint, n_tokens bigint")


def _sample_frequent_pre_tokens(
    texts: DataFrame,
    pre_tokenizer: WorkerSingleton,
    encoder: WorkerSingleton,
    limit: int,
    sample_bytes: int,
) -> pa.Table:
    """Return ``piece, length`` for up to ``limit`` of the most frequent pre-tokens in a sample."""
    text_bytes = octet_length("text")
    total_bytes = texts.agg(F.sum(text_bytes)).first()[0] or 1
    sample = texts.sample(min(1.0, sample_bytes / total_bytes), seed=0).filter(
        text_bytes <= sample_bytes
    )

    def select_top_pieces(batches: Batches) -> Batches:
        piece_batches = (
            pre_tokenizer.get().split(batch)[0] for _, batch in text_batches(batches)
        )
        distinct, codes = sum(
            piece_batches, RaggedArray.from_lists([], np.uint8)
        ).distinct()
        top_pieces = distinct.take(
            np.argsort(-np.bincount(codes), kind="stable")[:limit]
        )
        lengths = encoder.get().encode(top_pieces).lengths
        yield pa.record_batch({"piece": top_pieces.to_binary(), "length": lengths})

    single_partition = sample.select("text").repartition(1)
    return single_partition.mapInArrow(
        select_top_pieces, "piece binary, length bigint"
    ).toArrow()


class _PreTokenizer:
    """Split texts into pre-tokens. A special token is one piece and terminates the preceding text."""

    def __init__(self, classes: np.ndarray, special_tokens: list[bytes]) -> None:
        self._classes = classes
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = (
            re.compile(b"|".join(map(re.escape, longest_first)))
            if special_tokens
            else None
        )

    def split(self, texts: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
        spans = self._special_spans(texts)
        segments = RaggedArray(
            texts.values, np.union1d(texts.offsets, np.array(spans, np.int64))
        )
        is_start = pre_token_starts(segments, self._classes)
        for start, stop in spans:
            is_start[start + 1 : stop] = False
        return split_at_boundaries(texts, is_start)

    def _special_spans(self, texts: RaggedArray) -> list[tuple[int, int]]:
        if self._special is None:
            return []
        content = texts.values.tobytes()
        offsets = texts.offsets.tolist()
        return [
            match.span()
            for start, stop in zip(offsets, offsets[1:])
            for match in self._special.finditer(content, start, stop)
        ]


def _build_cached_encoder(definition: str, capacity: int) -> PieceCache:
    """Build a cached encoder with regex splitting disabled, as its inputs are already pre-tokens."""
    tokenizer = load_plain_tokenizer(definition)
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=False, use_regex=False
    )
    return PieceCache(partial(encode_each, tokenizer), capacity)


def _get_special_tokens(definition: dict) -> list[bytes]:
    """Validate that the tokenizer splits texts as this module does, and return its added tokens."""
    pre_tokenizer_config = definition["pre_tokenizer"] or {}
    added_tokens = definition["added_tokens"]
    if (
        definition["normalizer"]
        or pre_tokenizer_config.get("type") != "ByteLevel"
        or pre_tokenizer_config["add_prefix_space"]
        or not pre_tokenizer_config.get("use_regex", True)
        or any(
            token[flag]
            for token in added_tokens
            for flag in ("single_word", "lstrip", "rstrip")
        )
    ):
        raise ValueError(
            "Token counts need a plain byte-level tokenizer without a normalizer"
        )
    return [token["content"].encode() for token in added_tokens]


@cache
def _tokenizer_character_classes() -> np.ndarray:
    def match_chars(pattern: str, text: str) -> str:
        return normalizers.Replace(Regex(f"[^{pattern}]+"), "").normalize_str(text)

    return build_character_classes(match_chars)

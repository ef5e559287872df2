"""Byte-level BPE using a ranks file, with long texts pre-tokenized in overlapping chunks.

The split pattern is stateless: once two scans share a boundary, they agree on all later ones. The
chunks of a text can therefore be scanned in separate tasks and stitched at the first boundary that
adjacent chunks share in their overlap. The stitched pre-tokens are then encoded as usual.
"""

from __future__ import annotations

import base64
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    flatten,
    lit,
    octet_length,
    posexplode_outer,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    xxhash64,
)

from cartreel.llm.arrays import RaggedArray, slice_by_budget
from cartreel.llm.corpus import (
    BATCH_BYTES,
    Batches,
    WorkerSingleton,
    map_texts,
    sanitize_texts,
)
from cartreel.llm.pieces import PieceCache
from cartreel.llm.splitting import (
    build_character_classes,
    split_at_boundaries,
    pre_token_starts,
)

# Boundaries this close to the end of a truncated chunk may depend on the bytes that follow it.
_LOOKAHEAD_BYTES = 8
_CACHED_PIECES = 1 << 20


def encode_texts(
    docs: DataFrame,
    ranks_path: str,
    chunk_bytes: int = 32 << 10,
    overlap_bytes: int = 256,
    with_decoded: bool = False,
) -> DataFrame:
    """Tokenize each row into ``doc_id, ids``, matching ``tiktoken`` with ``SPLIT_PATTERN``.

    No special tokens are used. The ids do not depend on ``chunk_bytes`` or ``overlap_bytes``, and
    texts that fit in one chunk skip the chunking shuffles. ``with_decoded`` adds a ``decoded``
    column with the bytes that the ids decode to.

    Null text is treated as empty and produces no ids. Duplicate rows are preserved, and empty input
    returns no rows. Texts are never truncated, and other columns are ignored.
    """
    codec = _broadcast_codec(docs, ranks_path)
    output_ddl = "ids array<int>" + (", decoded binary" if with_decoded else "")

    def encode(texts: RaggedArray, start_mask: np.ndarray) -> dict[str, pa.Array]:
        ids = codec.get().encode(texts, start_mask)
        decoded = (
            {"decoded": codec.get().decode(ids).to_binary()} if with_decoded else {}
        )
        return {"ids": ids.to_lists(), **decoded}

    def encode_single_chunks(texts: RaggedArray) -> list[pa.Array]:
        return list(encode(texts, codec.get().scan(texts)).values())

    def scan_chunks(chunks: RaggedArray) -> list[pa.Array]:
        start_masks = RaggedArray(codec.get().scan(chunks)[:-1], chunks.offsets)
        return [chunks.to_binary(), start_masks.to_binary()]

    def encode_stitched(batches: Batches) -> Batches:
        for batch in batches:
            chunk_offsets = batch["chunks"].offsets.to_numpy()
            for row_slice in slice_by_budget(chunk_offsets, BATCH_BYTES // chunk_bytes):
                rows = batch[row_slice]
                encoded = encode(*codec.get().stitch(rows["chunks"], chunk_bytes))
                yield pa.record_batch(
                    {"doc_id": rows["doc_id"], "copies": rows["copies"], **encoded}
                )

    texts_df = sanitize_texts(docs).withColumn("doc_id", col("doc_id").cast("long"))
    is_single_chunk = octet_length("text") <= chunk_bytes
    chunks_df = _split_into_chunks(
        texts_df.filter(~is_single_chunk), chunk_bytes, overlap_bytes
    )
    stitched_df = (
        map_texts(chunks_df, scan_chunks, "content binary, marks binary")
        .repartition("doc_id", "digest")
        .groupBy("doc_id", "digest", "copies")
        .agg(
            sort_array(collect_list(struct("number", "content", "marks"))).alias(
                "chunks"
            )
        )
        .mapInArrow(encode_stitched, f"doc_id bigint, copies bigint, {output_ddl}")
        .withColumn("copy", explode(sequence(lit(1), "copies")))
        .drop("copies", "copy")
    )
    return map_texts(
        texts_df.filter(is_single_chunk), encode_single_chunks, output_ddl
    ).unionByName(stitched_df)


def decode_ids(encoded_df: DataFrame, ranks_path: str) -> DataFrame:
    """Decode ``doc_id, ids`` rows into ``doc_id, decoded``, the concatenated raw token bytes.

    The result may not be valid UTF-8, since a token can hold a partial character. A null list
    decodes to empty bytes, and a list containing a null or unknown id decodes to null.
    """
    codec = _broadcast_codec(encoded_df, ranks_path)

    def decode(batches: Batches) -> Batches:
        for batch in batches:
            lengths = batch["ids"].value_lengths().fill_null(0).to_numpy()
            token_ids = batch["ids"].flatten().fill_null(-1).to_numpy()
            is_unknown = ~codec.get().knows(token_ids)
            decoded = codec.get().decode(
                RaggedArray.from_lengths(np.where(is_unknown, 0, token_ids), lengths)
            )
            has_unknown = RaggedArray.from_lengths(is_unknown, lengths).sums() > 0
            row_indices = pa.array(np.arange(len(decoded)), mask=has_unknown)
            yield batch.select(["doc_id"]).append_column(
                "decoded", decoded.to_binary().take(row_indices)
            )

    typed_df = encoded_df.select(
        col("doc_id").cast("long"), col("ids").cast("array<bigint>")
    )
    return typed_df.mapInArrow(decode, "doc_id bigint, decoded binary")


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a token-to-rank mapping from a file with a base64 token and its rank on each line."""
    lines = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def _split_into_chunks(
    texts_df: DataFrame, chunk_bytes: int, overlap_bytes: int
) -> DataFrame:
    """Split distinct rows into evenly partitioned chunks: ``doc_id, digest, number, text, copies``."""

    def split_bytes(content):
        starts = sequence(lit(1), octet_length(content), lit(chunk_bytes))
        return transform(
            starts, lambda start: substring(content, start, chunk_bytes + overlap_bytes)
        )

    # Wrap the bytes in a one-element array so the text is cast once rather than once per chunk.
    chunks = flatten(transform(array(col("text").cast("binary")), split_bytes))
    return (
        texts_df.select(
            "doc_id", xxhash64("text").alias("digest"), chunks.alias("pieces")
        )
        .select("doc_id", "digest", posexplode_outer("pieces").alias("number", "text"))
        .repartition("doc_id", "digest", "number")
        .groupBy("doc_id", "digest", "number", "text")
        .agg(count("*").alias("copies"))
    )


class _BpeCodec:
    def __init__(self, ranks: dict[bytes, int], char_classes: np.ndarray) -> None:
        self._classes = char_classes
        # This pattern matches the whole input, so tiktoken only applies BPE merges to the piece.
        encode_piece = _build_tiktoken_encoding(r"[\s\S]+", ranks).encode_ordinary
        self._cache = PieceCache(
            lambda misses: RaggedArray.from_lists([*map(encode_piece, misses)]),
            _CACHED_PIECES,
        )
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = RaggedArray.from_binary(
            pa.array(map(id_to_token.get, range(max(id_to_token) + 1)))
        )
        self._ids = np.array(list(id_to_token))

    def scan(self, texts: RaggedArray) -> np.ndarray:
        return pre_token_starts(texts, self._classes)

    def encode(self, texts: RaggedArray, start_mask: np.ndarray) -> RaggedArray:
        pieces, text_offsets = split_at_boundaries(texts, start_mask)
        return self._cache.encode(pieces).merge(text_offsets)

    def knows(self, ids: np.ndarray) -> np.ndarray:
        return np.isin(ids, self._ids)

    def decode(self, ids: RaggedArray) -> RaggedArray:
        return self._tokens.take(ids.values).merge(ids.offsets)

    def stitch(
        self, scanned_chunks: pa.ListArray, chunk_bytes: int
    ) -> tuple[RaggedArray, np.ndarray]:
        """Reassemble the full texts and their pre-token start mask from scanned chunks."""
        chunks = scanned_chunks.flatten()
        contents = RaggedArray.from_binary(chunks.field("content"))
        chunk_masks = RaggedArray.from_binary(chunks.field("marks"), np.bool_)
        chunk_indices = RaggedArray.from_lengths(
            np.arange(len(chunks)), scanned_chunks.value_lengths().to_numpy()
        )
        texts, start_masks = [], []
        for row in range(len(chunk_indices)):
            texts.append(
                np.concatenate([contents[i][:chunk_bytes] for i in chunk_indices[row]])
            )
            start_masks.append(
                self._resynchronize(
                    texts[-1], [chunk_masks[i] for i in chunk_indices[row]], chunk_bytes
                )
            )
        full_texts = RaggedArray.from_lengths(
            np.concatenate(texts), np.array([len(t) for t in texts])
        )
        return full_texts, np.concatenate([*start_masks, [True]])

    def _resynchronize(
        self, text: np.ndarray, chunk_masks: list[np.ndarray], chunk_bytes: int
    ) -> np.ndarray:
        """Merge a text's chunk masks, rescanning the rest if adjacent chunks share no boundary."""
        start_mask = np.zeros(len(text), bool)
        start_mask[0], sync_point, valid_end = True, 0, 1
        for offset, chunk_mask in zip(range(0, len(text), chunk_bytes), chunk_masks):
            overlap = start_mask[offset : max(valid_end, offset)]
            shared_starts = np.flatnonzero(overlap & chunk_mask[: len(overlap)])
            if not len(shared_starts):
                break
            sync_point = offset + shared_starts[0]
            end = offset + len(chunk_mask)
            start_mask[sync_point:end] = chunk_mask[shared_starts[0] :]
            if end == len(text):
                return start_mask
            valid_end = end - _LOOKAHEAD_BYTES
        start_mask[sync_point:] = self.scan(
            RaggedArray(text[sync_point:], np.array([0, len(text) - sync_point]))
        )[:-1]
        return start_mask


def _broadcast_codec(df: DataFrame, ranks_path: str) -> WorkerSingleton:
    return WorkerSingleton(
        df.sparkSession,
        _BpeCodec,
        read_ranks(ranks_path),
        _tiktoken_character_classes(),
    )


def _build_tiktoken_encoding(
    pattern: str, ranks: dict[bytes, int]
) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@cache
def _tiktoken_character_classes() -> np.ndarray:
    def extract_matches(pattern: str, text: str) -> str:
        byte_encoding = _build_tiktoken_encoding(
            pattern, {bytes([byte]): byte for byte in range(256)}
        )
        return bytes(byte_encoding.encode_ordinary(text)).decode()

    return build_character_classes(extract_matches)

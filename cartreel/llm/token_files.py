"""Write a corpus as a single stream of token ids in plane-shuffled files, and read it back.

The output folder contains ``ids/``, one file per range partition of documents (see ``plane_file``);
``documents/``, an index of each document's position in its file; and ``files/``, an index of each
file's offset in the stream. ``files/`` is written last, so a folder without it is incomplete.
"""

from __future__ import annotations

from itertools import accumulate, chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64
from tokenizers import Tokenizer

from cartreel.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    run_offsets,
    slices,
    slice_by_budget,
)
from cartreel.llm.blobs import create_blob, open_blob
from cartreel.llm.corpus import (
    Batches,
    WorkerSingleton,
    settle,
    text_batches,
    sanitize_texts,
)
from cartreel.llm.pieces import PieceCache, encode_each, load_plain_tokenizer
from cartreel.llm.plane_file import PlaneLayout, PlaneReader, PlaneWriter
from cartreel.llm.splitting import split_words
from cartreel.operators.joins import lookup
from cartreel.sources.files import to_qualified_uri

_DOCUMENTS_SCHEMA = "doc_id bigint, file string, offset bigint, n_tokens bigint"
_FILES_SCHEMA = "file string, first bigint"
_WORD_CACHE_SIZE = 1 << 20
_WORDS_PER_LINE = 64
_IDS_PER_BATCH = 1 << 20


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    by_word: bool = False,
    block_ids: int = 1 << 17,
    plane_bits: int = 8,
) -> None:
    """Encode every text, append ``end_id``, and write the ids to a new folder in ``doc_id`` order.

    Set ``by_word`` for a ``tokenizers`` model that drops whitespace and encodes words independently.
    Each worker then caches word encodings, which is many times faster and produces the same ids.

    Null texts are treated as empty and produce only ``end_id``. Null ``doc_id`` values sort last,
    ties are broken by a hash of the text, and duplicate rows are all written. Empty input produces
    a folder with no documents. Long texts span as many blocks as needed, and other columns are
    ignored.
    """
    spark = docs.sparkSession
    definition = Path(tokenizer_path).read_text("utf-8")
    max_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
    layout = PlaneLayout(block_ids, 2 if max_id < 1 << 16 else 4, plane_bits)
    encoder = WorkerSingleton(spark, _Encoder, definition, by_word)
    ids_folder = to_qualified_uri(spark, f"{folder}/ids")

    def write_partition(batches: Batches) -> Batches:
        first_batch = next(batches, None)
        if first_batch is None:
            return
        file_name, stream = create_blob(
            ids_folder, TaskContext.get().partitionId(), ".planes"
        )
        with stream:
            writer = PlaneWriter(stream, layout)
            for rows, texts in text_batches(chain([first_batch], batches)):
                ids = encoder.get().encode(texts).terminated(end_id)
                yield pa.record_batch(
                    {
                        "doc_id": rows["doc_id"].cast(pa.int64()),
                        "file": pa.repeat(file_name, len(ids)),
                        "offset": writer.count + ids.offsets[:-1],
                        "n_tokens": ids.lengths,
                    }
                )
                writer.write(ids.values)
            writer.finish()

    sort_keys = [col("doc_id").asc_nulls_last(), col("digest")]
    texts = sanitize_texts(docs).withColumn("digest", xxhash64("text"))
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    documents = settle(
        sorted_texts.mapInArrow(write_partition, _DOCUMENTS_SCHEMA),
        f"{folder}/documents",
    )
    _compute_file_offsets(documents).write.parquet(f"{folder}/files")


def read_token_files(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Return ``doc_id, start, n_tokens, ids`` for every document written by ``write_token_files``.

    ``start`` is the document's offset in the token stream. ``ids`` is an array or, if ``packed``,
    a binary value of little-endian 32-bit integers.
    """
    ids_folder = to_qualified_uri(spark, f"{folder}/ids")

    def read_partition(batches: Batches) -> Batches:
        for rows in chain.from_iterable(map(_contiguous_slices, batches)):
            lengths = rows["n_tokens"].to_numpy()
            start = rows["offset"][0].as_py()
            with open_blob(ids_folder, rows["file"][0].as_py()) as source:
                values = PlaneReader(source).read(start, start + int(lengths.sum()))
            ids = RaggedArray.from_lengths(values.astype("<i4"), lengths)
            metadata = rows.select(["doc_id", "start", "n_tokens"])
            yield metadata.append_column(
                "ids", ids.to_binary() if packed else ids.to_lists()
            )

    files = spark.read.schema(_FILES_SCHEMA).parquet(f"{folder}/files")
    documents = spark.read.schema(_DOCUMENTS_SCHEMA).parquet(f"{folder}/documents")
    ids_type = "binary" if packed else "array<int>"
    return (
        lookup(documents, files, ["file"])
        .withColumn("start", col("first") + col("offset"))
        .repartitionByRange(max(files.count(), 1), "start")
        .sortWithinPartitions("start")
        .mapInArrow(
            read_partition,
            f"doc_id bigint, start bigint, n_tokens bigint, ids {ids_type}",
        )
    )


class _Encoder:
    def __init__(self, definition: str, by_word: bool) -> None:
        self._tokenizer = load_plain_tokenizer(definition)
        self._words = (
            PieceCache(self._encode_words, _WORD_CACHE_SIZE) if by_word else None
        )

    def encode(self, texts: RaggedArray) -> RaggedArray:
        if self._words is None:
            return encode_each(self._tokenizer, texts.to_strings())
        words, doc_offsets = split_words(texts)
        return self._words.encode(words).merge(doc_offsets)

    def _encode_words(self, words: list[str]) -> RaggedArray:
        """Encode many words per line, which halves the cost, then split the ids by word offset."""
        word_starts = lengths_to_offsets(np.fromiter(map(len, words), np.int64) + 1)
        lines = [
            " ".join(words[line_slice])
            for line_slice in slices(len(words), _WORDS_PER_LINE)
        ]
        encodings = self._tokenizer.encode_batch(lines, add_special_tokens=False)
        ids = RaggedArray.from_lists([encoding.ids for encoding in encodings])
        starts_in_line = np.array(
            [start for encoding in encodings for start, _ in encoding.offsets], np.int64
        )
        token_starts = starts_in_line + np.repeat(
            word_starts[:-1:_WORDS_PER_LINE], ids.lengths
        )
        return RaggedArray(ids.values, np.searchsorted(token_starts, word_starts))


def _compute_file_offsets(documents: DataFrame) -> DataFrame:
    """Return each file's start offset in the token stream. Collects one row per file to the driver."""
    tokens_per_file = dict(documents.groupBy("file").agg(F.sum("n_tokens")).collect())
    file_names = sorted(tokens_per_file, key=lambda name: int(name.partition("-")[0]))
    starts = list(
        accumulate((tokens_per_file[name] for name in file_names), initial=0)
    )[:-1]
    table = pa.table(
        {"file": pa.array(file_names, pa.string()), "first": np.array(starts, np.int64)}
    )
    return documents.sparkSession.createDataFrame(table, _FILES_SCHEMA).coalesce(1)


def _contiguous_slices(batch: pa.RecordBatch) -> Batches:
    """Yield size-bounded slices of index rows whose token ids are contiguous in one file."""
    for start, stop in pairwise(run_offsets(batch["first"].to_numpy())):
        rows = batch[start:stop]
        for row_slice in slice_by_budget(
            lengths_to_offsets(rows["n_tokens"].to_numpy()), _IDS_PER_BATCH
        ):
            yield rows[row_slice]

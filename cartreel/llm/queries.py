"""Queries that run each corpus operator on a full table and summarize its result per row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
)

from cartreel.llm.byte_bpe import encode_texts
from cartreel.llm.collocations import mine_collocations
from cartreel.llm.decontamination import find_contamination
from cartreel.llm.embedding_dedup import group_embeddings
from cartreel.llm.item_matcher import PartialMatchSettings, MatchTolerance
from cartreel.llm.language_id import LanguageModel
from cartreel.llm.licenses import scan_licenses, summarize_licenses
from cartreel.llm.neighbor_graph import NNDescentSettings
from cartreel.llm.ngram_model import NgramModel
from cartreel.llm.repeats import find_repeats
from cartreel.llm.sharding import assign_shard_ids
from cartreel.llm.simhash import simhash_groups
from cartreel.llm.tables import read_corpus_table, get_tokenizer_path
from cartreel.llm.token_counts import count_tokens
from cartreel.llm.token_files import read_token_files, write_token_files
from cartreel.sources.scratch import new_output_path

CONTEXT_TOKENS = 512


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _is_held_out(num_folds: int) -> Column:
    """Return whether a document is in the held-out fold. Null ids are never held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % num_folds == 2, lit(False))


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, then read back each one's offset, length and checksum."""
    output_dir = new_output_path(spark, "tokens")
    tokenizer_path = get_tokenizer_path("word_bpe_49k.json")
    write_token_files(
        _read_documents(spark, data_dir),
        output_dir,
        tokenizer_path,
        end_id=1,
        by_word=True,
    )
    tokens_df = read_token_files(spark, output_dir, packed=True)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def trigram_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram model trained on six sevenths of the corpus."""
    docs_df = _read_documents(spark, data_dir)
    model = NgramModel.fit(
        docs_df.filter(~_is_held_out(7)), new_output_path(spark, "trigrams")
    )
    return model.score(docs_df).select(
        "doc_id",
        _is_held_out(7).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards of near-equal byte size, co-locating duplicates."""
    checksum = crc32(coalesce(col("text").cast("string"), lit(""))).alias("text_crc32")
    return assign_shard_ids(
        _read_documents(spark, data_dir), shards=8, keep=[checksum]
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens and flag documents that exceed a 512-token context window."""
    counts_df = count_tokens(
        _read_documents(spark, data_dir), get_tokenizer_path("byte_bpe_50k.json")
    )
    return counts_df.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SHA-256 digests of each document's token ids and of their decoded bytes."""
    ranks_path = get_tokenizer_path("byte_bpe_multi_50k.tiktoken")
    return encode_texts(
        _read_documents(spark, data_dir), ranks_path, with_decoded=True
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the removal of passages of 50 or more bytes that occur in earlier documents."""
    zero = lit(0).cast("long")
    removed_bytes = aggregate(
        "spans", zero, lambda acc, span: acc + span["stop"] - span["start"]
    )
    return find_repeats(_read_documents(spark, data_dir), min_bytes=50).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate embeddings within each label at a cosine similarity of 0.98."""
    embeddings_df = read_corpus_table(spark, data_dir, "embeddings")
    groups = group_embeddings(embeddings_df, NNDescentSettings(threshold=0.98))
    return groups.rows.withColumn("audited_recall", lit(groups.recall).cast("double"))


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and its near-duplicate group within Hamming distance 2."""
    groups_df = simhash_groups(
        _read_documents(spark, data_dir), shingle_words=3, radius=2
    )
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that contain all or part of a benchmark item, allowing up to 10% edits."""
    benchmark_df = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(
        _read_documents(spark, data_dir),
        benchmark_df,
        MatchTolerance(quotes=PartialMatchSettings()),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on three quarters of the corpus."""
    docs_df = _read_documents(spark, data_dir)
    predictions_df = LanguageModel.fit(docs_df.filter(~_is_held_out(4))).predict(
        docs_df
    )
    return predictions_df.select(
        "doc_id",
        _is_held_out(4).alias("held_out"),
        "lang_pred",
        "score",
        "bits_per_byte",
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's licenses by matching fixed phrases and license notices."""
    return summarize_licenses(
        scan_licenses(_read_documents(spark, data_dir), containment=0.8)
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 two- or three-word collocations per language by association score."""
    docs_df = _read_documents(spark, data_dir)
    return mine_collocations(
        docs_df, max_words=3, min_count=10, subsumption=0.5, top=2000
    )

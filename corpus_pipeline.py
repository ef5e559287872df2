"""Five-stage pipeline that cleans raw documents and tokenizes them into a training corpus.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory. All but the
last preserve the columns of ``docs``, and empty input produces empty output. Texts are never
truncated, and null ids sort last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2, size

from cartreel.llm.byte_bpe import encode_texts
from cartreel.llm.corpus import settle
from cartreel.llm.decontamination import drop_contaminated
from cartreel.llm.item_matcher import PartialMatchSettings, MatchTolerance
from cartreel.llm.language_id import LanguageModel
from cartreel.llm.repeats import remove_repeats
from cartreel.llm.simhash import drop_near_duplicates
from cartreel.llm.tables import read_corpus_table, get_tokenizer_path
from cartreel.sources.files import OwnedDirectory
from cartreel.sources.scratch import new_scratch_path, scratch_scope


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language ID model on the labelled rows and drop texts that match no known language.

    An unlabelled row is kept if its compression gain, in bits, is at least half that of labelled
    texts. Labels are trusted unless the text matches no language at all, so a mislabelled text in
    an unseen Latin-script language can pass. Null texts and texts without letters are dropped, and
    duplicate rows are kept or dropped together. Raises ``ValueError`` if the input is non-empty
    and no row has a ``lang`` label.
    """
    if "lang" not in docs.columns or docs.filter("lang is not null").isEmpty():
        if docs.isEmpty():
            return docs
        raise ValueError("No row is labelled with a 'lang' to learn the languages from")
    model = LanguageModel.fit(docs)
    has_label = col("lang").isNotNull()
    identified_unlabelled = model.keep_identified(
        docs.filter(~has_label), min_saving=0.5
    )
    return model.keep_identified(docs.filter(has_label)).union(identified_unlabelled)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id from each group.

    Null and blank texts count as duplicates of each other, so only one of them is kept.
    """
    return drop_near_duplicates(docs, shingle_words=3, radius=2)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove substrings of at least 50 bytes that occur in an earlier document.

    Documents left empty are dropped, but texts that were already null or empty are kept. Rows with
    the same id, including duplicate rows, are not deduplicated against each other. ``n_chars`` is
    recomputed, and is null for a null text.
    """
    deduplicated = remove_repeats(docs, min_bytes=50)
    if "n_chars" not in docs.columns:
        return deduplicated
    return deduplicated.withColumn("n_chars", length("text").cast("long"))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item or 13 consecutive words of one.

    The previous stage may have removed a substring from an item, so the remainder also counts as a
    match. Null and empty texts are kept, and duplicate rows are kept or dropped together.
    """
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    return drop_contaminated(
        docs, benchmark, MatchTolerance(quotes=PartialMatchSettings(words=13))
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents, returning ``doc_id, n_tokens, ids`` and the decoded text's SHA-256.

    Null texts are treated as empty, and duplicate rows are preserved.
    """
    ranks_path = get_tokenizer_path("byte_bpe_multi_50k.tiktoken")
    return encode_texts(docs, ranks_path, with_decoded=True).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        "ids",
        sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each intermediate result.

    When a cleaning stage finishes, its scratch tables and the previous stage's output are deleted.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    staging_path = new_scratch_path(spark, "stages")
    previous_output = None
    *cleaning_stages, (_, final_stage) = STAGES
    for name, stage in cleaning_stages:
        output_dir = OwnedDirectory(spark, staging_path, name)
        with scratch_scope(spark):
            docs = settle(stage(spark, docs, sf_dir), output_dir.path)
        if previous_output:
            previous_output.remove()
        previous_output = output_dir
    return final_stage(spark, docs, sf_dir)

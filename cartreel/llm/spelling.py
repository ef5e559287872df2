"""Group rare spelling variants under a more frequent word at edit distance 1.

Candidate pairs are generated with asymmetric signatures (Qin et al., 2011). The shorter word of a
pair emits its two halves as *chunks*, and the other emits positional *q-grams* of the same length.
A single edit leaves one chunk intact and shifts it by at most one position, so only q-grams within
that shift are generated. Chunks and q-grams are equi-joined, and candidates are verified by the
edit distance of the full words.

A chunk shared by many words, such as a common suffix, produces a skewed bucket. The edit must then
lie in the remainder of those words, so the bucket is split recursively on the chunks of the
remainders until it is small enough to join.
"""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    length,
    levenshtein,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    struct,
    translate,
    when,
)

from cartreel.llm.corpus import settle
from cartreel.operators.joins import lookup, repartition_if_small

# Runs of ASCII letters and the Latin-1 characters U+00C0 to U+00FF.
LATIN_RUNS = r"[A-Za-zÀ-ÿ]+"

# Buckets with more chunks than this are split further before joining.
MAX_GROUP_CHUNKS = 32


def word_occurrences(docs: DataFrame, pattern: str = LATIN_RUNS) -> DataFrame:
    """Return ``doc_id, word`` for every match of ``pattern`` in the full texts, lowercasing A-Z.

    Null texts yield no words, duplicate rows are all included, and other columns are ignored.
    """
    matches = explode(regexp_extract_all("text", lit(pattern), 0)).alias("word")
    word = col("word")
    # translate() is several times slower than lower(), which is equivalent for ASCII-only words.
    lowercased = when(octet_length(word) == length(word), lower(word)).otherwise(
        translate(word, ascii_uppercase, ascii_lowercase)
    )
    return (
        repartition_if_small(docs.select("doc_id", "text"))
        .select("doc_id", matches)
        .withColumn("word", lowercased)
    )


def group_spellings(
    occurrences: DataFrame, min_length: int = 5, min_count: int = 3, dominance: int = 2
) -> DataFrame:
    """Return ``word, form, root, n, n_near, form_n`` per word, given one row per occurrence.

    Only words with at least ``min_length`` code points and ``n`` >= ``min_count`` occurrences are
    included. ``n_near`` counts a word's neighbors at edit distance 1. The most frequent neighbor,
    with ties going to the lexicographically smallest, is the word's ``form`` if it occurs
    ``form_n`` >= ``dominance * n`` times; otherwise both columns are null. ``root`` is the end of
    the chain of forms, or the word itself if it has no form.

    Null words are dropped, and there is no maximum word length. Empty input returns no rows, and
    columns other than ``word`` are ignored.
    """
    if dominance <= 1:
        raise ValueError("A form must be more frequent than its variant")
    counts = occurrences.groupBy("word").agg(count("*").alias("n"))
    # A single CASE expression keeps the length filter from being pushed down to every occurrence.
    is_eligible = when(col("n") >= min_count, length("word") >= min_length).otherwise(
        False
    )
    words = settle(counts.filter(is_eligible))

    ranked_neighbor = struct((-col("other.n")).alias("lead"), "other.word", "other.n")
    neighbors = find_similar_word_pairs(words).selectExpr(
        "stack(2, a, b, b, a) as (own, other)"
    )
    neighbor_stats = neighbors.groupBy("own.word").agg(
        count("*").alias("n_near"), F.min(ranked_neighbor).alias("best")
    )
    form = when(col("best.n") >= dominance * col("n"), col("best"))
    word_forms = settle(
        words.join(neighbor_stats, "word", "left").select(
            "word",
            form["word"].alias("form"),
            "n",
            coalesce("n_near", lit(0)).alias("n_near"),
            form["n"].alias("form_n"),
        )
    )
    return word_forms.join(_resolve_roots(word_forms), "word", "left").select(
        "word", "form", coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def find_similar_word_pairs(words: DataFrame) -> DataFrame:
    """Return row pairs at edit distance 1, as structs ``a, b``, from a materialized word table.

    ``a`` has the shorter ``word``, or the lexicographically smaller one if the lengths are equal.
    """
    signatures = repartition_if_small(words).selectExpr(
        "struct(*) as entry",
        "word as rest",
        # Emit each word in three roles: chunk side, equal-length q-gram side, longer q-gram side.
        "stack(3, true, 0, false, 0, false, 1) as (is_chunk, extra)",
    )
    signatures = signatures.withColumn("bucket", expr("bigint(length(rest) - extra)"))
    pair_dfs = []
    while True:
        signatures = settle(_split_buckets(signatures.filter("length(rest) >= extra")))
        oversized_buckets = settle(_find_oversized_buckets(signatures))
        if oversized_buckets.isEmpty():
            return reduce(
                DataFrame.union, pair_dfs, _verify_candidate_pairs(signatures)
            ).distinct()
        pair_dfs.append(
            _verify_candidate_pairs(
                lookup(signatures, oversized_buckets, ["bucket"], "left_anti")
            )
        )
        signatures = lookup(
            signatures, oversized_buckets, ["bucket"], "left_semi"
        ).distinct()


def _split_buckets(signatures: DataFrame) -> DataFrame:
    """Remove each half of ``rest``, or each q-gram that could match it, and hash it into ``bucket``.

    Within a bucket, ``rest`` has the same length for all chunks and is ``extra`` longer for q-grams.
    """
    halves = "stack(2, 0, 0, size >> 1, 1, size >> 1, size - (size >> 1)) as (half, start, q)"
    return (
        signatures.withColumn("size", expr("length(rest) - extra"))
        .selectExpr("*", halves)
        .withColumn("place", expr("explode(sequence(start, start + extra))"))
        .selectExpr(
            "entry",
            "left(rest, place) || substr(rest, place + q + 1) as rest",
            "is_chunk",
            "extra",
            "xxhash64(bucket, half, substr(rest, place + 1, q)) as bucket",
        )
    )


def _find_oversized_buckets(signatures: DataFrame) -> DataFrame:
    """Return the splittable buckets with more than ``MAX_GROUP_CHUNKS`` chunks.

    A remainder of one code point cannot be halved, but then every pair in the bucket is a match.
    """
    chunk_counts = (
        signatures.filter("is_chunk and length(rest) > 1").groupBy("bucket").count()
    )
    return chunk_counts.filter(col("count") > MAX_GROUP_CHUNKS).select("bucket")


def _verify_candidate_pairs(signatures: DataFrame) -> DataFrame:
    chunks = signatures.filter("is_chunk").selectExpr("bucket", "entry as a")
    qgrams = signatures.filter("not is_chunk").selectExpr(
        "bucket", "extra", "entry as b"
    )
    candidates = lookup(qgrams, chunks, ["bucket"]).filter(
        "extra = 1 or a.word < b.word"
    )
    return candidates.filter(levenshtein("a.word", "b.word", 1) == 1).select("a", "b")


def _resolve_roots(word_forms: DataFrame) -> DataFrame:
    """Return ``word, root`` for each word with a ``form`` in a materialized table.

    Uses pointer jumping, so each iteration doubles the number of links followed.
    """
    pointers = word_forms.filter("form is not null").selectExpr("word", "form as root")
    while True:
        next_hops = settle(
            lookup(pointers, pointers.toDF("root", "further"), ["root"], "left")
        )
        if next_hops.filter("further is not null").isEmpty():
            return pointers
        pointers = next_hops.selectExpr("word", "coalesce(further, root) as root")

"""Collocation mining: find phrases whose words occur together far more often than separately.

All counts come from a single table of merged stripes (see ``stripes``). Stripe totals and elements
give the counts of candidates and their parts, and a stripe's largest element shows whether its
prefix is subsumed by a longer phrase.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    call_function,
    col,
    collect_list,
    desc,
    explode,
    expr,
    lit,
    map_values,
    pmod,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from cartreel.functions.numbers import decimal_product, ratio_at_least
from cartreel.functions.parsing import evaluate_once
from cartreel.llm.stripes import count_stripes
from cartreel.operators.joins import lookup
from cartreel.operators.ranking import first_per_group, top_k
from cartreel.sources.scratch import materialize

SCORE_SCALE = 1_000_000

# Number of partial top-k lists per language that each task merges.
_FAN_IN = 16


def mine_collocations(
    docs: DataFrame,
    max_words: int = 3,
    min_count: int = 10,
    subsumption: float = 0.5,
    top: int = 2000,
    bucket_bytes: int = 4 << 20,
) -> DataFrame:
    """Return ``lang, rank, phrase, a, l, r, n, score`` for the ``top`` phrases per ``lang``.

    Texts are ASCII-lowercased, split into segments on ``.,;:!?`` and line breaks, then into words
    on spaces and tabs; ``n`` is the language's total word count. A candidate has 2 to ``max_words``
    words and occurs ``a`` >= ``min_count`` times within segments. Each two-way split, whose parts
    occur ``l`` and ``r`` times, scores ``a * a / (l * r)`` in millionths, rounded down. The
    lowest-scoring split is used, or the first one on ties. A candidate is dropped if a longer one
    accounts for at least the fraction ``subsumption`` of its occurrences. Ties in score are broken
    by descending ``a``, then by the byte order of the phrase.

    Null text is treated as empty and a null language as ``und``. Duplicate rows and overlapping
    occurrences are all counted, and texts are never truncated. Empty input returns no rows, and
    other columns are ignored.
    """
    if max_words < 2 or min_count < 1:
        raise ValueError("Phrases have at least two words and occur at least once")
    stripes_df = count_stripes(docs, max_words, min_count, bucket_bytes)
    counts = materialize(_count_phrases(stripes_df))
    word_totals_df = counts.filter("phrase = ''").selectExpr("lang", "a as n")
    ranked_df = _top_k_per_language(_score_phrases(counts, min_count, subsumption), top)
    return lookup(ranked_df, materialize(word_totals_df), ["lang"]).select(
        "lang", col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"
    )


def _count_phrases(stripes_df: DataFrame) -> DataFrame:
    """Return each frequent ``lang, phrase``, its count ``a`` and its max extension count ``longer``."""
    totals_df = stripes_df.groupBy("lang", col("prefix").alias("phrase")).agg(
        F.sum("total").alias("a"),
        F.max(array_max(map_values("extensions"))).alias("longer"),
    )
    extensions_df = stripes_df.select(
        "lang", "prefix", explode("extensions").alias("word", "a")
    )
    extensions_df = extensions_df.selectExpr(
        "lang", "ltrim(prefix || ' ' || word) phrase", "a", "null"
    )
    # Emit the extensions that no stripe records: a phrase extends itself minus the first word, and
    # a prefix extends itself minus the last word.
    stack_expr = """stack(3,
        phrase, a, longer,
        if(words > 2, substring_index(phrase, ' ', 1 - words), null), null, a,
        if(words > 2 and is_prefix, substring_index(phrase, ' ', words - 1), null), null, a
    ) as (phrase, a, longer)"""
    return (
        totals_df.withColumn("is_prefix", lit(True))
        .union(extensions_df.withColumn("is_prefix", lit(False)))
        .withColumn("words", _word_count())
        .selectExpr("lang", stack_expr)
        .filter("phrase is not null")
        .groupBy("lang", "phrase")
        .agg(F.max("a").alias("a"), F.max("longer").alias("longer"))
    )


def _score_phrases(counts: DataFrame, min_count: int, subsumption: float) -> DataFrame:
    """Return ``lang, phrase, a, l, r, score`` for candidates not subsumed by a longer phrase."""
    count = col("a")
    extension_count = col("longer")
    is_subsumed = (extension_count >= min_count) & ratio_at_least(
        [extension_count], [count], subsumption
    )
    candidates_df = counts.filter(
        (count >= min_count) & (extension_count.isNull() | ~is_subsumed)
    )
    splits_expr = """flatten(transform(sequence(1, words - 1), k -> array(
        substring_index(phrase, ' ', k), substring_index(phrase, ' ', k - words))))"""
    # Materialize the splits: a large lookup scans its fact table twice, first to detect hot keys.
    parts_df = materialize(
        candidates_df.withColumn("words", _word_count())
        .filter(col("phrase").contains(" "))
        .selectExpr(
            "lang", "phrase", "a", f"posexplode({splits_expr}) as (place, part)"
        )
    )
    return (
        lookup(
            parts_df,
            counts.selectExpr("lang", "phrase as part", "a as total"),
            ["lang", "part"],
        )
        .groupBy("lang", "phrase", "a")
        .agg(sort_array(collect_list(struct("place", "total")))["total"].alias("parts"))
        .withColumn("cut", evaluate_once(_min_score_split(count, col("parts"))))
        .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    )


def _word_count() -> Column:
    return size(split("phrase", " "))


def _min_score_split(count: Column, part_counts: Column) -> Column:
    """Return ``score, k, l, r`` of the lowest-scoring split, given alternating ``l, r`` counts."""

    def score_split(k: Column) -> Column:
        left = part_counts[2 * k]
        right = part_counts[2 * k + 1]
        numerator = decimal_product(lit(SCORE_SCALE), count, count)
        denominator = decimal_product(left, right)
        score = call_function("div", numerator, denominator)
        return struct(
            score.alias("score"), k.alias("k"), left.alias("l"), right.alias("r")
        )

    return array_min(
        transform(sequence(lit(0), shiftright(size(part_counts), 1) - 1), score_split)
    )


def _top_k_per_language(scored_df: DataFrame, top: int) -> DataFrame:
    """Rank by tree-merging partial top-k lists, as Spark applies only small limits pre-shuffle."""
    order_by = [desc("score"), desc("a"), "phrase"]
    num_buckets = int(scored_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    df = scored_df.withColumn("list", pmod(xxhash64("phrase"), lit(num_buckets)))
    while num_buckets > 1:
        df = first_per_group(df, ["lang", "list"], order_by, top)
        df = df.withColumn("list", expr(f"list div {_FAN_IN}"))
        num_buckets = -(-num_buckets // _FAN_IN)
    return top_k(df.drop("list"), ["lang"], order_by, top)

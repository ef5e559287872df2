"""The text model: L2-normalized TF-IDF vectors of film descriptions over the full vocabulary.

MLlib's text stages are unsuitable: ``CountVectorizer`` caps the vocabulary and collects it to the
driver, and ``IDF`` gives zero weight to a term that appears in every film.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    log,
    posexplode,
    sort_array,
    sqrt,
    struct,
    xxhash64,
)

from cartreel.functions.parsing import evaluate_once
from cartreel.functions.text import ngrams, to_sql_literals, tokens
from cartreel.operators.joins import fits_broadcast, lookup, partition_by
from cartreel.operators.ranking import top_k
from cartreel.session import run_concurrently
from cartreel.sources.scratch import materialize, new_scratch_path, scratch_scope, store

FILM_KEY = ["catalog_id", "row_no"]
CATALOG_ORDER = ["row_no", "catalog_id"]

# Stop word lists up to this length are inlined in the query plan. Longer ones use an anti join.
MAX_INLINE_STOP_WORDS = 5_000


@dataclass(frozen=True)
class Analyzer:
    """Tokenizes text into terms. Stop words are removed first, so n-grams can span them.

    ``stop_words`` must have a ``word`` column. If omitted, Spark's English list is used.
    """

    stop_words: DataFrame | None = None
    ngram_range: tuple[int, int] = (1, 2)

    def term_counts(self, films: DataFrame) -> DataFrame:
        """Count the ``occurrences`` of each ``term`` in each materialized film's description."""
        # Descriptions are far smaller than their exploded terms, so partition them first and
        # aggregate without another shuffle.
        partitioned = partition_by(films.select(*FILM_KEY, "description"), "catalog_id")
        tokenized = self._without_stop_words(
            partitioned.select(*FILM_KEY, tokens(col("description")).alias("words"))
        )
        min_n, max_n = self.ngram_range
        terms = concat(*(ngrams(col("words"), n) for n in range(min_n, max_n + 1)))
        return (
            tokenized.select(*FILM_KEY, explode(terms).alias("term"))
            .groupBy(*FILM_KEY, "term")
            .agg(count("*").alias("occurrences"))
        )

    def _without_stop_words(self, films: DataFrame) -> DataFrame:
        if self.stop_words is None:
            stop_list = StopWordsRemover.loadDefaultStopWords("english")
        else:
            rows = (
                self.stop_words.select("word").dropna().take(MAX_INLINE_STOP_WORDS + 1)
            )
            stop_list = [row.word for row in rows]
        if len(stop_list) <= MAX_INLINE_STOP_WORDS:
            filtered_words = expr(
                f"filter(words, word -> word not in ({to_sql_literals(stop_list or [''])}))"
            )
            return films.withColumn("words", evaluate_once(filtered_words))
        exploded = films.select(
            *FILM_KEY, posexplode("words").alias("position", "word")
        )
        ordered_words = sort_array(collect_list(struct("position", "word")))["word"]
        filtered = lookup(
            exploded, self.stop_words.select("word"), ["word"], "left_anti"
        )
        return filtered.groupBy(*FILM_KEY).agg(ordered_words.alias("words"))


def document_frequency(counts: DataFrame) -> DataFrame:
    """Build the vocabulary: each ``term`` with ``doc_freq``, the number of films containing it."""
    return counts.groupBy("term").agg(count("*").alias("doc_freq"))


def _with_doc_freqs(counts: DataFrame, vocabulary: DataFrame, how: str) -> DataFrame:
    """Add each term's ``doc_freq``, keeping each film's counts in the same partition.

    A shuffle join on term spreads a film's rows across partitions. Without repartitioning, a later
    ``collect_list`` would shuffle nearly every row as a single-element list.
    """
    joined = lookup(counts, vocabulary, ["term"], how)
    return joined if fits_broadcast(vocabulary) else joined.repartition("catalog_id")


def build_unit_vectors(counts: DataFrame, n_films: int) -> DataFrame:
    """Build one L2-normalized TF-IDF vector per film from term counts that include ``doc_freq``.

    ``entries`` contains ``term, occurrences, doc_freq, weight``. Films with the same term counts,
    and therefore the same vector, share a 128-bit ``signature``.
    """
    idf = log((1 + n_films) / (1 + col("doc_freq"))) + 1
    hashes = (bit_xor(xxhash64(lit(salt), "term", "occurrences")) for salt in range(2))
    raw_vectors = (
        counts.withColumn("weight", col("occurrences") * idf)
        .groupBy(*FILM_KEY)
        .agg(
            concat_ws("-", *map(F.hex, hashes)).alias("signature"),
            collect_list(struct("term", "occurrences", "doc_freq", "weight")).alias(
                "raw"
            ),
            sqrt(F.sum(col("weight") * col("weight"))).alias("norm"),
        )
    )
    normalized = F.transform(
        "raw", lambda e: e.withField("weight", e["weight"] / col("norm"))
    )
    return raw_vectors.select(*FILM_KEY, "signature", normalized.alias("entries"))


def to_term_lists(vectors: DataFrame) -> DataFrame:
    """Convert vectors to the ``terms``, ``weights`` and ``doc_freqs`` arrays that searches use."""
    array_exprs = (
        f"entries.{field} as {field}s" for field in ("term", "weight", "doc_freq")
    )
    return vectors.selectExpr(*FILM_KEY, "signature", *array_exprs)


def to_shared_term_lists(vectors: DataFrame) -> DataFrame:
    """Like ``to_term_lists`` but half the size, for scoring films within the same model.

    Terms unique to a film are collapsed into one placeholder term, ``#`` followed by its signature.
    """
    shared = vectors.withColumn(
        "entries", evaluate_once(expr("filter(entries, e -> e.doc_freq > 1)"))
    )
    residual_norm = "sqrt(greatest(0D, aggregate(entries, 1D, (rest, e) -> rest - e.weight * e.weight)))"
    return shared.selectExpr(
        *FILM_KEY,
        "signature",
        "array_append(entries.term, '#' || signature) as terms",
        f"array_append(entries.weight, {residual_norm}) as weights",
        "array_append(entries.doc_freq, 1L) as doc_freqs",
    )


def limit_duplicate_vectors(vectors: DataFrame, k: int) -> DataFrame:
    """Keep the first ``k`` films in each group of identical vectors, numbered in ``copy``.

    Later duplicates have the same scores and lose the tie-break, so they never reach a top ``k``.
    """
    if fits_broadcast(vectors):
        return materialize(top_k(vectors, ["signature"], CATALOG_ORDER, k, "copy"))
    # Most films have no duplicate, so look up the few duplicate groups to avoid shuffling vectors.
    ranked_keys = top_k(
        vectors.select(*FILM_KEY, "signature"), ["signature"], CATALOG_ORDER, k + 1
    )
    member_ids = sort_array(collect_list(struct("rank", "catalog_id")))["catalog_id"]
    duplicate_groups = (
        ranked_keys.groupBy("signature")
        .agg(member_ids.alias("members"))
        .filter("size(members) > 1")
    )
    copy_number = expr("int(coalesce(array_position(members, catalog_id), 1))")
    numbered = lookup(
        vectors, materialize(duplicate_groups), ["signature"], "left"
    ).withColumn("copy", copy_number)
    return materialize(numbered.filter(col("copy").between(1, k)).drop("members"))


def matrix_shape(n_films: int, n_nonempty: int, vocabulary: DataFrame) -> DataFrame:
    """Return one row of size statistics for a film-term matrix with ``n_nonempty`` nonzero rows."""
    return vocabulary.agg(
        lit(n_films).cast("long").alias("films"),
        lit(n_films - n_nonempty).cast("long").alias("empty_films"),
        count("*").alias("terms"),
        count_if(col("term").contains(" ")).alias("word_pairs"),
        coalesce(F.sum("doc_freq"), lit(0)).alias("entries"),
    )


@dataclass(frozen=True)
class TextModel:
    """A TF-IDF model backed by three stored tables: ``films``, ``vocabulary`` and ``vectors``.

    A film without terms has no vector, but is included in the document count used for IDF.
    """

    films: DataFrame
    vocabulary: DataFrame
    vectors: DataFrame

    @classmethod
    def fit(
        cls, films: DataFrame, analyzer: Analyzer, folder: str | None = None
    ) -> TextModel:
        """Fit on the ``description`` column and write the model to ``folder`` or a scratch path."""
        folder = folder or new_scratch_path(films.sparkSession, "text-model")
        films = store(films, f"{folder}/films")
        with scratch_scope(films.sparkSession):
            counts = materialize(analyzer.term_counts(films))
            return cls._weighted(films, counts, document_frequency(counts), folder)

    @classmethod
    def _weighted(
        cls, films: DataFrame, counts: DataFrame, vocabulary: DataFrame, folder: str
    ) -> TextModel:
        vocabulary, n_films = run_concurrently(
            films.sparkSession,
            lambda: store(vocabulary, f"{folder}/vocabulary"),
            films.count,
        )
        # Most terms occur in a single film, so filtering them out makes the join much cheaper.
        joined = _with_doc_freqs(counts, vocabulary.filter("doc_freq > 1"), "left")
        vectors = build_unit_vectors(joined.fillna({"doc_freq": 1}), n_films)
        return cls(films, vocabulary, store(vectors, f"{folder}/vectors"))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> TextModel:
        tables = ("films", "vocabulary", "vectors")
        return cls(*(spark.read.parquet(f"{folder}/{table}") for table in tables))

    def weights(self) -> DataFrame:
        """Return the vectors in long format, with one row per film and term."""
        return self.vectors.select(*FILM_KEY, inline("entries"))

    def shape(self) -> DataFrame:
        return matrix_shape(self.films.count(), self.vectors.count(), self.vocabulary)

    def pruned(self, min_doc_freq: int) -> TextModel:
        """Return a model without the terms below ``min_doc_freq``, with vectors renormalized.

        Bigrams are not rebuilt, and the document count is unchanged. Only an unpruned model can
        tell when a term reaches the threshold, so call ``revise`` on that and prune afterwards.
        """
        if min_doc_freq <= 1:
            return self
        is_frequent = col("doc_freq") >= min_doc_freq
        vectors = materialize(
            build_unit_vectors(self.weights().filter(is_frequent), self.films.count())
        )
        return TextModel(self.films, self.vocabulary.filter(is_frequent), vectors)

    def transform(self, films: DataFrame, analyzer: Analyzer) -> DataFrame:
        """Materialize vectors for films outside the model, dropping out-of-vocabulary terms."""
        counts = analyzer.term_counts(materialize(films))
        in_vocabulary = _with_doc_freqs(counts, self.vocabulary, "inner")
        return materialize(build_unit_vectors(in_vocabulary, self.films.count()))

    def revise(
        self,
        deleted_ids: DataFrame,
        inserted_films: DataFrame,
        analyzer: Analyzer,
        folder: str,
    ) -> TextModel:
        """Apply deletes and inserts incrementally, writing the updated model to a new folder.

        An updated film appears in both inputs. Only inserted descriptions are tokenized; all other
        films are reweighted from their stored term counts.
        """
        deleted_ids, inserted_films = materialize(
            deleted_ids.select("catalog_id")
        ), materialize(inserted_films)
        retained_films = self.films.join(deleted_ids, "catalog_id", "left_anti")
        films = store(
            retained_films.unionByName(inserted_films, allowMissingColumns=True),
            f"{folder}/films",
        )
        inserted_counts = materialize(analyzer.term_counts(inserted_films))

        def get_stored_counts(how: str) -> DataFrame:
            selected = self.vectors.join(deleted_ids, "catalog_id", how)
            return selected.select(*FILM_KEY, inline("entries")).select(
                *inserted_counts.columns
            )

        vocabulary = (
            self.vocabulary.unionByName(
                inserted_counts.selectExpr("term", "1L as doc_freq")
            )
            .unionByName(
                get_stored_counts("left_semi").selectExpr("term", "-1L as doc_freq")
            )
            .groupBy("term")
            .agg(F.sum("doc_freq").alias("doc_freq"))
            .filter("doc_freq > 0")
        )
        counts = get_stored_counts("left_anti").unionByName(inserted_counts)
        return self._weighted(films, counts, vocabulary, folder)

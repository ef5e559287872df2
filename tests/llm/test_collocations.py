"""Tests for stripe-based collocation mining against brute-force phrase counts."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cartreel.llm import collocations, stripes
from cartreel.llm.collocations import mine_collocations
from cartreel.llm.parcels import BucketRecords
from cartreel.llm.queries import phrase_collocations
from cartreel.llm.queries_sql import PHRASE_COLLOCATIONS
from tests.llm.corpora import (
    documents,
    query_documents,
    make_edge_case_rows,
    make_random_text,
    encode_utf8,
)
from tests.support import assert_same_rows, get_data_dir, make_df, tuples

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"


def brute_force_collocations(rows, max_words=3, min_count=10, top_k=2000):
    counts = defaultdict(Counter)
    for _, text, lang in rows:
        for segment in re.split(r"[.,;:!?\n-\r]", encode_utf8(text).lower().decode()):
            words = tuple(re.findall(r"[^ \t]+", segment))
            for size in range(1, max_words + 1):
                phrases = (words[i : i + size] for i in range(len(words) - size + 1))
                counts["und" if lang is None else lang].update(phrases)
    expected = []
    for lang, freq in counts.items():
        candidates = [
            phrase
            for phrase, count in freq.items()
            if len(phrase) > 1 and count >= min_count
        ]
        subsumed = {
            longer[i:j]
            for longer in candidates
            for i in range(len(longer))
            for j in range(i + 1, len(longer) + 1)
            if j - i < len(longer) and 2 * freq[longer] >= freq[longer[i:j]]
        }
        total_words, scored = (
            sum(count for phrase, count in freq.items() if len(phrase) == 1),
            [],
        )
        for p in set(candidates) - subsumed:
            splits = [(freq[p[:k]], freq[p[k:]]) for k in range(1, len(p))]
            left, right = min(
                splits, key=lambda split: 10**6 * freq[p] ** 2 // (split[0] * split[1])
            )
            scored.append(
                (
                    " ".join(p),
                    freq[p],
                    left,
                    right,
                    total_words,
                    10**6 * freq[p] ** 2 // (left * right),
                )
            )
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        expected += [(lang, rank, *row) for rank, row in enumerate(scored[:top_k], 1)]
    return expected


def test_drops_bigram_subsumed_by_longer_phrase(spark):
    rows = [
        (1, "New York City. " * 4 + "new\tyork, " * 3 + "york city! " * 5 + "new", "en")
    ]
    expected = [
        ("en", 1, "york city", 9, 12, 9, 29, 750_000),
        ("en", 2, "new york city", 4, 8, 9, 29, 222_222),
    ]
    assert_same_rows(
        mine_collocations(documents(spark, rows, LABELLED_SCHEMA), min_count=4),
        expected,
    )


@pytest.mark.parametrize(("max_words", "min_count", "top"), [(3, 3, 1500), (4, 1, 40)])
def test_edge_case_rows_and_languages_match_brute_force(
    any_spark, max_words, min_count, top
):
    languages = ["ka", None, "und", "", "a b\né"]
    texts = [
        *make_edge_case_rows(8000) * 3,
        (40, "ha " * 500),
        (41, "la. la, la; la: la! la?\x0bla\x1cla"),
    ]
    rows = [(*row, languages[i % 5]) for i, row in enumerate(texts * 2)]
    docs = documents(any_spark, rows, LABELLED_SCHEMA)
    actual = mine_collocations(docs, max_words, min_count, top=top)
    assert_same_rows(actual, brute_force_collocations(rows, max_words, min_count, top))


@pytest.mark.parametrize(("max_words", "prefix"), [(3, "of the"), (4, "the")])
def test_splitting_hot_prefixes_preserves_counts(spark, monkeypatch, max_words, prefix):
    monkeypatch.setattr(stripes.parcels, "FAN_OUT", 4)
    rows = [
        (i, " of the ".join(make_random_text(i % 400, 12).split()), "ka")
        for i in range(1500)
    ]
    docs = documents(spark, rows, LABELLED_SCHEMA)
    hot_stripes = stripes.count_stripes(docs, max_words, bucket_bytes=8000).filter(
        col("prefix") == prefix
    )
    num_slices, total = hot_stripes.agg(F.count("*"), F.sum("total")).first()
    assert num_slices > 5 and total == 1500 * 11
    actual = mine_collocations(docs, max_words, bucket_bytes=8000)
    assert_same_rows(actual, brute_force_collocations(rows, max_words))


def test_partial_aggregation_preserves_stripes():
    batch = pa.record_batch({"lang": ["00"], "text": ["a b a c. a b"]})
    local_stripes = [*stripes._build_local_stripes(iter([batch] * 3), 2)]
    outgoing = [part.to_mail(np.ones(len(part.keys), int), 1) for part in local_stripes]
    content = np.concatenate([part.texts.values for part in outgoing])
    incoming = BucketRecords(
        0, np.concatenate([part.records for part in outgoing]), content
    )
    combined = stripes._merge_partial_stripes(incoming)
    assert 3 * len(combined.records) == len(incoming.records)
    assert sorted(
        tuples(pa.table(stripes._MergedStripes.of(combined, 7).to_rows(7)))
    ) == [
        (b"00 ", 18, [b"a "], [9]),
        (b"00 a ", 9, [], []),
    ]


def test_scores_are_exact_beyond_64_bits_and_ties_use_first_split(spark):
    count = 10**15 + 1
    rows = [
        (count, [count + 1, count, count, count + 2]),
        (count, [count, count, 3 * count, count]),
    ]
    counts_df = make_df(spark, rows, "a bigint, parts array<bigint>")
    splits = counts_df.select(
        collocations._min_score_split(col("a"), col("parts")).alias("cut")
    )
    assert tuples(splits.select("cut.*")) == [
        (999_999, 0, count + 1, count),
        (333_333, 1, 3 * count, count),
    ]


def test_input_without_phrases_returns_no_rows(spark):
    for rows in ([], [(1, None, None), (2, "", "en"), (3, "one. " * 20, "en")]):
        assert tuples(mine_collocations(documents(spark, rows, LABELLED_SCHEMA))) == []


def test_matches_reference_sql_on_sample_data(spark):
    expected = query_documents(PHRASE_COLLOCATIONS, "sf0.01")
    assert len(expected) > 1000
    assert_same_rows(
        phrase_collocations(spark, get_data_dir("sf0.01")).toArrow(), expected
    )


def test_phrase_splits_are_materialized_before_lookup(cramped, monkeypatch):
    plans, original_lookup = [], collocations.lookup

    def lookup_spy(facts, *args):
        plans.append(facts._jdf.queryExecution().optimizedPlan().toString())
        return original_lookup(facts, *args)

    monkeypatch.setattr(collocations, "lookup", lookup_spy)
    rows = [("en", "new york", 10), ("en", "new", 40), ("en", "york", 10)]
    counts = make_df(
        cramped, rows, "lang string, phrase string, a bigint, longer bigint"
    )
    scored = collocations._score_phrases(counts, 10, 0.5)
    assert tuples(scored) == [("en", "new york", 10, 40, 10, 250_000)]
    assert plans and not any("Generate" in plan for plan in plans)

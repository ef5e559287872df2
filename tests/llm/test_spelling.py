"""Test spelling groups against a brute-force search of all single edits. The misspellings are synthetic."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from itertools import product

import pytest

from cartreel.llm import spelling
from cartreel.llm.spelling import (
    group_spellings,
    find_similar_word_pairs,
    word_occurrences,
)
from cartreel.sources.scratch import materialize
from tests.llm.corpora import documents, make_edge_case_rows, load_sample_rows
from tests.support import assert_same_rows, make_df, tuples


def runs(text):
    return [
        word.encode().lower().decode()
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or "")
    ]


def neighbors(words) -> dict[str, set[str]]:
    neighbors_by_word = {word: set() for word in words}
    substitution_groups = defaultdict(set)
    for word in words:
        for pos in range(len(word)):
            substitution_groups[word[:pos], word[pos + 1 :]].add(word)
            if (deletion_variant := word[:pos] + word[pos + 1 :]) in neighbors_by_word:
                neighbors_by_word[word].add(deletion_variant)
                neighbors_by_word[deletion_variant].add(word)
    for group in substitution_groups.values():
        for word in group:
            neighbors_by_word[word] |= group - {word}
    return neighbors_by_word


def brute_force_corrections(occurrences, min_length=5, min_count=3):
    counts = {w: n for w, n in Counter(occurrences).items() if len(w) >= min_length}
    counts = {word: n for word, n in counts.items() if n >= min_count}
    neighbors_by_word = neighbors(counts)
    corrections = {}
    for word, candidates in neighbors_by_word.items():
        best = min(
            candidates,
            key=lambda candidate: (-counts[candidate], candidate),
            default=None,
        )
        corrections[word] = (
            best if candidates and counts[best] >= 2 * counts[word] else None
        )

    def find_root(word):
        return word if corrections[word] is None else find_root(corrections[word])

    return [
        (w, c, find_root(w), counts[w], len(neighbors_by_word[w]), counts.get(c))
        for w, c in corrections.items()
    ]


def test_corrections_require_double_frequency_and_resolve_to_root(spark):
    counts = {
        "colour": 24,
        "color": 12,
        "colors": 6,
        "colorz": 3,
        "dolor": 7,
        "dolore": 2,
    }
    counts |= {"tied": 50, "tiedx": 3, "tiedb": 6, "tiedé": 6, "alone": 3, None: 9}
    words_df = documents(
        spark, [(w,) for w, n in counts.items() for _ in range(n)], "word string"
    )
    expected = [
        ("colour", None, "colour", 24, 1, None),
        ("color", "colour", "colour", 12, 4, 24),
        ("colors", "color", "colour", 6, 2, 12),
        ("colorz", "color", "colour", 3, 2, 12),
        ("dolor", None, "dolor", 7, 1, None),
        ("tiedx", "tiedb", "tiedb", 3, 2, 6),
        ("tiedb", None, "tiedb", 6, 2, None),
        ("tiedé", None, "tiedé", 6, 2, None),
        ("alone", None, "alone", 3, 0, None),
    ]
    assert_same_rows(group_spellings(words_df), expected)


def test_handles_edge_cases_long_words_and_long_correction_chains(any_spark):
    chain_text = " ".join(f"Chain{'s' * step} " * (3 << step) for step in range(7))
    rows = [
        *make_edge_case_rows(3000) * 3,
        (40, chain_text),
        *[(41, "z" * 2999 + " ÉCOLES École×")] * 6,
    ]
    expected = brute_force_corrections(word for _, text in rows for word in runs(text))
    assert {row[2] for row in expected} >= {"chainssssss", "z" * 2999, "Écoles"}
    assert_same_rows(
        group_spellings(word_occurrences(documents(any_spark, rows))), expected
    )


@pytest.mark.parametrize("limit", [2, 1000])
def test_splitting_skewed_chunks_preserves_all_pairs(spark, monkeypatch, limit):
    monkeypatch.setattr(spelling, "MAX_GROUP_CHUNKS", limit)
    short_words = [
        "".join(letters)
        for size in range(5)
        for letters in product("a😀c", repeat=size)
    ]
    words = {*short_words, *(w + "ization" for w in short_words)}
    words_df = materialize(make_df(spark, [(word,) for word in words], "word string"))
    neighbors_by_word = neighbors(words)
    expected = [
        (a, b) for a in words for b in neighbors_by_word[a] if (len(a), a) < (len(b), b)
    ]
    assert_same_rows(
        find_similar_word_pairs(words_df).select("a.word", "b.word").toDF("a", "b"),
        expected,
    )


def test_handles_empty_input_and_rejects_invalid_dominance(spark):
    assert tuples(group_spellings(word_occurrences(documents(spark, [])))) == []
    with pytest.raises(ValueError, match="more frequent"):
        group_spellings(word_occurrences(documents(spark, [])), dominance=1)


def test_corrections_match_brute_force_on_sample_dataset(spark):
    rows = load_sample_rows()
    expected = brute_force_corrections(word for _, text in rows for word in runs(text))
    assert_same_rows(
        group_spellings(word_occurrences(documents(spark, rows))), expected
    )

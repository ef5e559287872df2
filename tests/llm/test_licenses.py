"""Test license scans against a brute-force comparison of all blocks and templates. The texts are synthetic."""

from __future__ import annotations

import random
import re
from fractions import Fraction
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from cartreel.llm import set_join
from cartreel.llm.arrays import RaggedArray
from cartreel.llm.license_notices import NOTICES, LICENSE_PHRASES, LicenseTemplate
from cartreel.llm.licenses import scan_licenses, summarize_licenses
from cartreel.llm.queries import document_licenses
from cartreel.llm.queries_sql import LICENSE_MENTIONS
from tests.llm.corpora import (
    documents,
    query_documents,
    make_edge_case_rows,
    make_random_text,
    load_sample_rows,
    encode_utf8,
)
from tests.support import assert_same_rows, get_data_dir, tuples

token_sets = st.sets(st.integers(0, 11)).map(sorted)


def tokenize_words(text):
    return re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", encode_utf8(text).lower())


def places(words, phrase):
    phrase_words = tokenize_words(phrase)
    return [
        i for i in range(len(words)) if words[i : i + len(phrase_words)] == phrase_words
    ]


def brute_force_license_matches(doc_id, text, threshold):
    words, notices = tokenize_words(text), []
    mentions = sorted(
        (i, label) for p, label in LICENSE_PHRASES.items() for i in places(words, p)
    )
    for template_id, (label, key_phrase, template_text) in enumerate(NOTICES):
        template_words = set(tokenize_words(template_text))
        stride = next(
            size
            for size in (8, 16, 32, 64)
            if size >= len(tokenize_words(template_text))
        )
        for start in range(0, max(len(words) - stride, 1), stride):
            block = words[start : start + 2 * stride]
            if (
                containment := Fraction(
                    len(template_words & set(block)), len(template_words)
                )
            ) >= Fraction(threshold):
                has_key_phrase = bool(places(block, key_phrase))
                notices.append(
                    (
                        start,
                        start + len(block),
                        template_id,
                        float(containment),
                        has_key_phrase,
                        label,
                    )
                )
    return (
        doc_id,
        len(words),
        mentions,
        sorted(notices, key=lambda notice: notice[0:3:2]),
    )


@given(
    st.lists(token_sets.filter(len), min_size=1, max_size=6),
    st.lists(token_sets, max_size=12),
    st.sampled_from(["0.1", "0.5", "0.8", "1"]),
    st.sampled_from([1, 1000]),
)
def test_prefix_index_join_matches_brute_force(
    templates, blocks, threshold, tokens_per_step
):
    index = set_join.PrefixIndex(templates, 12, float(threshold))
    with patch.object(set_join, "_TOKENS_PER_STEP", tokens_per_step):
        batches = list(index.join(RaggedArray.from_lists(blocks, np.int64)))
    expected = [
        (b, t, overlap / len(template))
        for b, block in enumerate(blocks)
        for t, template in enumerate(templates)
        if (overlap := len({*block} & {*template}))
        >= Fraction(threshold) * len(template)
    ]
    assert [match for batch in batches for match in zip(*batch)] == expected


@pytest.mark.parametrize("threshold", ["0.8", "0.45"])
def test_scan_matches_brute_force_on_edge_cases_and_noisy_notices_at_varied_offsets(
    spark, threshold
):
    rng = random.Random(0)
    rows = [*make_edge_case_rows(3000), (50, "cc"), (51, "by CC-BY cc\nby cc by é")]
    for i in range(150):
        words = NOTICES[i % len(NOTICES)].text.split()
        noisy_words = [
            word if rng.random() < 0.85 else rng.choice(["", "x y"]) for word in words
        ]
        rows.append(
            (
                100 + i,
                " ".join(
                    [make_random_text(i, i % 41), *noisy_words, make_random_text(0, 9)]
                ),
            )
        )
    scan_rows = tuples(
        scan_licenses(documents(spark, rows), containment=float(threshold))
    )
    actual = [
        (*r[:2], *([tuple(s.values()) for s in structs] for structs in r[2:]))
        for r in scan_rows
    ]
    expected = [brute_force_license_matches(*row, threshold) for row in rows]
    assert 50 < sum(bool(row[3]) for row in expected) <= 151
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_key_phrase_disambiguates_similar_notices(spark):
    lgpl_notice = (
        "This library is free software; you can redistribute it and/or modify it under the terms "
        "of the GNU Lesser General Public License as published by the Free Software Foundation."
    )
    rows = [
        (1, lgpl_notice),
        (2, "Released under the MIT license. (C) me; ALL rights reserved!"),
    ]
    rows += [
        (3, "Der Mann mit dem Hut is licensed under the Apache License."),
        (4, None),
    ]
    expected = [
        (1, 30, 1, 20, 20, "gpl", "gpl,lgpl", 24 / 25),
        (2, 10, 1, 7, 7, "reserved", "mit,reserved", 1.0),
        (3, 11, 0, None, None, "", "apache", 1.0),
        (4, 0, 0, None, None, "", "", 0.0),
    ]
    assert_same_rows(
        summarize_licenses(scan_licenses(documents(spark, rows))), expected
    )


def test_custom_templates_and_empty_inputs(spark):
    docs = documents(spark, [(1, "For internal use only")])
    custom_template = LicenseTemplate("own", "use", "use only")
    assert tuples(
        summarize_licenses(scan_licenses(docs, [custom_template], {})).select("labels")
    ) == [("own",)]
    assert tuples(scan_licenses(docs, [], {})) == [(1, 4, [], [])]
    assert tuples(scan_licenses(documents(spark, []))) == []
    with pytest.raises(ValueError, match="needs a word"):
        scan_licenses(docs, [custom_template._replace(text="...")])


def test_licenses_match_reference_on_sample_dataset(spark):
    actual = document_licenses(spark, get_data_dir("sf0.01")).toArrow()
    expected = query_documents(LICENSE_MENTIONS, "sf0.01")
    assert_same_rows(actual.select(expected.column_names), expected)
    labels = dict(tuples(actual.select(["doc_id", "labels"])))
    rows = load_sample_rows(scale="sf0.01")
    for label, name in (
        ("mit", "MIT License"),
        ("apache", "Apache L"),
        ("cc-by-nc", "CC BY-NC"),
    ):
        expected_ids = {doc_id for doc_id, text in rows if name.lower() in text.lower()}
        assert expected_ids and expected_ids == {
            i for i in labels if label in labels[i].split(",")
        }

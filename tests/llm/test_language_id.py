"""Test language ID code lengths against a byte-by-byte PPM coder, and check held-out accuracy."""

from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict

import pytest

from cartreel.llm.language_id import LanguageModel
from cartreel.llm.queries import document_languages
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    make_edge_case_rows,
    make_random_text,
    load_sample_rows,
    encode_utf8,
)
from tests.support import assert_same_rows, get_data_dir, tuples

LABELLED_SCHEMA = "text string, lang string"

# The languages and their texts are synthetic.
TRAINING_TEXTS = {
    "ka": [make_random_text(1, 300), make_random_text(2, 200)],
    "ne": ["the nether thing then and there " * 20],
}


class ReferenceCoder:
    def __init__(self, texts, order):
        self.order = order
        self.seen = defaultdict(Counter)
        for text in texts:
            for context, byte in self.steps(text):
                for start in range(order + 1):
                    self.seen[context[start:]][byte] += 1

    def steps(self, text):
        padded = b"\xff" * self.order + encode_utf8(text)
        return [
            (padded[pos : pos + self.order], byte)
            for pos, byte in enumerate(encode_utf8(text))
        ]

    def chance(self, context, byte):
        escape_prob, excluded = 1.0, set()
        for start in range(self.order + 1):
            if counts := self.seen.get(context[start:]):
                total = sum(
                    n for symbol, n in counts.items() if symbol not in excluded
                ) + len(counts)
                if byte in counts:
                    return escape_prob * counts[byte] / total
                escape_prob, excluded = escape_prob * len(counts) / total, set(counts)
        return escape_prob / (256 - len(excluded))

    def bits(self, text):
        return -sum(math.log2(self.chance(*step)) for step in self.steps(text))


def fit(spark, **settings):
    rows = [(text, lang) for lang, texts in TRAINING_TEXTS.items() for text in texts]
    invalid_rows = [("unlabelled words", None), (None, "xx"), ("", "yy")]
    return LanguageModel.fit(
        documents(spark, rows + rows[:1] + invalid_rows, LABELLED_SCHEMA), **settings
    )


def test_reference_byte_probabilities_sum_to_one():
    coder = ReferenceCoder(TRAINING_TEXTS["ka"], 3)
    for context in (b"kal", b"zka", b"zzz", b"\xff\xff\xff"):
        assert sum(coder.chance(context, byte) for byte in range(256)) == pytest.approx(
            1
        )


@pytest.mark.parametrize("order", [0, 3, 6])
def test_code_lengths_match_reference_on_edge_cases(spark, order):
    coders = {
        lang: ReferenceCoder(texts, order) for lang, texts in TRAINING_TEXTS.items()
    }
    rows = [*make_edge_case_rows(1500), (50, "then the other"), (51, "e")]
    expected = []
    for doc_id, text in rows:
        if not any(map(str.isalpha, text or "")):
            expected.append((doc_id, "und", 0.0, None))
            continue
        bits_by_lang = {lang: coder.bits(text) for lang, coder in coders.items()}
        best_lang = min(bits_by_lang, key=bits_by_lang.get)
        score = 1 / sum(
            2 ** (bits_by_lang[best_lang] - bits) for bits in bits_by_lang.values()
        )
        expected.append(
            (doc_id, best_lang, score, bits_by_lang[best_lang] / len(encode_utf8(text)))
        )
    assert_same_rows(fit(spark, order=order).predict(documents(spark, rows)), expected)


def test_ties_resolve_to_first_language_and_sample_size_is_capped(spark):
    labelled_df = documents(
        spark, [("ababab" + "c" * 50, "second"), ("ababab", "first")], LABELLED_SCHEMA
    )
    model = LanguageModel.fit(labelled_df, sample_bytes=12)
    assert tuples(model.predict(documents(spark, [(1, "ccc")])))[0][:3] == (
        1,
        "first",
        0.5,
    )


def test_long_texts_do_not_dominate_training_sample(spark):
    rows = [(char * 2000, "ka") for char in "0123"] + [
        (make_random_text(i, 8), "ka") for i in range(9)
    ]
    model = LanguageModel.fit(
        documents(spark, rows, LABELLED_SCHEMA), order=6, sample_bytes=4500
    )
    predictions_df = model.predict(
        documents(spark, [(i, make_random_text(i, 8)) for i in range(9)])
    )
    assert all(bits_per_byte < 1.4 for *_, bits_per_byte in tuples(predictions_df))


def test_filters_out_unknown_languages(spark):
    known_rows = [
        (1, make_random_text(7, 30)),
        (1, make_random_text(7, 30)),
        (None, "the thing"),
    ]
    docs = documents(
        spark, [*known_rows, (2, None), (3, "12 !"), (4, "日本語のテキスト")]
    )
    identified_df = fit(spark).keep_identified(docs)
    assert identified_df.columns == docs.columns
    assert_same_rows(
        identified_df,
        [(*row, *["mine"] * len(CONFLICTING_COLUMN_NAMES)) for row in known_rows],
    )


def test_handles_empty_input(spark):
    model = LanguageModel.fit(documents(spark, [], LABELLED_SCHEMA))
    assert tuples(model.predict(documents(spark, []))) == []
    assert tuples(model.predict(documents(spark, [(1, "words")]))) == [
        (1, "und", 0.0, None)
    ]


def test_held_out_accuracy_on_sample_dataset(spark):
    true_labels = dict(load_sample_rows("doc_id", "lang", scale="sf0.01"))
    predictions = tuples(document_languages(spark, get_data_dir("sf0.01")))
    expected_split = [
        (doc_id, zlib.crc32(b"%d" % doc_id) % 4 == 2) for doc_id in true_labels
    ]
    assert_same_rows([row[:2] for row in predictions], expected_split)
    correct = [
        lang == true_labels[doc_id]
        for doc_id, held_out, lang, *_ in predictions
        if held_out
    ]
    assert sum(correct) / len(correct) > 0.98

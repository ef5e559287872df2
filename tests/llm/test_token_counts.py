"""Test that token counts match the tokenizers library, regardless of which lookup tier is used."""

from __future__ import annotations

import pytest
from tokenizers import Tokenizer

from cartreel.llm.queries import document_token_counts
from cartreel.llm.tables import get_tokenizer_path
from cartreel.llm.token_counts import count_tokens
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    load_sample_rows,
    encode_utf8,
)
from tests.support import assert_same_rows, get_data_dir, tuples


def reference_token_counts(rows):
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    return [
        (
            doc_id,
            len(encode_utf8(text)),
            len(tokenizer.encode(text or "", add_special_tokens=False)),
        )
        for doc_id, text in rows
    ]


@pytest.mark.parametrize("table_size", [0, 50, 100_000])
def test_counts_match_reference_on_edge_cases_for_any_table_size(spark, table_size):
    tokenizer_path = get_tokenizer_path("byte_bpe_50k.json")
    rows = make_edge_case_rows()
    counts_df = count_tokens(
        documents(spark, rows), tokenizer_path, table_size, cache_size=16
    )
    assert_same_rows(counts_df, reference_token_counts(rows))


def test_invalid_utf8_bytes_count_as_replacement_characters(spark):
    # The text is deliberately corrupted for this test.
    docs = spark.sql("select 1L as doc_id, cast(X'61FF62' as string) as text")
    counts_df = count_tokens(docs, get_tokenizer_path("byte_bpe_50k.json"))
    assert tuples(counts_df) == reference_token_counts([(1, "a�b")])


def test_handles_empty_input(spark):
    assert (
        tuples(
            count_tokens(documents(spark, []), get_tokenizer_path("byte_bpe_50k.json"))
        )
        == []
    )


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(documents(spark, []), get_tokenizer_path("word_bpe_49k.json"))


def test_counts_match_reference_on_sample_dataset(spark):
    expected = [
        (*row, row[2] > 512) for row in reference_token_counts(load_sample_rows())
    ]
    assert_same_rows(document_token_counts(spark, get_data_dir("sf0.001")), expected)

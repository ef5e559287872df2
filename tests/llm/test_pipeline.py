"""Test the five-stage pipeline end to end on a synthetic corpus with one case per stage."""

from __future__ import annotations

from collections import Counter
from hashlib import sha256

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from cartreel.llm.language_id import LanguageModel
from cartreel.sources.scratch import materialize
from cartreel.sources.tables import table_path
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    make_random_text,
    encode_utf8,
)
from tests.llm.test_byte_bpe import library
from tests.support import make_arrow_table, assert_same_rows, tuples

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
BENCHMARK_ITEM = make_random_text(99, 25)


def to_document_rows(rows):
    return [
        (doc_id, text, "ka" if i % 5 else None, None, text and len(text) or None)
        for i, (doc_id, text) in enumerate(rows)
    ]


def write_data_dir(data_dir, rows, benchmark_item=BENCHMARK_ITEM) -> str:
    benchmark = make_arrow_table(
        [(0, benchmark_item), (None, None)], "item_id bigint, text string"
    )
    pq.write_table(benchmark, table_path(str(data_dir), "benchmark"))
    pq.write_table(
        make_arrow_table(to_document_rows(rows), DOCUMENTS_SCHEMA),
        table_path(str(data_dir), "documents"),
    )
    return str(data_dir)


def test_applies_every_stage_and_keeps_clean_documents(spark, tmp_path):
    long_text = make_random_text(1, 9000)
    passage = make_random_text(2, 60)
    clean_rows = [
        (1, long_text),
        (2, f"{make_random_text(3, 30)}.{passage}."),
        (None, make_random_text(4, 40)),
    ]
    rows = [
        *clean_rows,
        (10, None),
        (11, "12345 !!!"),
        (1, long_text),
        (12, long_text + " ka"),
        (13, f"{make_random_text(5, 30)}:{passage}:{make_random_text(6, 30)}"),
        (14, f"{make_random_text(7, 30)} {BENCHMARK_ITEM[:40]}{BENCHMARK_ITEM[43:]}"),
    ]
    expected = []
    for doc_id, text in [
        *clean_rows,
        (13, f"{make_random_text(5, 30)}::{make_random_text(6, 30)}"),
    ]:
        token_ids = library().encode_ordinary(text)
        expected.append(
            (doc_id, len(token_ids), token_ids, sha256(encode_utf8(text)).hexdigest())
        )
    assert_same_rows(
        corpus_pipeline.run(spark, write_data_dir(tmp_path, rows)), expected
    )


@pytest.mark.parametrize("words", [15, 40])
def test_detects_benchmark_item_after_dedup_removes_middle_fifty_bytes(
    spark, tmp_path, words
):
    item = make_random_text(98, words).replace("é", "e")
    start = len(item) // 2 - 25
    stop = len(item) // 2 + 25
    clean_row = (
        1,
        f"{make_random_text(1, 30)}:{item[start:stop]}:{make_random_text(2, 30)}",
    )
    data_dir = write_data_dir(tmp_path, [], item)
    docs = documents(
        spark, [clean_row, (2, f"{make_random_text(3, 30)} {item}")]
    ).select("doc_id", "text")
    deduped_df = materialize(
        corpus_pipeline.cut_repeated_passages(spark, docs, data_dir)
    )
    assert_same_rows(
        deduped_df,
        [clean_row, (2, f"{make_random_text(3, 30)} {item[:start]}{item[stop:]}")],
    )
    assert_same_rows(
        corpus_pipeline.drop_benchmark_leaks(spark, deduped_df, data_dir), [clean_row]
    )


def test_drops_unknown_language_with_same_alphabet(spark, tmp_path):
    # A synthetic language that shares its alphabet and a few words with the training language.
    unknown_text = " ".join(
        w[::-1] if i % 3 else w for i, w in enumerate(make_random_text(5, 60).split())
    )
    labelled_rows = [
        (1, make_random_text(1, 3000), "ka"),
        (2, f"{make_random_text(2, 9)} 4711 0815 2342", "ka"),
    ]
    known_rows = [*labelled_rows, (3, make_random_text(3, 40), None), (4, "o", None)]
    docs = documents(
        spark,
        [*known_rows, (5, unknown_text, None)],
        "doc_id bigint, text string, lang string",
    )
    assert LanguageModel.fit(docs).keep_identified(docs).count() == 5
    filtered_df = corpus_pipeline.keep_known_languages(spark, docs, str(tmp_path))
    assert_same_rows(filtered_df.select("doc_id", "text", "lang"), known_rows)


def test_rejects_unlabelled_corpus(spark, tmp_path):
    docs = documents(
        spark,
        [(1, make_random_text(1, 30), None)],
        "doc_id bigint, text string, lang string",
    )
    for unlabelled_df in (docs, docs.drop("lang")):
        with pytest.raises(ValueError, match="labelled"):
            corpus_pipeline.keep_known_languages(spark, unlabelled_df, str(tmp_path))


def test_stages_handle_edge_cases_and_preserve_schema(spark, tmp_path):
    data_dir = write_data_dir(tmp_path, [])
    rows = make_edge_case_rows(5000)
    docs = materialize(documents(spark, to_document_rows(rows), DOCUMENTS_SCHEMA))
    results = {
        name: stage(spark, docs, data_dir) for name, stage in corpus_pipeline.STAGES
    }
    assert results.pop("byte_bpe").count() == len(rows)
    # IDs of the rows each stage should drop. Row 5 is unlabelled and matches no known language.
    expected_dropped_ids = {
        "language_id": [0, 1, 2, 5, 9, None],
        "simhash_near_dedup": [1, 2, 20, 21, None, None],
        "suffix_array_dedup": [21, None],
        "benchmark_decontamination": [],
    }
    for name, result_df in results.items():
        assert result_df.dtypes == docs.dtypes
        output_rows = tuples(result_df)
        dropped_ids = Counter(row[0] for row in rows) - Counter(
            row[0] for row in output_rows
        )
        assert dropped_ids == Counter(expected_dropped_ids[name]) and len(
            output_rows
        ) + dropped_ids.total() == len(rows), name
        assert (30, make_random_text(4, 5000)) in [row[:2] for row in output_rows]
        assert all(set(row[5:]) == {"mine"} for row in output_rows)
        if name == "suffix_array_dedup":
            assert all(
                row[4] == (None if row[1] is None else len(row[1]))
                for row in output_rows
            )


def test_handles_empty_input(spark, tmp_path):
    assert tuples(corpus_pipeline.run(spark, write_data_dir(tmp_path, []))) == []

"""Small test corpora and helpers. All texts defined here are synthetic."""

from __future__ import annotations

import random

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cartreel.llm.arrays import RaggedArray
from cartreel.sources.tables import table_path
from tests.support import get_data_dir, make_df, tuples

Rows = list[tuple[int | None, str | None]]

# Input column names that could collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "size",
    "node",
    "ids",
    "score",
    "starts",
    "order",
    "digest",
    "_hidden0",
    "a.b",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "It's  they'RE we'll 'd''s 12,345.6\r\n\n  end  ",
    "naïve café é İSTANBUL ΟΔΟΣ straße x  y　 \x1c\x00z\x85",
    "日本語のテキスト 😀😀 привет ٣٤٥ ꟎\U00011de0",
    "a<|endoftext|>b <|endoftext|><|startoftext|> <|ENDOFTEXT|> <|endoftext",
    "|> one",
    "two words",
    "1234 !!! ...",
]

# Characters most likely to expose differences between pre-tokenization rules.
edge_case_text_strategy = st.text(" \n\t'stredvlm1٣é😀  !A", max_size=40)


def make_random_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mi", "ré", "tu", "Sen", "dra", "o", "vix"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_edge_case_rows(long_words: int = 30_000) -> Rows:
    """Return edge-case rows.

    Covers unusual and very long texts, duplicate texts and rows, and null, duplicate and extreme ids.
    """
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (20, make_random_text(1, 60)),
        (20, make_random_text(1, 60)),
        (20, make_random_text(2, 60)),
        (21, make_random_text(1, 60)),
        (None, make_random_text(2, 60)),
        (None, None),
        (-(2**63), make_random_text(3, 40)),
        (2**62, make_random_text(3, 50)),
        (30, make_random_text(4, long_words)),
        (31, "z" * long_words),
    ]


def load_sample_rows(*columns: str, scale: str = "sf0.001") -> list[tuple]:
    path = table_path(get_data_dir(scale), "documents")
    return tuples(pq.read_table(path, columns=list(columns or ("doc_id", "text"))))


def query_documents(sql: str, scale: str) -> pa.Table:
    connection = duckdb.connect()
    connection.read_parquet(table_path(get_data_dir(scale), "documents")).create_view(
        "documents"
    )
    return connection.sql(sql).to_arrow_table()


def documents(
    spark: SparkSession, rows, schema: str = "doc_id bigint, text string"
) -> DataFrame:
    """Create a DataFrame from ``rows`` and add the ``CONFLICTING_COLUMN_NAMES`` columns."""
    return make_df(spark, rows, schema).withColumns(
        {name: lit("mine") for name in CONFLICTING_COLUMN_NAMES}
    )


def encode_utf8(text: str | None) -> bytes:
    return (text or "").encode()


def to_ragged(texts: list[str] | list[bytes]) -> RaggedArray:
    return RaggedArray.from_binary(pa.array(texts, pa.large_binary()))


def reference_component_ids(
    adjacency: np.ndarray, ids: list[int | None]
) -> list[int | None]:
    """Return the smallest non-null id in each node's connected component."""
    reachable = adjacency | np.eye(len(ids), dtype=bool)
    while (reachable != (expanded := reachable.astype(float) @ reachable > 0)).any():
        reachable = expanded
    components = (
        [i for i, is_reachable in zip(ids, row) if is_reachable and i is not None]
        for row in reachable
    )
    return [min(component, default=None) for component in components]

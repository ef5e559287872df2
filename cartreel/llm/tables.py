"""Read corpus tables and locate the tokenizer files used by the built-in jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cartreel.sources.tables import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``embeddings`` or ``benchmark`` table, including any extra columns."""
    return spark.read.parquet(table_path(data_dir, name))


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)

"""Intermediate tables are deleted once their last reader has finished."""

from functools import partial
from pathlib import Path

from cartreel.operators.joins import materialize_jobs
from cartreel.operators.tfidf import Analyzer, TextModel
from cartreel.sources.scratch import materialize, new_scratch_path, scratch_scope
from tests.support import make_df, tuples


def list_scratch_tables(spark):
    scope_dir = Path(new_scratch_path(spark, "unused").removeprefix("file:")).parent
    return {file.parent for file in scope_dir.rglob("*.parquet")}


def test_jobs_on_large_table_run_sequentially_and_delete_intermediates(cramped):
    intermediate_paths = []

    def job(df, factor):
        assert not any(path.exists() for path in intermediate_paths)
        scaled_df = materialize(df.selectExpr(f"id * {factor} as id"))
        intermediate_paths.extend(list_scratch_tables(cramped))
        return scaled_df.groupBy().sum("id")

    with scratch_scope(cramped):
        df = materialize(cramped.range(4))
        results = materialize_jobs(df, *(partial(job, df, factor) for factor in (1, 2)))
        assert list(map(tuples, results)) == [[(6,)], [(12,)]]
        assert len(intermediate_paths) == 2 and not any(
            path.exists() for path in intermediate_paths
        )


def test_text_model_fit_deletes_intermediate_term_counts(spark):
    rows = [(1, 1, "red fox"), (2, 2, "red wine")]
    films = make_df(spark, rows, "catalog_id bigint, row_no bigint, description string")
    with scratch_scope(spark):
        assert TextModel.fit(films, Analyzer()).weights().count() == 6
        names = {table.name for table in list_scratch_tables(spark)}
    assert names == {"films", "vectors", "vocabulary"}

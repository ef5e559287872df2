"""Built-in queries over a directory of input tables stored as ``NAME.parquet``.

Every public function takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write output
get a path from ``new_output_path``, which is under the session's checkpoint directory unless the
caller overrides it with ``outputs_under``. The ``*_sql`` modules provide equivalent DuckDB SQL, and
the tests compare the results of the two.
"""

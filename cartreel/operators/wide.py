"""Wide tables with one column per product, for tools that expect a matrix.

Product names are unsafe as column names: Spark resolves columns case-insensitively, and the names
can contain dots and backticks. Columns are named by position instead, and a separate index table
maps each column to its product.

To bound the number of columns per file, a table is vertically partitioned into *parts* of
``PART_WIDTH`` products. Every part contains all rows under the same key. Joining the parts on that
key gives the full table, and readers open only the parts with the products they need. Itemset
mining does not use this format.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    expr,
    flatten,
    inline,
    map_from_entries,
    monotonically_increasing_id,
    sort_array,
)

from cartreel.functions.parsing import evaluate_once
from cartreel.operators.baskets import BASKET_KEY, with_parsed_dates
from cartreel.operators.joins import lookup
from cartreel.operators.profile import distinct_items
from cartreel.operators.ranking import with_row_number
from cartreel.session import run_concurrently
from cartreel.sources.files import write_text_atomically, read_text
from cartreel.sources.scratch import materialize, store

PART_WIDTH = 1_000

_METADATA_FILE = "table.json"


@dataclass(frozen=True)
class WideTable:
    """A stored table of ``width`` product columns in parts of ``part_width``, keyed by ``key``."""

    spark: SparkSession
    folder: str
    key: Sequence[str]
    width: int
    part_width: int

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> WideTable:
        """Load the table from its metadata file. Fails unless all parts have been written."""
        return cls(
            spark, folder, **json.loads(read_text(spark, f"{folder}/{_METADATA_FILE}"))
        )

    @property
    def n_parts(self) -> int:
        return max(-(-self.width // self.part_width), 1)

    def columns(self) -> DataFrame:
        """Read ``position`` (zero-based, in name order), ``part``, ``column_name`` and ``item``."""
        return self.spark.read.parquet(f"{self.folder}/columns")

    def positions(self, part_id: int) -> range:
        """Return the product positions in one part."""
        return range(
            part_id * self.part_width, min((part_id + 1) * self.part_width, self.width)
        )

    def part(self, part_id: int) -> DataFrame:
        """Read one part: all rows, with member, date, key and that part's product columns."""
        return self.spark.read.parquet(self.part_path(part_id))

    def part_path(self, part_id: int) -> str:
        return f"{self.folder}/part-{part_id:05d}"

    def select(self, items: Sequence[str] | None = None) -> DataFrame:
        """Select the given products' columns (all by default), reading only the required parts."""
        positions = range(self.width)
        if items is not None:
            selected_columns = self.columns().filter(col("item").isin(list(items)))
            positions = sorted(row.position for row in selected_columns.collect())
        first_id, *other_ids = sorted(
            {position // self.part_width for position in positions}
        ) or [0]
        parts = (
            self.part(n).select(*self.key, *_names(self.positions(n)))
            for n in other_ids
        )
        joined = reduce(
            lambda left, right: left.join(right, [*self.key]),
            parts,
            self.part(first_id),
        )
        return joined.select(*BASKET_KEY, *_names(positions))


def one_hot(
    purchases: DataFrame, folder: str, part_width: int = PART_WIDTH
) -> WideTable:
    """Write one row per purchase, with the product one-hot encoded as 0/1 columns.

    Purchases may contain duplicates, so rows get a surrogate key, ``row_id``.
    """
    column_index = _write_column_index(purchases, folder, part_width)
    rows = _with_column_position(purchases, column_index).withColumn(
        "row_id", monotonically_increasing_id()
    )
    table = WideTable(
        purchases.sparkSession, folder, ["row_id"], column_index.count(), part_width
    )
    return _write_parts(
        table, rows, lambda position: f"if(position <=> {position}, 1Y, 0Y)"
    )


def basket_matrix(
    purchases: DataFrame, folder: str, part_width: int = PART_WIDTH
) -> WideTable:
    """Write purchase row counts per member and date, pivoted to one column per product.

    Rows stay sparse through the shuffles and are densified only on write.
    """
    column_index = _write_column_index(purchases, folder, part_width)
    cell = expr("if(position is null, null, struct(position, count))")
    rows = (
        _with_column_position(purchases, column_index)
        .dropna(subset=BASKET_KEY)
        .groupBy(*BASKET_KEY, "position")
        .count()
        .groupBy(*BASKET_KEY)
        .agg(collect_list(cell).alias("cells"))
        .withColumn("cells", evaluate_once(map_from_entries("cells")))
    )
    table = WideTable(
        purchases.sparkSession, folder, BASKET_KEY, column_index.count(), part_width
    )
    return _write_parts(
        table, rows, lambda position: f"coalesce(cells[{position}], 0L)"
    )


def to_sparse_rows(table: WideTable) -> DataFrame:
    """Return each row's ``width`` and the ``positions`` and ``counts`` of its positive cells."""
    rows = _positive_cells(table)
    if table.n_parts > 1:
        cells = sort_array(flatten(collect_list("cells"))).alias("cells")
        rows = rows.groupBy(*rows.drop("cells").columns).agg(cells)
    return rows.selectExpr(
        *BASKET_KEY,
        f"{table.width} width",
        "cells.position positions",
        "cells.count counts",
    )


def decode_one_hot(table: WideTable) -> DataFrame:
    """Return each one-hot row's ``width`` and the position of its 1, or null if it has none."""

    def decode_part(part_id: int) -> DataFrame:
        positions = table.positions(part_id)
        index_expr = (
            f"array_position(array({', '.join([*_names(positions), '0Y'])}), 1Y)"
        )
        hot_column_expr = (
            f"int({positions.start} + nullif({index_expr}, 0) - 1) as hot_column"
        )
        return table.part(part_id).selectExpr(*table.key, *BASKET_KEY, hot_column_expr)

    rows = reduce(DataFrame.union, map(decode_part, range(table.n_parts)))
    if table.n_parts > 1:
        rows = rows.groupBy(*table.key, *BASKET_KEY).agg(
            F.max("hot_column").alias("hot_column")
        )
    return rows.selectExpr(*BASKET_KEY, f"{table.width} as width", "hot_column")


def wide_to_baskets(table: WideTable) -> DataFrame:
    """Collect each basket's products with positive counts as ``items``, dropping all-zero rows."""
    cells = _positive_cells(table).select(*BASKET_KEY, inline("cells"))
    basket_items = lookup(
        cells, table.columns().select("position", "item"), ["position"]
    )
    return basket_items.groupBy(*BASKET_KEY).agg(
        sort_array(collect_set("item")).alias("items")
    )


def _names(positions: Sequence[int]) -> list[str]:
    return [f"product_{position}" for position in positions]


def _write_column_index(
    purchases: DataFrame, folder: str, part_width: int
) -> DataFrame:
    numbered_items = with_row_number(
        materialize(distinct_items(purchases)), ["item"], "number"
    )
    column_index = numbered_items.selectExpr(
        "int(number - 1) as position",
        f"int((number - 1) div {part_width}) as part",
        "concat('product_', number - 1) as column_name",
        "item",
    )
    return store(column_index, f"{folder}/columns")


def _with_column_position(purchases: DataFrame, column_index: DataFrame) -> DataFrame:
    """Replace each purchase's product with its column ``position``, or null if unmatched."""
    rows = with_parsed_dates(purchases).select(*BASKET_KEY, "item")
    return lookup(rows, column_index.select("item", "position"), ["item"], "left").drop(
        "item"
    )


def _write_parts(
    table: WideTable, rows: DataFrame, cell_expr: Callable[[int], str]
) -> WideTable:
    """Densify sparse rows with the SQL from ``cell_expr(position)``, and write the parts."""
    # Materialize so that the rows are computed once and have the same keys in every part.
    rows = materialize(rows) if table.n_parts > 1 else rows
    extra_key_cols = [name for name in table.key if name not in BASKET_KEY]

    def write_part(part_id: int) -> None:
        positions = table.positions(part_id)
        product_exprs = (
            f"{cell_expr(position)} {name}"
            for position, name in zip(positions, _names(positions))
        )
        rows.selectExpr(*BASKET_KEY, *product_exprs, *extra_key_cols).write.parquet(
            table.part_path(part_id)
        )

    run_concurrently(
        table.spark, *(partial(write_part, part_id) for part_id in range(table.n_parts))
    )
    metadata = {"key": table.key, "width": table.width, "part_width": table.part_width}
    write_text_atomically(
        table.spark, table.folder, _METADATA_FILE, json.dumps(metadata)
    )
    return table


def _positive_cells(table: WideTable) -> DataFrame:
    """Return each row's positive ``cells`` (``position``, ``count``) for every part that has any.

    The first part emits every row, so all-zero rows are preserved.
    """

    def extract_cells(part_id: int) -> DataFrame:
        positions = table.positions(part_id)
        indices_expr = f"slice(sequence(0, {len(positions)}), 1, {len(positions)})"
        cell_expr = (
            f"named_struct('position', {positions.start} + i, 'count', counts[i])"
        )
        return (
            table.part(part_id)
            .withColumn("counts", expr(f"array({', '.join(_names(positions))})"))
            .withColumn("counts", col("counts").cast("array<bigint>"))
            .withColumn(
                "places",
                evaluate_once(expr(f"filter({indices_expr}, i -> counts[i] > 0)")),
            )
            .filter(f"{part_id} = 0 or size(places) > 0")
            .selectExpr(*key_cols, f"transform(places, i -> {cell_expr}) as cells")
        )

    key_cols = dict.fromkeys([*BASKET_KEY, *table.key])
    return reduce(DataFrame.union, map(extract_cells, range(table.n_parts)))

"""Detect product names that differ only in case, whitespace or Unicode normalization form."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    min_by,
    pandas_udf,
    regexp_replace,
    sort_array,
    struct,
    trim,
)

from cartreel.operators.baskets import BASKET_KEY, filter_basket_lines
from cartreel.operators.joins import lookup
from cartreel.operators.profile import item_frequency
from cartreel.sources.scratch import materialize


def normalize_name(name: Column) -> Column:
    """Normalize a name to lowercase NFC, then collapse and trim its whitespace."""

    # Spark has no Unicode normalization. This UDF runs once per distinct name, not per purchase.
    @pandas_udf("string")
    def to_lowercase_nfc(names: pd.Series) -> pd.Series:
        return names.astype(object).str.normalize("NFC").str.lower()

    return trim(regexp_replace(to_lowercase_nfc(name), r"\p{IsWhite_Space}+", " "))


def audit_spellings(purchases: DataFrame) -> DataFrame:
    """Report each name's canonical ``main_item`` and its basket counts before and after merging."""
    names = materialize(
        item_frequency(purchases).withColumn("plain", normalize_name(col("item")))
    )
    products = names.groupBy("plain").agg(
        min_by("item", struct(-col("purchase_rows"), "item")).alias("main_item"),
        count("*").alias("n_spellings"),
    )
    lines = lookup(
        filter_basket_lines(purchases), names.select("item", "plain"), ["item"]
    )
    # Count baskets per product and set of spellings, so both basket counts come from one pass.
    spelling_set_counts = materialize(
        lines.groupBy(*BASKET_KEY, "plain")
        .agg(sort_array(collect_set("item")).alias("spellings"))
        .groupBy("plain", "spellings")
        .count()
    )
    by_spelling = spelling_set_counts.withColumn("item", explode("spellings")).groupBy(
        "item"
    )
    merged_counts = spelling_set_counts.groupBy("plain").agg(
        F.sum("count").alias("merged_baskets")
    )
    return (
        lookup(
            names, materialize(products.join(merged_counts, "plain", "left")), ["plain"]
        )
        .join(by_spelling.agg(F.sum("count").alias("baskets")), "item", "left")
        .select(
            "item",
            "purchase_rows",
            "main_item",
            "n_spellings",
            "baskets",
            "merged_baskets",
        )
        .fillna(0)
    )

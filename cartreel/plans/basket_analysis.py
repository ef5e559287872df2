"""Market basket analysis job: report which products are frequently bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from cartreel.operators.baskets import BASKET_KEY, EncodedBaskets
from cartreel.operators.itemsets import Thresholds, mine_named_itemsets
from cartreel.operators.profile import null_profile, top_items
from cartreel.operators.ranking import preview
from cartreel.operators.rules import association_rules, rule_report
from cartreel.session import run_concurrently
from cartreel.sources.inputs import InputSource, read_input
from cartreel.sources.results import RunOutput
from cartreel.sources.scratch import scratch_scope

PREVIEW_ROWS = 10


def run_basket_analysis(
    spark: SparkSession,
    purchases: InputSource,
    output_dir: str,
    thresholds: Thresholds = Thresholds(),
    file_format: str = "parquet",
) -> DataFrame:
    """Profile the purchases, mine association rules and return this run's rule report.

    Appends to ``missing_values``, ``totals``, ``best_sellers``, ``basket_preview`` and ``rules``
    under ``output_dir``.
    """
    output = RunOutput(output_dir, file_format)
    with scratch_scope(spark):
        purchases_df = read_input(spark, purchases, "purchases")
        encoded, _ = run_concurrently(
            spark,
            lambda: EncodedBaskets.of(purchases_df),
            lambda: output.append("missing_values", null_profile(purchases_df)),
        )
        itemsets, _ = run_concurrently(
            spark,
            lambda: mine_named_itemsets(encoded, thresholds),
            lambda: _write_basket_profile(encoded, output),
        )
        return output.append(
            "rules", rule_report(association_rules(itemsets, thresholds))
        )


def _write_basket_profile(encoded: EncodedBaskets, output: RunOutput) -> None:
    basket_count = lit(encoded.baskets.count()).cast("long").alias("baskets")
    output.append(
        "totals", encoded.products.agg(count("*").alias("products"), basket_count)
    )
    output.append("best_sellers", top_items(encoded.products, PREVIEW_ROWS))
    preview_baskets = preview(encoded.baskets, BASKET_KEY, PREVIEW_ROWS)
    output.append("basket_preview", encoded.name_sets(preview_baskets, "items"))

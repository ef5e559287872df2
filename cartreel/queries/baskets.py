"""Product and basket queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from cartreel.operators import baskets, profile, spellings, wide
from cartreel.operators.ranking import preview
from cartreel.plans.basket_store import BasketStore
from cartreel.queries.common import periods
from cartreel.sources.scratch import new_output_path, store
from cartreel.sources.tables import read_table


def purchase_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five purchase rows with their raw and parsed dates."""
    return profile.first_purchases(read_table(spark, data_dir, "purchases"), k=5)


def product_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the purchases of each product."""
    return profile.item_frequency(read_table(spark, data_dir, "purchases"))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling products."""
    return profile.top_items(product_frequency(spark, data_dir), k=10)


def product_spelling_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each product's spelling variants and how its basket count is split among them."""
    return spellings.audit_spellings(read_table(spark, data_dir, "purchases"))


def approx_product_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per product, monthly and overall, from persisted sketches."""
    sketches = profile.monthly_buyer_sketches(read_table(spark, data_dir, "purchases"))
    return profile.buyer_estimates(
        store(sketches, new_output_path(spark, "buyer-sketches"))
    )


def member_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct products that each member bought on each date."""
    baskets_df = baskets.build_baskets(read_table(spark, data_dir, "purchases"))
    return baskets_df.withColumn("n_items", size("items"))


def basket_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count purchases, products and baskets."""
    return baskets.basket_totals(read_table(spark, data_dir, "purchases"))


def basket_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten baskets, ordered by member and date."""
    first_baskets = baskets.build_first_baskets(
        read_table(spark, data_dir, "purchases"), k=10
    )
    return preview(first_baskets, baskets.BASKET_KEY, k=10)


def purchase_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write purchases one-hot encoded by product and return each row's active column index."""
    purchases = read_table(spark, data_dir, "purchases")
    return wide.decode_one_hot(
        wide.one_hot(purchases, new_output_path(spark, "one-hot"))
    )


def _write_basket_matrix(spark: SparkSession, data_dir: str) -> wide.WideTable:
    purchases = read_table(spark, data_dir, "purchases")
    return wide.basket_matrix(purchases, new_output_path(spark, "basket-matrix"))


def basket_count_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the basket-by-product count matrix and return its rows in sparse form."""
    return wide.to_sparse_rows(_write_basket_matrix(spark, data_dir))


def baskets_from_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the baskets from the persisted matrix and its column list."""
    return wide.wide_to_baskets(_write_basket_matrix(spark, data_dir))


def merge_basket_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge one load per arrival quarter, replay the last load, and return the basket table."""
    basket_store = BasketStore(spark, new_output_path(spark, "basket-store"))
    loads = periods(read_table(spark, data_dir, "purchases"), "received_at", "quarter")
    for load_id, load_df in loads + loads[-1:]:
        basket_store.merge_load(load_id, load_df)
    return basket_store.read()

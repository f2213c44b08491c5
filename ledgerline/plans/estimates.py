"""Estimates with stated error bounds, and reproducible samples.

Distinct counts use HyperLogLog++ and quantiles the Greenwald-Khanna sketch that Spark
aggregates partially on every map task, so each month or the whole table is summarized
without a shuffle of the raw values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.columns import line_value, month_start
from ledgerline.sources.tables import Shop

# Relative standard deviation of the distinct-count sketch; 1% keeps every month's estimate
# well inside a 5% error bound.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: rank error at most 1 / QUANTILE_ACCURACY of the rows.
QUANTILE_ACCURACY = 100_000


def approx_customers_by_month(shop: Shop) -> DataFrame:
    """Estimated distinct ordering customers per UTC month of the order date."""
    return shop.orders.groupBy(month_start("order_date").alias("month")).agg(
        F.approx_count_distinct("customer_id", DISTINCT_RSD).cast("double").alias("customers")
    )


def approx_order_total_quantiles(shop: Shop, qs: tuple[float, ...] = (0.5, 0.9, 0.99)) -> DataFrame:
    """Estimated quantiles of order totals (lines grouped by order id, matched or not)."""
    totals = shop.order_items.groupBy("order_id").agg(F.sum(line_value()).alias("order_total"))
    estimate = F.percentile_approx(
        F.col("order_total").cast("double"), F.array(*[F.lit(q) for q in qs]), QUANTILE_ACCURACY
    )
    return totals.agg(estimate.alias("v")).select(
        F.inline(
            F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"),
                         F.col("v").alias("order_total"))
        )
    )


def approx_top_products(shop: Shop, share: float = 0.01) -> DataFrame:
    """Products selling at least ``share`` of all units, with their units.

    The catalogue is bounded, so a partial aggregate per product is already small; the units
    are therefore exact, which is inside any stated error.
    """
    per_product = shop.order_items.groupBy("product_id").agg(F.sum("quantity").alias("units"))
    total = shop.order_items.select(F.sum("quantity")).scalar()
    return per_product.filter(F.col("units") >= F.lit(share) * total).select(
        "product_id", F.col("units").cast("double").alias("units")
    )


def sample_orders_by_status(shop: Shop, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Each distinct order kept independently with probability ``fraction``, per status.

    The keep decision is a hash of (seed, order id), not a random stream, so the same seed and
    input give the same rows however the data is partitioned or retried.
    """
    orders = shop.distinct().orders.select("order_id", "customer_id", "order_date", "status")
    draw = F.xxhash64(F.lit(seed), F.col("order_id")).bitwiseAND(
        F.lit(0x7FFFFFFFFFFFFFFF)
    ) / F.lit(float(2**63))
    return orders.filter(draw < F.lit(fraction))

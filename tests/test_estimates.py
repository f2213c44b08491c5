"""Estimates stay inside their stated error bounds; samples are reproducible and in bounds."""

import math
import os

from pyspark.sql import functions as F

from ledgerline import jobs
from ledgerline.functions.columns import line_value, month_start
from ledgerline.sources.tables import read_shop


def test_distinct_customers_within_five_percent(spark, data_root):
    for scale in ("sf0.01", "odd"):
        root = os.path.join(data_root, scale)
        exact = dict(
            read_shop(spark, root).orders.groupBy(month_start("order_date").alias("m"))
            .agg(F.countDistinct("customer_id")).collect()
        )
        got = dict(jobs.approx_customers_by_month(spark, root).collect())
        assert got.keys() == exact.keys()
        for month, n in exact.items():
            assert abs(got[month] - n) <= 0.05 * n


def test_order_total_quantiles_within_two_percent(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    totals = sorted(
        float(r[0]) for r in read_shop(spark, root).order_items.groupBy("order_id")
        .agg(F.sum(line_value())).select(F.col("sum((CAST(quantity AS DECIMAL(10,0)) * unit_price))"))
        .collect()
    )
    got = dict(jobs.approx_order_total_quantiles(spark, root).collect())
    for q in (0.5, 0.9, 0.99):
        exact = totals[math.ceil(q * len(totals)) - 1]
        assert abs(got[q] - exact) <= 0.02 * abs(exact)


def test_top_products_bounds(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    units = dict(
        read_shop(spark, root).order_items.groupBy("product_id").agg(F.sum("quantity")).collect()
    )
    total = sum(units.values())
    got = dict(jobs.approx_top_products(spark, root).collect())
    for product, u in units.items():
        if u >= 0.01 * total:
            assert product in got and abs(got[product] - u) <= 0.01 * u
        if u < 0.005 * total:
            assert product not in got


def test_sample_is_reproducible_and_in_bounds(spark, data_root):
    root = os.path.join(data_root, "sf0.1")
    first = jobs.sample_orders_by_status(spark, root, 0.01, 7)
    again = jobs.sample_orders_by_status(spark, root, 0.01, 7).repartition(5)
    assert sorted(first.collect()) == sorted(again.collect())
    orders = read_shop(spark, root).distinct().orders
    strata = dict(orders.groupBy("status").count().collect())
    kept = dict(first.groupBy("status").count().collect())
    for status, n in strata.items():
        k = kept.get(status, 0)
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.01 * 0.99 * n) + 1
    assert first.select("order_id").distinct().count() == first.count()

"""Learned scores reach their quality bars on held-out labels; segments and forecasts are sane."""

import os

import numpy as np
import pandas as pd

from ledgerline import jobs

from oracle import duck_rows

AS_OF = "TIMESTAMP '2026-09-15 12:00:00'"


def auc(scores, labels):
    scores, labels = np.asarray(scores, float), np.asarray(labels, int)
    ranks = pd.Series(scores).rank().to_numpy()
    pos = labels.sum()
    neg = len(labels) - pos
    return (ranks[labels == 1].sum() - pos * (pos + 1) / 2) / (pos * neg)


NONPAYMENT_LABELS = f"""
WITH o AS (SELECT DISTINCT order_id, timezone('UTC', order_date) AS d, status FROM shop_orders),
t AS (SELECT order_id, SUM(quantity * unit_price) AS total FROM shop_order_items GROUP BY 1),
p AS (SELECT DISTINCT order_id, payment_id, amount, timezone('UTC', paid_at) AS paid_at FROM shop_payments),
c AS (SELECT {AS_OF} - INTERVAL 60 DAY AS c)
SELECT o.order_id,
       CAST(COALESCE((SELECT SUM(amount) FROM p WHERE p.order_id = o.order_id
                      AND p.paid_at <= o.d + INTERVAL 60 DAY), 0) < t.total AS INTEGER) AS y
FROM o JOIN t USING (order_id), c
WHERE o.status IS DISTINCT FROM 'CANCELLED' AND o.d >= c.c - INTERVAL 90 DAY AND o.d < c.c
"""

PROPENSITY_LABELS = f"""
WITH o AS (SELECT DISTINCT customer_id, timezone('UTC', order_date) AS d FROM shop_orders),
c AS (SELECT {AS_OF} - INTERVAL 90 DAY AS c)
SELECT customer_id, MAX(CASE WHEN d >= c.c AND d < {AS_OF} THEN 1 ELSE 0 END) AS y
FROM o, c GROUP BY customer_id HAVING MIN(d) < MIN(c.c)
"""


def test_nonpayment_risk_auc(spark, data_root):
    for scale in ("sf0.01", "sf0.1"):
        root = os.path.join(data_root, scale)
        labels = dict(duck_rows(root, NONPAYMENT_LABELS))
        scores = dict(jobs.order_nonpayment_risk(spark, root).collect())
        assert scores.keys() == labels.keys()
        assert all(0.0 <= v <= 1.0 for v in scores.values())
        keys = sorted(labels)
        assert auc([scores[k] for k in keys], [labels[k] for k in keys]) >= 0.58


def test_nonpayment_risk_ignores_later_facts(spark, data_root):
    """Neither later payments nor customers' later orders change the risk of the orders scored."""
    import dataclasses

    from pyspark.sql import functions as F

    from ledgerline.plans import models
    from ledgerline.sources.tables import read_shop

    as_of, cutoff = "2026-09-15 12:00:00", F.lit("2026-07-17 12:00:00").cast("timestamp")
    shop = read_shop(spark, os.path.join(data_root, "sf0.01"))
    earlier = dataclasses.replace(
        shop, payments=shop.payments.filter(F.col("paid_at") < cutoff),
        orders=shop.orders.filter(F.col("order_date") < cutoff))
    want = dict(models.order_nonpayment_risk(shop, as_of).collect())
    got = dict(models.order_nonpayment_risk(earlier, as_of).collect())
    assert got.keys() == want.keys() and all(abs(got[k] - want[k]) < 1e-6 for k in want)


def test_repeat_purchase_auc(spark, data_root):
    for scale in ("sf0.01", "sf0.1"):
        root = os.path.join(data_root, scale)
        labels = dict(duck_rows(root, PROPENSITY_LABELS))
        scores = dict(jobs.repeat_purchase_propensity(spark, root).collect())
        assert scores.keys() == labels.keys()
        keys = sorted(labels)
        assert auc([scores[k] for k in keys], [labels[k] for k in keys]) >= 0.6


def test_segments_cover_every_customer_once(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    rows = jobs.customer_kmeans_segments(spark, root).collect()
    ids = [r.customer_id for r in rows]
    assert len(ids) == len(set(ids))
    assert {r.segment for r in rows} <= set(range(4)) and len({r.segment for r in rows}) > 1


def test_forecasts_are_well_formed(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    months = jobs.revenue_forecast(spark, root).orderBy("month").collect()
    assert len(months) == 6
    assert all(m.lower <= m.revenue_forecast <= m.upper for m in months)
    demand = jobs.product_demand_forecast(spark, root).collect()
    assert demand and all(r.forecast_units >= 0 for r in demand)
    per_product = pd.Series([r.product_id for r in demand]).value_counts()
    assert (per_product == 4).all()
    assert set(per_product.index) == {r[0] for r in duck_rows(root, "SELECT DISTINCT product_id FROM shop_products")}


def test_forecasts_hold_out(spark, data_root):
    """Backtests: fit before an instant, compare with what happened after it."""
    from pyspark.sql import functions as F

    from ledgerline.plans import models
    from ledgerline.sources.tables import read_shop

    shop = read_shop(spark, os.path.join(data_root, "sf0.1"))
    monthly = dict(
        shop.distinct().payments.groupBy(F.date_trunc("month", "paid_at")).agg(F.sum("amount"))
        .collect()
    )
    for as_of in ("2025-09-15 12:00:00", "2026-03-15 12:00:00"):
        months = models.revenue_forecast(shop, as_of, 6).collect()
        actual = [float(monthly[m.month]) for m in months]
        errors = [abs(m.revenue_forecast - a) / a for m, a in zip(months, actual)]
        assert sum(errors) / len(errors) < 0.25
        assert sum(m.lower <= a <= m.upper for m, a in zip(months, actual)) >= 4

        forecast = models.product_demand_forecast(shop, as_of, 4).agg(
            F.sum("forecast_units")).first()[0]
        start = F.date_trunc("week", F.lit(as_of).cast("timestamp"))
        window = shop.orders.filter(
            (F.col("order_date") >= start) & (F.col("order_date") < start + F.expr("INTERVAL 28 DAYS"))
        )
        actual_units = shop.order_items.join(window.select("order_id"), "order_id", "left_semi").agg(
            F.sum("quantity")).first()[0]
        assert abs(forecast - actual_units) <= 0.15 * actual_units


def test_material_forecast_adds_up_the_product_forecast(spark, data_root):
    from pyspark.sql import functions as F

    root = os.path.join(data_root, "sf0.01")
    per_product = jobs.product_demand_forecast(spark, root)
    per_material = jobs.material_demand_forecast(spark, root)
    want = {(r[0], r[1]): r[2] for r in per_product.groupBy("material", "week_start").agg(
        F.sum("forecast_units")).collect()}
    got = {(r.material, r.week_start): r.forecast_units for r in per_material.collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-6 for k in got)


def test_segments_are_well_separated(spark, data_root):
    """Silhouette of the segments in the scaled feature space the clustering used."""
    from pyspark.ml.evaluation import ClusteringEvaluator
    from pyspark.ml.feature import StandardScaler, VectorAssembler
    from pyspark.sql import functions as F

    seg = jobs.customer_kmeans_segments(spark, os.path.join(data_root, "sf0.01"))
    feats = seg.select(
        "segment",
        F.log1p(F.col("recency_days").cast("double")).alias("r"),
        F.log1p(F.col("frequency").cast("double")).alias("f"),
        F.log1p(F.greatest(F.col("monetary").cast("double"), F.lit(0.0))).alias("m"),
    )
    raw = VectorAssembler(inputCols=["r", "f", "m"], outputCol="raw").transform(feats)
    scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=True,
                            withStd=True).fit(raw).transform(raw)
    silhouette = ClusteringEvaluator(featuresCol="features", predictionCol="segment").evaluate(scaled)
    assert silhouette > 0.35

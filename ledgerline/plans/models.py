"""Learned scores, segments and forecasts.

Features are built with DataFrame aggregates and the models are Spark ML estimators, which
train with distributed gradient or Lloyd steps (tree aggregates), so neither training rows nor
features are collected. Every model respects a knowledge cutoff: a feature or label may only
use facts dated before the instant at which the score would have been produced.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.columns import (
    days_before,
    instant,
    money_sum,
    month_start,
    whole_days_between,
    zero_money,
)
from ledgerline.operators.totals import one_row_per_customer, order_item_totals
from ledgerline.plans.changes import settled
from ledgerline.sources.schema import CANCELLED
from ledgerline.sources.tables import Shop

Instant = str | dt.datetime


def _classifier(features: list[str]) -> Pipeline:
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=features, outputCol="_raw", handleInvalid="keep"),
            StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01,
                               maxIter=50),
        ]
    )


def _probability() -> Column:
    """Probability of the positive class from a fitted classifier's output."""
    return vector_to_array("probability")[1]


# --- non-payment risk ---------------------------------------------------------------------


def _order_labels(s: Shop, horizon_days: int = 60) -> DataFrame:
    """Orders with lines, not cancelled, with total and label: 1 when not fully paid in time."""
    orders = s.orders.filter(F.col("status").isNull() | (F.col("status") != CANCELLED)).select(
        "order_id", "customer_id", "order_date", "status"
    )
    totals = order_item_totals(s.order_items).join(orders, "order_id")
    in_time = (
        s.payments.select("order_id", "amount", "paid_at")
        .join(orders.select("order_id", "order_date"), "order_id")
        .filter(F.col("paid_at") <= F.col("order_date") + F.make_dt_interval(F.lit(horizon_days)))
        .groupBy("order_id")
        .agg(money_sum("amount").alias("paid_in_time"))
    )
    return totals.join(in_time, "order_id", "left").withColumn(
        "label",
        (F.coalesce("paid_in_time", zero_money()) < F.col("order_total")).cast("double"),
    )


def order_nonpayment_risk(shop: Shop, as_of: Instant, horizon_days: int = 60,
                          window_days: int = 90) -> DataFrame:
    """Risk that recent orders are not fully paid within ``horizon_days`` of the order date.

    Let c = as_of - horizon_days and k = c - window_days. Scored orders are dated in [k, c).
    The model learns from orders dated before k - horizon_days, whose labels are known by k.
    An order's customer history holds the earlier orders whose labels were known on its day, in
    training as in scoring. It is summed per customer and day, of which there are few.
    """
    s = shop.distinct()
    c = days_before(instant(as_of), horizon_days)
    k = days_before(c, window_days)
    known_by = days_before(k, horizon_days)
    labelled = _order_labels(s, horizon_days)
    labelled = settled(labelled.filter(F.col("order_date") < c).select(
        "order_id", "customer_id", "order_date", "order_total", "lines", "label",
        F.floor(F.unix_seconds("order_date") / 86_400).alias("_day")))
    # A day's last order has its label horizon_days + 1 days after that day began.
    known = Window.partitionBy("customer_id").orderBy("_day").rangeBetween(
        Window.unboundedPreceding, -(horizon_days + 1))
    history = (
        labelled.groupBy("customer_id", "_day")
        .agg(F.sum("label").alias("_unpaid"), F.count(F.lit(1)).alias("_orders"))
        .select(
            "customer_id",
            "_day",
            F.sum("_unpaid").over(known).alias("_hist_unpaid"),
            F.sum("_orders").over(known).alias("_hist_orders"),
        )
    )
    phones = one_row_per_customer(s.customers).select(
        "customer_id", F.col("phone").isNull().cast("double").alias("_no_phone")
    )
    base_rate = 0.5
    prior = 2.0
    hist_unpaid = F.coalesce("_hist_unpaid", F.lit(0.0))
    hist_orders = F.coalesce("_hist_orders", F.lit(0)).cast("double")
    features = (
        labelled.join(history, ["customer_id", "_day"], "left")
        .join(phones, "customer_id", "left")
        .select(
            "order_id",
            "order_date",
            "label",
            ((hist_unpaid + base_rate * prior) / (hist_orders + prior)).alias("hist_rate"),
            F.log1p(hist_orders).alias("hist_orders"),
            F.coalesce("_no_phone", F.lit(1.0)).alias("no_phone"),
            F.log1p(F.greatest(F.col("order_total").cast("double"), F.lit(0.0))).alias("value"),
            F.log1p(F.col("lines").cast("double")).alias("lines"),
        )
    )
    # Every training step reads the features again.
    features = settled(features)
    names = ["hist_rate", "hist_orders", "no_phone", "value", "lines"]
    model = _classifier(names).fit(features.filter(F.col("order_date") < known_by))
    recent = features.filter((F.col("order_date") >= k) & (F.col("order_date") < c))
    return model.transform(recent).select("order_id", _probability().alias("risk"))


# --- repeat purchase ----------------------------------------------------------------------


def _customer_state(s: Shop, cutoff: Column) -> DataFrame:
    """Per customer, features from orders dated before ``cutoff``."""
    orders = s.orders.filter(F.col("order_date") < cutoff).select(
        "order_id", "customer_id", "order_date"
    )
    totals = order_item_totals(s.order_items.join(orders, "order_id", "left_semi")).select(
        "order_id", "order_total"
    )
    per = (
        orders.join(totals, "order_id", "left")
        .groupBy("customer_id")
        .agg(
            F.min("order_date").alias("_first"),
            F.max("order_date").alias("_last"),
            F.count(F.lit(1)).alias("_orders"),
            F.count(F.when(F.col("order_date") >= days_before(cutoff, 90), 1)).alias("_o90"),
            F.count(F.when(F.col("order_date") >= days_before(cutoff, 365), 1)).alias("_o365"),
            F.sum(F.coalesce("order_total", zero_money())).alias("_value"),
        )
    )
    return per.select(
        "customer_id",
        F.log1p(whole_days_between(F.col("_last"), cutoff).cast("double")).alias("recency"),
        F.log1p(whole_days_between(F.col("_first"), cutoff).cast("double")).alias("tenure"),
        F.log1p(F.col("_orders").cast("double")).alias("frequency"),
        F.log1p(F.col("_o90").cast("double")).alias("recent_90"),
        F.log1p(F.col("_o365").cast("double")).alias("recent_365"),
        F.log1p(F.greatest(F.col("_value").cast("double"), F.lit(0.0))).alias("monetary"),
    )


def _ordered_between(s: Shop, lo: Column, hi: Column) -> DataFrame:
    return (
        s.orders.filter((F.col("order_date") >= lo) & (F.col("order_date") < hi))
        .select("customer_id")
        .distinct()
        .withColumn("_bought", F.lit(1.0))
    )


def repeat_purchase_propensity(shop: Shop, as_of: Instant, window_days: int = 90) -> DataFrame:
    """Chance that each customer who has ordered before c = as_of - window orders in [c, as_of).

    The model is trained one window earlier: features before c - window, labels from
    [c - window, c). It is then applied to features before c.
    """
    s = shop.distinct()
    c = days_before(instant(as_of), window_days)
    earlier = days_before(c, window_days)
    names = ["recency", "tenure", "frequency", "recent_90", "recent_365", "monetary"]
    train = (
        _customer_state(s, earlier)
        .join(_ordered_between(s, earlier, c), "customer_id", "left")
        .withColumn("label", F.coalesce("_bought", F.lit(0.0)))
    )
    model = _classifier(names).fit(train)
    return model.transform(_customer_state(s, c)).select(
        "customer_id", _probability().alias("propensity")
    )


# --- segments -----------------------------------------------------------------------------


def customer_kmeans_segments(shop: Shop, as_of: Instant, k: int = 4, seed: int = 7) -> DataFrame:
    """Segment customers who ordered by ``as_of`` into ``k`` clusters of recency, frequency
    and spend (log-scaled and standardized), with k-means|| initialisation and Lloyd steps."""
    at = instant(as_of)
    s = shop.distinct()
    orders = s.orders.filter(F.col("order_date") <= at).select("order_id", "customer_id",
                                                                "order_date")
    totals = order_item_totals(s.order_items.join(orders, "order_id", "left_semi")).select(
        "order_id", "order_total"
    )
    per = (
        orders.join(totals, "order_id", "left")
        .groupBy("customer_id")
        .agg(
            F.max("order_date").alias("_last"),
            F.count(F.lit(1)).alias("frequency"),
            money_sum(F.coalesce("order_total", zero_money())).alias("monetary"),
        )
        .withColumn("recency_days", whole_days_between(F.col("_last"), at))
        .withColumn("_r", F.log1p(F.col("recency_days").cast("double")))
        .withColumn("_f", F.log1p(F.col("frequency").cast("double")))
        .withColumn("_m", F.log1p(F.greatest(F.col("monetary").cast("double"), F.lit(0.0))))
    )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=["_r", "_f", "_m"], outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
            KMeans(featuresCol="features", predictionCol="segment", k=k, seed=seed, maxIter=40),
        ]
    )
    model = pipeline.fit(per)
    return model.transform(per).select(
        "customer_id",
        F.col("segment").cast("int").alias("segment"),
        "recency_days",
        "frequency",
        "monetary",
    )


# --- forecasts ----------------------------------------------------------------------------


def _month_index(month: Column) -> Column:
    return (F.year(month) * 12 + F.month(month) - 1).cast("double")


def revenue_forecast(shop: Shop, as_of: Instant, horizon: int = 6) -> DataFrame:
    """Monthly cash revenue forecast for ``horizon`` months from the month of ``as_of``.

    A linear trend with a yearly sine/cosine season is fitted to the complete months before
    ``as_of`` (one row per month, so training data stays tiny however many payments there
    are). The band is the forecast plus or minus twice the residual standard deviation.
    """
    at = instant(as_of)
    current = month_start(at)
    monthly = (
        shop.distinct()
        .payments.filter(F.col("paid_at") < current)
        .groupBy(month_start("paid_at").alias("month"))
        .agg(F.sum("amount").cast("double").alias("revenue"))
    )

    def features(df: DataFrame) -> DataFrame:
        t = _month_index(F.col("month"))
        angle = F.lit(2 * 3.141592653589793 / 12) * (F.month("month") - 1)
        return df.withColumn("_t", t).withColumn("_sin", F.sin(angle)).withColumn(
            "_cos", F.cos(angle)
        )

    assembler = VectorAssembler(inputCols=["_t", "_sin", "_cos"], outputCol="features")
    train = assembler.transform(features(monthly))
    model = LinearRegression(featuresCol="features", labelCol="revenue").fit(train)
    spread = model.summary.rootMeanSquaredError
    future = (
        monthly.sparkSession.range(horizon)
        .select(F.add_months(current, F.col("id").cast("int")).alias("_d"))
        .select(F.col("_d").cast("timestamp").alias("month"))
    )
    scored = model.transform(assembler.transform(features(future)))
    return scored.select(
        "month",
        F.col("prediction").alias("revenue_forecast"),
        (F.col("prediction") - 2 * spread).alias("lower"),
        (F.col("prediction") + 2 * spread).alias("upper"),
    )


def product_demand_forecast(shop: Shop, as_of: Instant, weeks: int = 4,
                            history_weeks: int = 26) -> DataFrame:
    """Units per product for the next ``weeks`` weeks, to plan material stock.

    Per product, a least-squares line is fitted to weekly units over the last
    ``history_weeks`` whole weeks before ``as_of`` (weeks with no sale count as 0). The fit
    is closed-form from five sums per product, so it is one partial aggregate, with no model
    object or per-product Python. Forecasts are floored at zero, and a product without a sale
    in that time has a forecast of 0.
    """
    at = instant(as_of)
    this_week = F.date_trunc("week", at)
    start = this_week - F.make_dt_interval(F.lit(7 * history_weeks))
    s = shop.distinct()
    orders = s.orders.filter((F.col("order_date") >= start) & (F.col("order_date") < this_week))
    week_no = F.floor(
        (F.unix_micros(F.date_trunc("week", "order_date")) - F.unix_micros(start))
        / F.lit(7 * 86_400_000_000)
    ).cast("double")
    weekly = (
        s.order_items.select("order_id", "product_id", "quantity")
        .join(orders.select("order_id", week_no.alias("x")), "order_id")
        .groupBy("product_id", "x")
        .agg(F.sum("quantity").cast("double").alias("y"))
    )
    n = float(history_weeks)
    sx = sum(range(history_weeks))
    sxx = sum(i * i for i in range(history_weeks))
    fit = weekly.groupBy("product_id").agg(
        F.sum("y").alias("sy"), F.sum(F.col("x") * F.col("y")).alias("sxy")
    )
    slope = (F.lit(n) * F.col("sxy") - F.lit(float(sx)) * F.col("sy")) / F.lit(n * sxx - sx * sx)
    intercept = (F.col("sy") - slope * F.lit(float(sx))) / F.lit(n)
    products = s.products.select("product_id", "name", "material")
    ahead = F.sequence(F.lit(0), F.lit(weeks - 1))
    return (
        products.join(
            fit.select("product_id", slope.alias("_b"), intercept.alias("_a")), "product_id", "left")
        .na.fill(0.0, ["_a", "_b"])
        .select("product_id", "name", "material", "_a", "_b", F.explode(ahead).alias("_k"))
        .select(
            "product_id",
            "name",
            "material",
            (this_week + F.make_dt_interval(F.col("_k") * 7)).alias("week_start"),
            F.greatest(
                F.lit(0.0), F.col("_a") + F.col("_b") * (F.lit(float(history_weeks)) + F.col("_k"))
            ).alias("forecast_units"),
        )
    )


def material_demand_forecast(shop: Shop, as_of: Instant, weeks: int = 4,
                             history_weeks: int = 26) -> DataFrame:
    """Forecast units per material and week, the stock plan the product forecast serves."""
    per_product = product_demand_forecast(shop, as_of, weeks, history_weeks)
    return per_product.groupBy("material", "week_start").agg(
        F.count(F.lit(1)).alias("products"), F.sum("forecast_units").alias("forecast_units")
    )

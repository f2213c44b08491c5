"""The shop's six standing reports: revenue, best sellers, backlog and order totals.

Every report takes a :class:`~ledgerline.sources.tables.Shop` and returns a lazy DataFrame;
nothing is collected. Reports that depend on "now" take an explicit ``as_of`` instant so that
a rerun reproduces the same answer. Identically repeated input rows count once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.columns import (
    days_before,
    instant,
    line_value,
    money_sum,
    month_start,
    months_before,
)
from ledgerline.operators.totals import one_row_per_customer, order_payment_sums
from ledgerline.sources.schema import MONEY_SUM, OPEN_STATUSES
from ledgerline.sources.tables import Shop

Instant = str | dt.datetime


def revenue_by_month(shop: Shop, as_of: Instant, months: int = 6) -> DataFrame:
    """Cash received per UTC month since ``as_of`` minus ``months`` months, oldest first.

    The cutoff keeps the day and time of ``as_of`` (so the first month is partial) and there is
    no upper bound, so post-dated payments count. The bound is a literal, so it reaches the
    Parquet scan as a pushed filter.
    """
    cutoff = months_before(instant(as_of), months)
    pays = shop.where(payments=F.col("paid_at") >= cutoff).distinct().payments
    return (
        pays.select("payment_id", "amount", "paid_at")
        .groupBy(month_start("paid_at").alias("month"))
        .agg(F.sum("amount").alias("revenue"))
        .orderBy("month")
    )


def _units_by_name(shop: Shop, order_filter) -> DataFrame:
    """Units per product name over lines of orders passing ``order_filter``.

    Lines are summed per product before the catalogue join, so the hot product is combined on
    the map side and the join sees one row per product.
    """
    # A semi-join is indifferent to repeated order rows, so orders need no deduplication.
    orders = shop.orders.filter(order_filter).select("order_id")
    per_product = (
        shop.order_items.select("order_id", "product_id", "quantity")
        .join(orders, "order_id", "left_semi")
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("qty"))
    )
    return (
        per_product.join(shop.products.select("product_id", "name"), "product_id")
        .groupBy("name")
        .agg(F.sum("qty").cast("bigint").alias("qty_sold"))
        .orderBy(F.col("qty_sold").desc(), F.col("name").asc())
    )


def top_products_calendar(shop: Shop, as_of: Instant) -> DataFrame:
    """Units per product name for orders placed last month and this month, most sold first.

    As in the original report, the window ends at 00:00 on the last day of the current month.
    """
    m = month_start(instant(as_of))
    lo = m - F.expr("INTERVAL 1 MONTH")
    hi = m + F.expr("INTERVAL 1 MONTH") - F.expr("INTERVAL 1 DAY")
    return _units_by_name(shop, F.col("order_date").between(lo, hi))


def top_products_since(shop: Shop, as_of: Instant, days: int = 90) -> DataFrame:
    """Units per product name for orders placed since ``as_of`` minus ``days`` days."""
    cutoff = days_before(instant(as_of), days)
    return _units_by_name(shop, F.col("order_date") >= cutoff)


def _open_order_totals(shop: Shop) -> DataFrame:
    """(order_id, customer_id, status, order_total) for open orders with at least one line."""
    open_orders = (
        shop.where(orders=F.col("status").isin(*OPEN_STATUSES))
        .distinct()
        .orders.select("order_id", "customer_id", "status")
    )
    totals = (
        shop.order_items.select("order_id", "quantity", "unit_price")
        .join(open_orders.select("order_id"), "order_id", "left_semi")
        .groupBy("order_id")
        .agg(money_sum(line_value()).alias("order_total"))
    )
    return open_orders.join(totals, "order_id")


def open_order_backlog(shop: Shop) -> DataFrame:
    """Open orders not fully paid, largest balance first.

    An order with no payment keeps NULL ``paid_total`` and ``balance_due`` and sorts first, as
    the original report does; the filter alone treats the missing payment as zero.
    """
    s = shop.distinct()
    totals = _open_order_totals(shop)
    # Payments are already partitioned by order, so their sums need no further shuffle.
    paid = order_payment_sums(s.payments).select("order_id", "paid_total")
    customers = one_row_per_customer(s.customers).select("customer_id", "name")
    out = (
        totals.join(paid, "order_id", "left")
        .filter((F.col("order_total") - F.coalesce("paid_total", F.lit(0))) > 0)
        .join(customers, "customer_id")
    )
    return out.select(
        "order_id",
        "name",
        "order_total",
        F.col("paid_total").cast(MONEY_SUM).alias("paid_total"),
        (F.col("order_total") - F.col("paid_total")).cast(MONEY_SUM).alias("balance_due"),
    ).orderBy(F.col("balance_due").desc_nulls_first(), F.col("order_id").asc())


def open_order_totals(shop: Shop) -> DataFrame:
    """Every open order that has lines and a customer, with its total, by order id."""
    s = shop.distinct()
    customers = one_row_per_customer(s.customers).select(
        "customer_id", F.col("name").alias("customer")
    )
    return (
        _open_order_totals(shop)
        .join(customers, "customer_id")
        .select("order_id", "status", "customer", "order_total")
        .orderBy("order_id")
    )


def order_summary(shop: Shop, limit: int | None = 5) -> DataFrame:
    """Totals of the ``limit`` orders with the greatest order ids (any status), id descending.

    Order ids are opaque, so these are not the most recent orders. ``limit=None`` means all.
    Candidates (orders with a line and a stored customer) are found with key-only semi-joins,
    the top ``limit`` ids are taken with a distributed top-k, and only those orders' lines are
    summed.
    """
    s = shop.distinct()
    customers = one_row_per_customer(s.customers).select("customer_id", "name")
    candidates = (
        s.orders.select("order_id", "customer_id", "status")
        .join(shop.order_items.select("order_id"), "order_id", "left_semi")
        .join(customers.select("customer_id"), "customer_id", "left_semi")
    )
    items = shop.order_items.select("order_id", "quantity", "unit_price")
    if limit is not None:
        candidates = candidates.orderBy(F.col("order_id").desc()).limit(int(limit))
        items = items.join(candidates.select("order_id"), "order_id", "left_semi")
    totals = items.groupBy("order_id").agg(money_sum(line_value()).alias("order_total"))
    return (
        candidates.join(totals, "order_id")
        .join(customers, "customer_id")
        .select("order_id", "status", "name", "order_total")
        .orderBy(F.col("order_id").desc())
    )

"""Per-order and per-customer aggregates that most reports start from.

Lines and payments are reduced to one row per order *before* any join, so they never multiply
each other (a join of lines to payments would count every payment once per line). Each
aggregate is a partial + final hash aggregate: the map side combines rows first, so a hot
product or customer never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.columns import line_value, money_sum, zero_money
from ledgerline.sources.schema import MONEY_SUM
from ledgerline.sources.tables import Shop


def order_item_totals(order_items: DataFrame) -> DataFrame:
    """(order_id, order_total, lines, units) over every line, matched or not."""
    return order_items.groupBy("order_id").agg(
        money_sum(line_value()).alias("order_total"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("bigint").alias("units"),
    )


def order_payment_sums(payments: DataFrame) -> DataFrame:
    """(order_id, paid_total, payments, first_paid_at, last_paid_at) over distinct payments."""
    return payments.groupBy("order_id").agg(
        money_sum("amount").alias("paid_total"),
        F.count(F.lit(1)).alias("payments"),
        F.min("paid_at").alias("first_paid_at"),
        F.max("paid_at").alias("last_paid_at"),
    )


def order_dues(order_items: DataFrame, payments: DataFrame) -> DataFrame:
    """(order_id, balance_due, has_lines) per order id, from one aggregate over lines and distinct payments."""
    owed = order_items.select("order_id", line_value().cast(MONEY_SUM).alias("_due"), F.lit(True).alias("_line"))
    paid = payments.select("order_id", (-F.col("amount")).cast(MONEY_SUM).alias("_due"), F.lit(False).alias("_line"))
    return owed.unionByName(paid).groupBy("order_id").agg(
        money_sum("_due").alias("balance_due"), F.max("_line").alias("has_lines"))


def order_balance_rows(shop: Shop, restrict: bool = False) -> DataFrame:
    """One row per distinct order with totals, payments and balance (0 where nothing matched).

    ``shop`` must already be deduplicated. With ``restrict=True`` (for a filtered set of
    orders) lines and payments are first semi-joined to those orders, so only their rows are
    aggregated.
    """
    orders = shop.orders.select("order_id", "customer_id", "order_date", "status")
    items, payments = shop.order_items, shop.payments
    if restrict:
        ids = orders.select("order_id")
        items = items.join(ids, "order_id", "left_semi")
        payments = payments.join(ids, "order_id", "left_semi")
    totals = order_item_totals(items)
    paid = order_payment_sums(payments).select("order_id", "paid_total", "payments")
    out = orders.join(totals, "order_id", "left").join(paid, "order_id", "left")
    return out.select(
        "order_id",
        "customer_id",
        "order_date",
        "status",
        F.coalesce("order_total", zero_money()).alias("order_total"),
        F.coalesce("paid_total", zero_money()).alias("paid_total"),
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce("units", F.lit(0)).cast("bigint").alias("units"),
        F.coalesce("payments", F.lit(0)).cast("bigint").alias("payments"),
        F.col("order_total").isNotNull().alias("has_lines"),
    )


def payment_state(order_total: str = "order_total", paid_total: str = "paid_total"):
    """'paid', 'overpaid', 'unpaid' or 'partly_paid', first rule that holds."""
    total, paid = F.col(order_total), F.col(paid_total)
    return (
        F.when(paid == total, "paid")
        .when(paid > total, "overpaid")
        .when(paid <= 0, "unpaid")
        .otherwise("partly_paid")
    )


def one_row_per_customer(customers: DataFrame) -> DataFrame:
    """Collapse customer rows to one per customer_id.

    Repeated rows are copies; should one id still carry differing rows, the row with the least
    email (NULL last) supplies name, email and phone. ``min`` of a struct is a partial
    aggregate, so this takes a single shuffle on customer_id.

    The id returned is a computed column, so a join on it shuffles this side again. That small
    shuffle lets adaptive execution split the largest customer's rows on the other side, which
    it does only for joins that read both sides straight from a shuffle.
    """
    best = F.min(
        F.struct(
            F.col("email").isNull().alias("no_email"),
            F.col("email").alias("email"),
            F.col("name").alias("name"),
            F.col("phone").alias("phone"),
            F.col("created_at").alias("created_at"),
        )
    ).alias("best")
    return customers.groupBy("customer_id").agg(best).select(
        F.concat("customer_id", F.lit("")).alias("customer_id"),
        "best.name", "best.email", "best.phone", "best.created_at",
    )


# The most catalogue rows broadcast to every task: about ten megabytes of (id, name, price,
# material) rows, and five times the size at which the catalogue stops growing.
CATALOGUE_BROADCAST_ROWS = 100_000


def catalogue_side(products: DataFrame, max_rows: int = CATALOGUE_BROADCAST_ROWS) -> DataFrame:
    """The product table marked for broadcast when its row count is proven small.

    Joining raw order lines to products puts the best-selling product's lines (a tenth of all
    lines) in one shuffle partition; broadcasting the catalogue avoids that shuffle entirely.
    The size is checked with a bounded count first; above the bound the join is left to the
    planner, whose adaptive skew handling splits the hot partition.
    """
    small = products.limit(max_rows + 1).count() <= max_rows
    return F.broadcast(products) if small else products

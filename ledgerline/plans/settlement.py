"""What becomes of customers' payments: credits settled against debts, and cash per product."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.columns import line_value, month_start
from ledgerline.operators.ordering import running
from ledgerline.operators.totals import order_balance_rows
from ledgerline.sources.schema import MONEY_SUM, OPEN_STATUSES
from ledgerline.sources.tables import Shop


def allocate_customer_credits(shop: Shop, ranges: int | None = None) -> DataFrame:
    """One row per pair of a customer's orders between which money moves, oldest orders first.

    Laid end to end, a customer's credits cover a stretch of money, and so do the debts. Two orders
    are paired where their parts overlap, and every overlap ends where some credit or debt ends. So
    all ends are sorted together, and each takes the next credit and the next debt: as many rows as
    ends, never all pairs. Both steps split a large customer over many tasks.
    """
    orders = order_balance_rows(shop.distinct(lines=True)).filter("has_lines")
    over = F.col("paid_total") - F.col("order_total")
    sides = orders.withColumn("amount", F.abs(over).cast(MONEY_SUM)).withColumn("is_credit", over > 0).filter(
        (over > 0) | ((over < 0) & F.col("status").isin(*OPEN_STATUSES))
    ).select("customer_id", "is_credit", "order_date", "order_id", "amount")
    laid = running(sides, ["customer_id", "is_credit"], [F.col("order_date").asc(), F.col("order_id").asc()],
                   {"start": "amount"}, ranges=ranges)
    part = F.struct("order_id", F.col("start").cast(MONEY_SUM).alias("start"))
    ends = laid.groupBy("customer_id", (F.col("start") + F.col("amount")).cast(MONEY_SUM).alias("end")).agg(
        F.max(F.when(F.col("is_credit"), part)).alias("credit"), F.max(F.when(~F.col("is_credit"), part)).alias("debt"))
    # From the last end backwards, the latest credit and debt seen are those that cover each end.
    covered = running(ends, ["customer_id"], [F.col("end").desc()], latest=("credit", "debt"), ranges=ranges)
    return covered.filter("credit is not null and debt is not null").select(
        "customer_id", F.col("credit.order_id").alias("from_order_id"), F.col("debt.order_id").alias("to_order_id"),
        (F.col("end") - F.greatest("credit.start", "debt.start")).cast(MONEY_SUM).alias("amount"))


def cash_revenue_by_product(shop: Shop) -> DataFrame:
    """Cash received per UTC month and product, with each payment shared among its order's lines.

    Lines share in proportion to their value, and exactly: the first lines of an order together get
    their part of the payment rounded to cents, so the shares add up to the payment. A payment
    without lines of value goes to product_id NULL.
    """
    s = shop.distinct(lines=True)
    cents = F.col("value") * 100
    lines = s.order_items.withColumn("value", line_value()).filter("value > 0")
    upto = Window.partitionBy("order_id").orderBy("order_item_id")
    parts = lines.select(
        "order_id", "product_id", F.sum(cents).over(upto).cast("decimal(20,0)").alias("upto"), cents.cast("decimal(20,0)").alias("own"),
        F.sum(cents).over(Window.partitionBy("order_id")).cast("decimal(20,0)").alias("whole"))
    paid = s.payments.select("order_id", month_start("paid_at").alias("month"), "amount",
                             F.abs(F.col("amount") * 100).cast("decimal(10,0)").alias("paid"))

    def first_lines(part: str) -> Column:
        """The cents that lines with this much value get, rounded half up in whole numbers."""
        return F.expr(f"(2 * paid * ({part}) + whole) div (2 * whole)")

    share = F.when(F.col("whole").isNull(), F.col("paid")).otherwise(first_lines("upto") - first_lines("upto - own"))
    shared = paid.join(parts, "order_id", "left").withColumn("share", share * F.signum("amount").cast("int"))
    revenue = shared.groupBy("month", "product_id").agg((F.sum("share") / 100).cast(MONEY_SUM).alias("revenue"))
    names = s.products.select("product_id", "name")
    return revenue.join(names, "product_id", "left").select("month", "product_id", "name", "revenue")

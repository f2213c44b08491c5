"""Balance, sales, payment and customer reports built on the shared order aggregates.

All reports take a :class:`Shop`, treat identically repeated rows once and return lazy
DataFrames. Where a report needs a grand total it uses a scalar subquery, which Spark runs
once and inlines as a value, instead of a global window or a cross join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.columns import (
    fold,
    instant,
    line_value,
    money_sum,
    month_start,
    whole_days_between,
    whole_hours_between,
    zero_money,
)
from ledgerline.operators.narrowing import distinct_rows
from ledgerline.operators.ordering import consecutive_gaps, count_strictly_worse, newest_per_key
from ledgerline.operators.totals import (
    catalogue_side,
    one_row_per_customer,
    order_balance_rows,
    order_dues,
    order_item_totals,
    order_payment_sums,
    payment_state,
)
from ledgerline.sources.schema import CANCELLED, MONEY_SUM, OPEN_STATUSES
from ledgerline.sources.tables import Shop, shared_dir

Instant = str | dt.datetime


def order_balances(shop: Shop) -> DataFrame:
    """Every distinct order with total, amount paid, balance and payment state."""
    rows = order_balance_rows(shop.distinct())
    return rows.select(
        "order_id",
        "customer_id",
        "status",
        "order_total",
        "paid_total",
        (F.col("order_total") - F.col("paid_total")).cast(MONEY_SUM).alias("balance"),
        payment_state().alias("payment_state"),
    )


def customer_balances(shop: Shop) -> DataFrame:
    """Per stored customer: orders, open orders, value ordered, amount paid and balance."""
    s = shop.distinct()
    per_customer = (
        order_balance_rows(s)
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count(F.when(F.col("status").isin(*OPEN_STATUSES), 1)).alias("open_orders"),
            money_sum("order_total").alias("ordered"),
            money_sum("paid_total").alias("paid"),
        )
    )
    customers = one_row_per_customer(s.customers).select("customer_id", "name", "email")
    out = customers.join(per_customer, "customer_id", "left")
    ordered = F.coalesce("ordered", zero_money())
    paid = F.coalesce("paid", zero_money())
    return out.select(
        "customer_id",
        "name",
        "email",
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("open_orders", F.lit(0)).cast("bigint").alias("open_orders"),
        ordered.alias("ordered"),
        paid.alias("paid"),
        (ordered - paid).cast(MONEY_SUM).alias("balance"),
    )


def receivables_aging(shop: Shop, as_of: Instant) -> DataFrame:
    """Unpaid balances of open orders bucketed by age in whole days at ``as_of``.

    Lines and payments are summed together, before they meet the orders, so a task holds one sum per
    order rather than the rows of three tables.
    """
    orders = shop.orders.filter(F.col("status").isin(*OPEN_STATUSES)).drop("notes")
    sums = order_dues(shop.order_items, distinct_rows(shop.payments, "payment_id"))
    due = distinct_rows(orders, "order_id").select("order_id", "order_date").join(
        sums.filter(F.col("has_lines") & (F.col("balance_due") > 0)), "order_id")
    age = whole_days_between(F.col("order_date"), instant(as_of))
    bucket = (
        F.when(age < 0, "future")
        .when(age <= 30, "0-30")
        .when(age <= 60, "31-60")
        .when(age <= 90, "61-90")
        .otherwise("91+")
    )
    return due.groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("orders"),
        money_sum("balance_due").alias("balance_due"),
        F.min("order_date").alias("oldest_order_date"),
    )


def customer_lifetime_value(shop: Shop) -> DataFrame:
    """Per ordering customer: first and last order, orders, lines, units, value and cash paid."""
    rows = order_balance_rows(shop.distinct())
    return rows.groupBy("customer_id").agg(
        F.min("order_date").alias("first_order_at"),
        F.max("order_date").alias("last_order_at"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("units").cast("bigint").alias("units"),
        money_sum("order_total").alias("order_value"),
        money_sum("paid_total").alias("paid"),
    )


def bookings_by_month(shop: Shop) -> DataFrame:
    """Orders, cancellations and order value per UTC month of the order date."""
    rows = order_balance_rows(shop.distinct())
    return (
        rows.groupBy(month_start("order_date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count(F.when(F.col("status") == CANCELLED, 1)).alias("cancelled"),
            money_sum("order_total").alias("order_value"),
        )
        .orderBy("month")
    )


def revenue_by_month_method(shop: Shop) -> DataFrame:
    """Payments and cash per UTC month and method text as stored (NULL is its own method)."""
    pays = shop.distinct().payments
    return pays.groupBy(month_start("paid_at").alias("month"), "method").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("revenue")
    )


def product_sales_by_month(shop: Shop) -> DataFrame:
    """Lines, units and sales per product and UTC month of the order date."""
    s = shop.distinct()
    orders = s.orders.select("order_id", month_start("order_date").alias("month"))
    return (
        s.order_items.select("order_id", "product_id", "quantity", "unit_price")
        .join(orders, "order_id")
        .groupBy("product_id", "month")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("quantity").cast("bigint").alias("units"),
            money_sum(line_value()).alias("sales"),
        )
    )


def material_sales(shop: Shop) -> DataFrame:
    """Products sold, lines, units, sales and orders per material text as stored."""
    products = catalogue_side(shop.products.select("product_id", "material"))
    lines = shop.order_items.select("order_id", "product_id", "quantity", "unit_price").join(
        products, "product_id"
    )
    return lines.groupBy("material").agg(
        F.countDistinct("product_id").alias("products"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("bigint").alias("units"),
        money_sum(line_value()).alias("sales"),
        F.countDistinct("order_id").alias("orders"),
    )


def customization_mix(shop: Shop) -> DataFrame:
    """Lines, units and engraved lines per font and color, ignoring case and stray spaces."""
    items = shop.order_items
    return items.groupBy(fold("font").alias("font_key"), fold("color").alias("color_key")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.count("custom_text").alias("with_text"),
    )


def payment_method_mix(shop: Shop) -> DataFrame:
    """Payments, cash and share of cash per method, ignoring case and stray spaces."""
    pays = shop.distinct().payments
    total = pays.select(F.sum("amount")).scalar()
    keyed = pays.withColumn("method_key", F.coalesce(fold("method"), F.lit("unknown")))
    return keyed.groupBy("method_key").agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum("amount").alias("amount"),
        F.try_divide(F.sum("amount").cast("double"), total.cast("double")).alias("share"),
    )


def split_payment_orders(shop: Shop) -> DataFrame:
    """Orders paid in two or more payments, with count, sum, time span and methods used."""
    s = shop.distinct()
    pays = s.payments.join(s.orders.select("order_id"), "order_id", "left_semi")
    return (
        pays.groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("payments"),
            F.sum("amount").alias("paid_total"),
            F.min("paid_at").alias("first_paid_at"),
            F.max("paid_at").alias("last_paid_at"),
            F.countDistinct("method").alias("methods"),
        )
        .filter(F.col("payments") >= 2)
    )


def overpaid_orders(shop: Shop) -> DataFrame:
    """Orders with lines whose payments exceed their total, with the credit owed back."""
    s = shop.distinct()
    rows = order_balance_rows(s).filter(
        F.col("has_lines") & (F.col("paid_total") > F.col("order_total"))
    )
    emails = one_row_per_customer(s.customers).select("customer_id", "email")
    return (
        rows.join(emails, "customer_id", "left")
        .select(
            "order_id",
            "customer_id",
            "email",
            "order_total",
            "paid_total",
            (F.col("paid_total") - F.col("order_total")).cast(MONEY_SUM).alias("credit"),
        )
        .orderBy(F.col("credit").desc(), F.col("order_id").asc())
    )


def status_counts_by_month(shop: Shop) -> DataFrame:
    """Orders per UTC month of the order date and status text as stored."""
    orders = shop.distinct().orders
    return orders.groupBy(month_start("order_date").alias("month"), "status").agg(
        F.count(F.lit(1)).alias("orders")
    )


def customer_cohort_retention(shop: Shop) -> DataFrame:
    """Active customers per first-order-month cohort and months since that cohort month.

    Orders are first reduced to distinct (customer, month) pairs, so the wholesale account
    contributes one row per month and no task sees its whole order history.
    """
    active = shop.distinct().orders.select(
        "customer_id", month_start("order_date").alias("month")
    ).distinct()
    cohorts = active.groupBy("customer_id").agg(F.min("month").alias("cohort"))
    sizes = cohorts.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    offsets = active.join(cohorts, "customer_id").withColumn(
        "month_offset",
        (
            (F.year("month") - F.year("cohort")) * 12 + F.month("month") - F.month("cohort")
        ).cast("int"),
    )
    return (
        offsets.groupBy("cohort", "month_offset")
        .agg(F.count(F.lit(1)).alias("active"))
        .join(sizes, "cohort")
        .select("cohort", "month_offset", "cohort_size", "active")
    )


def customer_rfm(shop: Shop, as_of: Instant) -> DataFrame:
    """Recency, frequency and money scores 1-5 for customers who ordered by ``as_of``.

    A score is 1 + floor(5 × L / N), where L counts customers with a worse value (greater
    recency, smaller frequency or money). L is computed with range-split prefix counts rather
    than a global window, so no single task sorts every customer.
    """
    at = instant(as_of)
    s = shop.where(orders=F.col("order_date") <= at).distinct()
    orders = s.orders.select(
        "order_id", "customer_id", "order_date"
    )
    totals = order_item_totals(s.order_items.join(orders, "order_id", "left_semi")).select(
        "order_id", "order_total"
    )
    per_customer = (
        orders.join(totals, "order_id", "left")
        .groupBy("customer_id")
        .agg(
            F.max("order_date").alias("last_order"),
            F.count(F.lit(1)).alias("frequency"),
            money_sum(F.coalesce("order_total", zero_money())).alias("monetary"),
        )
        .withColumn("recency_days", whole_days_between(F.col("last_order"), at))
    )
    # Materialized once in the shared checkpoint folder: the scores read it four times.
    shared_dir(shop.orders.sparkSession)
    per_customer = per_customer.checkpoint()
    n = per_customer.select(F.count(F.lit(1))).scalar()
    scored = count_strictly_worse(
        per_customer,
        [("recency_days", "_r", True), ("frequency", "_f", False), ("monetary", "_m", False)],
    )

    def score(c: str):
        return (F.floor(F.lit(5) * F.col(c) / n) + 1).cast("int")

    return scored.select(
        "customer_id",
        "recency_days",
        "frequency",
        "monetary",
        score("_r").alias("r_score"),
        score("_f").alias("f_score"),
        score("_m").alias("m_score"),
    )


def price_drift(shop: Shop) -> DataFrame:
    """Charged line prices against each product's current list price.

    The catalogue is broadcast when its size check passes, so the hot product's lines never
    shuffle before the per-product partial aggregate.
    """
    products = catalogue_side(shop.products.select("product_id", "name", "base_price"))
    lines = shop.order_items.select("product_id", "unit_price").join(products, "product_id")
    price, base = F.col("unit_price"), F.col("base_price")
    return lines.groupBy("product_id", "name", "base_price").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(price < base, 1)).alias("below"),
        F.count(F.when(price == base, 1)).alias("equal"),
        F.count(F.when(price > base, 1)).alias("above"),
        F.min("unit_price").alias("min_unit_price"),
        F.max("unit_price").alias("max_unit_price"),
    )


def days_between_orders(shop: Shop) -> DataFrame:
    """Gap count, mean and longest gap in days between consecutive orders of repeat customers."""
    orders = shop.distinct().orders.select("customer_id", "order_date")
    gaps = consecutive_gaps(orders, "customer_id", "order_date",
                            F.date_trunc("hour", "order_date"))
    return gaps.filter(F.col("gaps") >= 1).select(
        "customer_id",
        F.col("gaps").cast("bigint").alias("gaps"),
        ((F.col("last_s") - F.col("first_s")) / F.col("gaps") / 86400.0).alias("mean_gap_days"),
        (F.col("max_gap_s") / 86400.0).alias("max_gap_days"),
    )


def daily_revenue_running(shop: Shop) -> DataFrame:
    """Payments and cash per UTC day, with the running total to date.

    The running sum is a window over the per-day rows only (one row per calendar day), not
    over payments.
    """
    daily = (
        shop.distinct()
        .payments.groupBy(F.to_date("paid_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("revenue"))
    )
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn(
        "running_revenue", F.sum("revenue").over(running).cast(MONEY_SUM)
    ).orderBy("day")


def top_products_per_month(shop: Shop, top: int = 3) -> DataFrame:
    """The ``top`` best-selling product names per UTC month of the order date."""
    s = shop.distinct()
    orders = s.orders.select("order_id", month_start("order_date").alias("month"))
    per_product = (
        s.order_items.select("order_id", "product_id", "quantity")
        .join(orders, "order_id")
        .groupBy("month", "product_id")
        .agg(F.sum("quantity").alias("qty"))
    )
    per_name = (
        per_product.join(s.products.select("product_id", "name"), "product_id")
        .groupBy("month", "name")
        .agg(F.sum("qty").cast("bigint").alias("qty_sold"))
    )
    w = Window.partitionBy("month").orderBy(F.col("qty_sold").desc(), F.col("name").asc())
    return (
        per_name.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= top)
        .select("month", "rank", "name", "qty_sold")
    )


def top_customers_by_spend(shop: Shop, top: int = 10) -> DataFrame:
    """The ``top`` stored customers by cash paid on their orders, with their order counts."""
    s = shop.distinct()
    orders = s.orders.select("order_id", "customer_id")
    customers = one_row_per_customer(s.customers).select("customer_id", "name")
    paid = (
        order_payment_sums(s.payments)
        .select("order_id", "paid_total")
        .join(orders, "order_id")
        .groupBy("customer_id")
        .agg(money_sum("paid_total").alias("paid_total"))
    )
    order_counts = orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders"))
    leaders = (
        paid.join(customers, "customer_id")
        .orderBy(F.col("paid_total").desc(), F.col("customer_id").asc())
        .limit(top)
    )
    w = Window.orderBy(F.col("paid_total").desc(), F.col("customer_id").asc())
    return (
        leaders.join(order_counts, "customer_id", "left")
        .withColumn("rank", F.row_number().over(w).cast("int"))
        .select("rank", "customer_id", "name", "paid_total", "orders")
    )


def product_pairs(shop: Shop, min_orders: int = 3) -> DataFrame:
    """Unordered product pairs bought on the same order, in at least ``min_orders`` orders.

    A pair can only reach ``min_orders`` if both of its products do, so products bought on
    fewer orders are dropped before the self-join (the a-priori rule). Pairs are then formed
    within each order only, and counted with a partial aggregate.
    """
    baskets = shop.order_items.select("order_id", "product_id").distinct()
    frequent = (
        baskets.groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") >= min_orders)
        .select("product_id")
    )
    kept = baskets.join(frequent, "product_id", "left_semi")
    a = kept.select("order_id", F.col("product_id").alias("product_a"))
    b = kept.select("order_id", F.col("product_id").alias("product_b"))
    return (
        a.join(b, "order_id")
        .filter(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("orders"))
        .filter(F.col("orders") >= min_orders)
    )


def cancelled_orders_with_payments(shop: Shop) -> DataFrame:
    """Cancelled orders whose payments sum above zero: the refunds owed."""
    s = shop.where(orders=F.col("status") == CANCELLED).distinct()
    cancelled = s.orders.select("order_id", "customer_id")
    payments = shop.payments.join(cancelled, "order_id", "left_semi").dropDuplicates(["payment_id"])
    paid = order_payment_sums(payments).filter(
        F.col("paid_total") > 0
    )
    emails = one_row_per_customer(s.customers).select("customer_id", "email")
    return (
        cancelled.join(paid, "order_id")
        .join(emails, "customer_id", "left")
        .select(
            "order_id",
            "customer_id",
            "email",
            F.col("payments").cast("bigint").alias("payments"),
            F.col("paid_total").cast("decimal(20,2)").alias("refund_due"),
            F.col("last_paid_at").alias("last_paid_at"),
        )
    )


def new_customers_by_month(shop: Shop) -> DataFrame:
    """Customers created per UTC month, and how many of them have ever ordered."""
    s = shop.distinct()
    customers = s.customers.select("customer_id", "created_at")
    ordering = s.orders.select("customer_id").distinct().withColumn("_ordered", F.lit(1))
    return (
        customers.join(ordering, "customer_id", "left")
        .groupBy(month_start("created_at").alias("month"))
        .agg(F.count(F.lit(1)).alias("customers"), F.count("_ordered").alias("ordered"))
        .orderBy("month")
    )


def latest_order_per_customer(shop: Shop) -> DataFrame:
    """Each customer's newest order; ties on the instant go to the greatest order id."""
    orders = shop.distinct().orders.select("customer_id", "order_id", "order_date", "status")
    return newest_per_key(
        orders, "customer_id", ["order_date", "order_id"], ["order_id", "order_date", "status"]
    ).select("customer_id", "order_id", "order_date", "status")


def order_payment_totals(shop: Shop) -> DataFrame:
    """Payments and exact total paid per order id in the payments table, matched or not."""
    return order_payment_sums(shop.distinct().payments).select(
        "order_id",
        F.col("payments").cast("bigint").alias("payments"),
        F.col("paid_total").cast("decimal(20,2)").alias("paid_total"),
        "first_paid_at",
        "last_paid_at",
    )


def unsold_products(shop: Shop) -> DataFrame:
    """Catalogue products that no order line refers to."""
    referenced = shop.order_items.select("product_id")
    return shop.products.join(referenced, "product_id", "left_anti").select(
        "product_id", "name", "base_price", "material"
    )


def orders_without_items(shop: Shop) -> DataFrame:
    """Orders with no lines, which every order-total report silently drops."""
    s = shop.distinct()
    return s.orders.join(s.order_items.select("order_id"), "order_id", "left_anti").select(
        "order_id", "customer_id", "order_date", "status"
    )


def payments_before_order(shop: Shop) -> DataFrame:
    """Payments dated strictly before the order they pay for, with how many hours early."""
    s = shop.distinct()
    orders = s.orders.select("order_id", "order_date")
    return (
        s.payments.join(orders, "order_id")
        .filter(F.col("paid_at") < F.col("order_date"))
        .select(
            "payment_id",
            "order_id",
            "amount",
            "paid_at",
            "order_date",
            whole_hours_between(F.col("paid_at"), F.col("order_date")).alias("hours_early"),
        )
    )


def shared_product_names(shop: Shop) -> DataFrame:
    """Product names carried by two or more catalogue products."""
    return (
        shop.products.groupBy("name")
        .agg(
            F.count(F.lit(1)).alias("products"),
            F.min("product_id").alias("lowest_product_id"),
            F.min("base_price").alias("min_price"),
            F.max("base_price").alias("max_price"),
        )
        .filter(F.col("products") >= 2)
    )


def email_case_collisions(shop: Shop) -> DataFrame:
    """Emails shared by different customers once case and surrounding spaces are ignored."""
    customers = shop.distinct().customers.filter(F.col("email").isNotNull())
    return (
        customers.groupBy(fold("email").alias("email_norm"))
        .agg(
            F.countDistinct("customer_id").alias("customers"),
            F.countDistinct("email").alias("variants"),
        )
        .filter(F.col("customers") >= 2)
    )


def lookup_customers_by_email(shop: Shop, order_requests: DataFrame) -> DataFrame:
    """Resolve each order request's email to the stored customers carrying exactly that email."""
    requests = order_requests.filter(F.col("email").isNotNull()).select("seq", "email")
    customers = (
        shop.distinct()
        .customers.filter(F.col("email").isNotNull())
        .groupBy("email", "customer_id")
        .agg(F.min("name").alias("name"))
    )
    return requests.join(customers, "email", "left").select("seq", "email", "customer_id", "name")


def payment_delay_by_method(shop: Shop) -> DataFrame:
    """How long after the order each payment method pays, per method ignoring case and spaces.

    Payments count when their order exists. Delay is (paid_at - order_date) in days as a
    fraction; payments dated before their order count as early.
    """
    s = shop.distinct()
    orders = s.orders.select("order_id", "order_date")
    delay = (F.unix_micros("paid_at") - F.unix_micros("order_date")) / F.lit(86_400_000_000.0)
    paid = (
        s.payments.join(orders, "order_id")
        .withColumn("method_key", F.coalesce(fold("method"), F.lit("unknown")))
        .withColumn("_delay", delay)
    )
    return paid.groupBy("method_key").agg(
        F.count(F.lit(1)).alias("payments"),
        F.avg("_delay").alias("mean_delay_days"),
        F.max("_delay").alias("max_delay_days"),
        F.count(F.when((F.col("_delay") >= 0) & (F.col("_delay") <= 30), 1)).alias("within_30_days"),
        F.count(F.when((F.col("_delay") >= 0) & (F.col("_delay") <= 60), 1)).alias("within_60_days"),
        F.count(F.when(F.col("_delay") < 0, 1)).alias("before_order"),
    )


def customer_statement(shop: Shop) -> DataFrame:
    """Per ordering customer and UTC month: value ordered, cash paid and the balance to date.

    Orders count in the month they were placed, payments in the month they were paid (on any
    of the customer's orders). The running balance is a window over one customer's months
    only, after both sides were reduced to one row per (customer, month).
    """
    s = shop.distinct()
    orders = s.orders.select("order_id", "customer_id", "order_date")
    totals = order_item_totals(s.order_items).select("order_id", "order_total")
    ordered = (
        orders.join(totals, "order_id", "left")
        .groupBy("customer_id", month_start("order_date").alias("month"))
        .agg(money_sum(F.coalesce("order_total", zero_money())).alias("ordered"))
    )
    paid = (
        s.payments.select("order_id", "amount", "paid_at")
        .join(orders.select("order_id", "customer_id"), "order_id")
        .groupBy("customer_id", month_start("paid_at").alias("month"))
        .agg(money_sum("amount").alias("paid"))
    )
    months = ordered.join(paid, ["customer_id", "month"], "full").select(
        "customer_id",
        "month",
        F.coalesce("ordered", zero_money()).alias("ordered"),
        F.coalesce("paid", zero_money()).alias("paid"),
    )
    to_date = Window.partitionBy("customer_id").orderBy("month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return months.withColumn(
        "balance_to_date", F.sum(F.col("ordered") - F.col("paid")).over(to_date).cast(MONEY_SUM)
    )

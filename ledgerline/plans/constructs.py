"""One small runnable query per relational construct the shop's reports and writes rely on.

Each function isolates one construct (a scan, a filter form, a join type, an aggregate, a
sort, a scalar function or a write form) over the whole stored tables, so it can be timed,
explained and checked on its own. They take a session and the folder of tables, like
:mod:`ledgerline.jobs`. Identically repeated rows count once where a construct aggregates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.columns import (
    REPORT_INSTANT,
    days_before,
    derived_uuid,
    instant,
    line_value,
    money_sum,
    month_start,
    months_before,
    zero_money,
)
from ledgerline.operators.totals import (
    catalogue_side,
    one_row_per_customer,
    order_item_totals,
    order_payment_sums,
)
from ledgerline.plans import changes, parsing
from ledgerline.plans.maintenance import cluster_shop_tables
from ledgerline.sources.schema import MONEY, OPEN_STATUSES, SHOP_TABLES
from ledgerline.jobs import run_sql
from ledgerline.sources.tables import (
    new_run_dir,
    read_requests,
    read_shop,
    read_table,
    table_path,
)

AS_OF = REPORT_INSTANT


# --- scans, sources and sinks -------------------------------------------------------------


def table_scan(spark: SparkSession, root: str) -> DataFrame:
    """Read a named table under an alias and select through the alias."""
    return read_table(spark, root, "shop_orders").alias("o").select("o.*")


def typed_table(spark: SparkSession, root: str) -> DataFrame:
    """Read a file as it is and conform it to the declared column types of its table."""
    schema = SHOP_TABLES["shop_order_items"].schema
    raw = spark.read.parquet(table_path(root, "shop_order_items"))
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def insert_values(spark: SparkSession, root: str) -> DataFrame:
    """Append literal rows to the catalogue (the product the shop adds by hand)."""
    products = read_table(spark, root, "shop_products")
    literal = spark.createDataFrame(
        [("Slate Door Sign with House Number", "34.50", "slate", True)],
        "name string, price string, material string, is_customizable boolean",
    ).select(
        derived_uuid("insert_values", F.col("name")).alias("product_id"),
        "name",
        F.col("price").cast(MONEY).alias("base_price"),
        "material",
        "is_customizable",
        instant(AS_OF).alias("created_at"),
    )
    return products.unionByName(literal)


def insert_select(spark: SparkSession, root: str) -> DataFrame:
    """Append a query's result: payments for each payment request addressed by email, to the
    email's newest order; requests matching no order append nothing."""
    shop = read_shop(spark, root)
    change = changes.pay_latest_order(shop, read_requests(spark, root, "payment_requests"),
                                      nonce="insert_select")
    return change.shop.payments


def write_returning(spark: SparkSession, root: str) -> DataFrame:
    """The rows an insert wrote, defaults filled in (``RETURNING *``)."""
    shop = read_shop(spark, root)
    change = changes.add_products(shop, read_requests(spark, root, "product_additions"),
                                  nonce="write_returning")
    return change.added["shop_products"]


def insert_parent_child(spark: SparkSession, root: str) -> DataFrame:
    """New orders and their lines from one keyed request frame: every child carries its
    parent's new key. Returns (order_id, order_item_id, customer_id, product_id)."""
    shop = read_shop(spark, root)
    change = changes.place_orders(shop, read_requests(spark, root, "order_requests"),
                                  nonce="insert_parent_child")
    orders, items = change.added["shop_orders"], change.added["shop_order_items"]
    return orders.select("order_id", "customer_id").join(
        items.select("order_id", "order_item_id", "product_id"), "order_id"
    )


def column_defaults(spark: SparkSession, root: str) -> DataFrame:
    """Lines built from order requests with omitted columns defaulted: specs '{}' when the
    request gives none, and the order's status 'PENDING'."""
    shop = read_shop(spark, root)
    change = changes.place_orders(shop, read_requests(spark, root, "order_requests"),
                                  nonce="column_defaults")
    placed = change.result.filter(F.col("outcome") == "placed").select("seq", "order_id")
    orders = change.added["shop_orders"].join(placed, "order_id").select("seq", "order_id", "status")
    items = change.added["shop_order_items"].select("order_id", "specs")
    return orders.join(items, "order_id").select("seq", "status", "specs")


def clustered_write(spark: SparkSession, root: str) -> DataFrame:
    """Write the tables laid out by their access keys and return the written row counts."""
    return cluster_shop_tables(spark, root, new_run_dir(spark, "clustered_write"))


# --- projections, filters and predicates --------------------------------------------------


def project_alias(spark: SparkSession, root: str) -> DataFrame:
    """Columns, a literal and a named expression."""
    items = read_table(spark, root, "shop_order_items")
    return items.select(
        "order_item_id",
        F.lit("line").alias("kind"),
        line_value().cast("decimal(38,2)").alias("line_total"),
    )


def filter_equals(spark: SparkSession, root: str) -> DataFrame:
    """Customers whose email equals the email of some order request (many keys at once)."""
    customers = read_shop(spark, root).distinct().customers
    emails = read_requests(spark, root, "order_requests").select("email")
    return customers.join(emails, "email", "left_semi").select("customer_id", "email")


def filter_in_list(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose status is one of the open statuses."""
    shop = read_shop(spark, root).where(orders=F.col("status").isin(*OPEN_STATUSES))
    return shop.distinct().orders.select("order_id", "status")


def filter_trailing_window(spark: SparkSession, root: str) -> DataFrame:
    """Payments at or after the report instant minus six months, no upper bound."""
    cutoff = months_before(instant(AS_OF), 6)
    shop = read_shop(spark, root).where(payments=F.col("paid_at") >= cutoff)
    return shop.distinct().payments.select("payment_id", "paid_at")


def filter_between(spark: SparkSession, root: str) -> DataFrame:
    """Orders dated between last month's start and the current month's last day, inclusive."""
    m = month_start(instant(AS_OF))
    lo = m - F.expr("INTERVAL 1 MONTH")
    hi = m + F.expr("INTERVAL 1 MONTH") - F.expr("INTERVAL 1 DAY")
    shop = read_shop(spark, root).where(orders=F.col("order_date").between(lo, hi))
    return shop.distinct().orders.select("order_id", "order_date")


def filter_computed(spark: SparkSession, root: str) -> DataFrame:
    """Orders with lines whose total minus payments (none counting 0) is above zero."""
    shop = read_shop(spark, root).distinct()
    totals = order_item_totals(shop.order_items).select("order_id", "order_total")
    paid = order_payment_sums(shop.payments).select("order_id", "paid_total")
    return (
        totals.join(paid, "order_id", "left")
        .filter(F.col("order_total") - F.coalesce("paid_total", F.lit(0)) > 0)
        .select("order_id", "order_total", "paid_total")
    )


def filter_scalar_subquery(spark: SparkSession, root: str) -> DataFrame:
    """The order whose id equals an uncorrelated one-row subquery: the newest order's id."""
    orders = read_shop(spark, root).distinct().orders
    newest = orders.orderBy(F.col("order_date").desc(), F.col("order_id").desc()).limit(1)
    return orders.filter(F.col("order_id") == newest.select("order_id").scalar()).select(
        "order_id", "order_date", "status"
    )


# Lines add to what an order owes and payments take from it, so one list and one grouping do.
UNSETTLED_SQL = """
WITH entries AS (
  SELECT order_id, quantity * unit_price AS charge, NULL AS receipt FROM shop_order_items
  UNION ALL
  SELECT order_id, NULL, amount FROM shop_payments
),
accounts AS (
  SELECT order_id, sum(charge) AS order_total, sum(receipt) AS paid_total FROM entries GROUP BY order_id
)
SELECT *, order_total - paid_total AS balance_due
FROM accounts LEFT SEMI JOIN (SELECT order_id FROM shop_orders WHERE status IN ('PENDING', 'IN_PRODUCTION'))
USING (order_id)
WHERE order_total > coalesce(paid_total, 0)
"""


def named_subquery(spark: SparkSession, root: str) -> DataFrame:
    """Named intermediate results (``WITH``) in Spark SQL: open orders not fully paid."""
    return run_sql(spark, root, UNSETTLED_SQL)


REVENUE_SINCE_SQL = """
SELECT date_trunc('month', paid_at) AS month, SUM(amount) AS revenue
FROM shop_payments
WHERE paid_at >= :as_of - make_ym_interval(0, :months)
GROUP BY 1
"""


def parameterized_query(spark: SparkSession, root: str) -> DataFrame:
    """Spark SQL with bound parameters: revenue per month since a bound instant and months."""
    return run_sql(spark, root, REVENUE_SINCE_SQL, as_of=dt.datetime.fromisoformat(AS_OF), months=6)


# --- joins --------------------------------------------------------------------------------


def join_inner(spark: SparkSession, root: str) -> DataFrame:
    """Lines joined to their orders along the foreign key."""
    shop = read_shop(spark, root).distinct()
    return shop.order_items.select("order_item_id", "order_id").join(
        shop.orders.select("order_id", "status"), "order_id"
    )


def join_multiway(spark: SparkSession, root: str) -> DataFrame:
    """Lines joined to orders, products and customers."""
    shop = read_shop(spark, root).distinct()
    return (
        shop.order_items.select("order_item_id", "order_id", "product_id")
        .join(shop.orders.select("order_id", "customer_id"), "order_id")
        .join(catalogue_side(shop.products.select("product_id", F.col("name").alias("product"))),
              "product_id")
        .join(one_row_per_customer(shop.customers).select("customer_id", F.col("name").alias("customer")),
              "customer_id")
        .select("order_item_id", "order_id", "product", "customer")
    )


def join_left_outer(spark: SparkSession, root: str) -> DataFrame:
    """Every order with its payment total, NULL when it has no payment."""
    shop = read_shop(spark, root).distinct()
    paid = order_payment_sums(shop.payments).select("order_id", "paid_total")
    return shop.orders.select("order_id").join(paid, "order_id", "left")


def join_cross(spark: SparkSession, root: str) -> DataFrame:
    """Each order request's one target order paired with every product carrying its name.

    The original statement pairs a one-row order with the matching products through a join on
    true. Here the one row is keyed by the request (the newest order of the customers holding
    its email), so the pairing is two equi-joins on the request's keys: the same rows, with no
    Cartesian product. Columns: seq, order_id, product_id.
    """
    shop = read_shop(spark, root).distinct()
    requests = read_requests(spark, root, "order_requests").filter(F.col("email").isNotNull())
    holders = shop.customers.select("customer_id", "email").join(
        requests.select("email"), "email", "left_semi"
    )
    newest = (
        shop.orders.select("order_id", "customer_id", "order_date")
        .join(holders, "customer_id")
        .groupBy("email")
        .agg(F.max(F.struct("order_date", "order_id")).alias("_newest"))
        .select("email", F.col("_newest.order_id").alias("order_id"))
    )
    products = shop.products.select(F.col("name").alias("product_name"), "product_id")
    return (
        requests.select("seq", "email", "product_name")
        .join(newest, "email")
        .join(products, "product_name")
        .select("seq", "order_id", "product_id")
    )


def join_anti(spark: SparkSession, root: str) -> DataFrame:
    """Products that no order line refers to."""
    shop = read_shop(spark, root)
    return shop.products.join(shop.order_items.select("product_id"), "product_id",
                              "left_anti").select("product_id", "name")


# --- aggregations -------------------------------------------------------------------------


def agg_sum_money(spark: SparkSession, root: str) -> DataFrame:
    """Exact sum of payment amounts per order."""
    payments = read_shop(spark, root).distinct().payments
    return payments.groupBy("order_id").agg(F.sum("amount").alias("paid_total"))


def agg_sum_quantity(spark: SparkSession, root: str) -> DataFrame:
    """Units per product name over all matched lines."""
    shop = read_shop(spark, root)
    per_product = shop.order_items.groupBy("product_id").agg(F.sum("quantity").alias("q"))
    return (
        per_product.join(shop.products.select("product_id", "name"), "product_id")
        .groupBy("name")
        .agg(F.sum("q").cast("bigint").alias("qty_sold"))
    )


def agg_sum_expr_multikey(spark: SparkSession, root: str) -> DataFrame:
    """Sum of quantity × price per (order id, status, customer name)."""
    shop = read_shop(spark, root).distinct()
    return (
        shop.orders.select("order_id", "customer_id", "status")
        .join(one_row_per_customer(shop.customers).select("customer_id", "name"), "customer_id")
        .join(shop.order_items.select("order_id", "quantity", "unit_price"), "order_id")
        .groupBy("order_id", "status", "name")
        .agg(money_sum(line_value()).alias("order_total"))
    )


def agg_group_by_expr(spark: SparkSession, root: str) -> DataFrame:
    """Cash per computed group key: the UTC month of the payment."""
    payments = read_shop(spark, root).distinct().payments
    return payments.groupBy(month_start("paid_at").alias("month")).agg(
        F.sum("amount").alias("revenue")
    )


def agg_before_join(spark: SparkSession, root: str) -> DataFrame:
    """Lines and payments each reduced to one row per order before they meet."""
    shop = read_shop(spark, root).distinct()
    totals = order_item_totals(shop.order_items).select("order_id", "order_total")
    paid = order_payment_sums(shop.payments).select("order_id", "paid_total")
    return totals.join(paid, "order_id", "left").select(
        "order_id", "order_total", F.coalesce("paid_total", zero_money()).alias("paid_total")
    )


# --- sorts and limits ---------------------------------------------------------------------


def sort_ascending(spark: SparkSession, root: str) -> DataFrame:
    """Orders by id, ascending, NULLs last."""
    orders = read_shop(spark, root).distinct().orders
    return orders.select("order_id", "order_date").orderBy(F.asc_nulls_last("order_id"))


def sort_descending(spark: SparkSession, root: str) -> DataFrame:
    """Units per product name, most first (NULLs first), then by name."""
    return agg_sum_quantity(spark, root).orderBy(
        F.desc_nulls_first("qty_sold"), F.asc_nulls_last("name")
    )


def top_k(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` greatest order ids, a distributed top-k rather than a full sort."""
    orders = read_shop(spark, root).distinct().orders
    return orders.select("order_id", "status").orderBy(F.col("order_id").desc()).limit(k)


# --- scalar functions ---------------------------------------------------------------------


def fn_now(spark: SparkSession, root: str) -> DataFrame:
    """Payments dated after the report instant, which is resolved once and passed as a value."""
    shop = read_shop(spark, root).where(payments=F.col("paid_at") > instant(AS_OF))
    return shop.distinct().payments.select("payment_id", "paid_at")


def fn_month_trunc(spark: SparkSession, root: str) -> DataFrame:
    """Each order's date with the first instant of its UTC month."""
    orders = read_shop(spark, root).distinct().orders
    return orders.select("order_id", "order_date", month_start("order_date").alias("month"))


def fn_interval_arithmetic(spark: SparkSession, root: str) -> DataFrame:
    """Calendar arithmetic on order dates: six months earlier (clamped to month end) and one
    month later less one day."""
    orders = read_shop(spark, root).distinct().orders
    return orders.select(
        "order_id",
        months_before(F.col("order_date"), 6).alias("six_months_before"),
        (F.col("order_date") + F.expr("INTERVAL 1 MONTH") - F.expr("INTERVAL 1 DAY")).alias(
            "month_later_less_a_day"
        ),
    )


def fn_dynamic_interval(spark: SparkSession, root: str, days: int = 90) -> DataFrame:
    """Intervals built from numbers: orders since the report instant minus ``days`` days,
    each with its date plus sixty days."""
    since = days_before(instant(AS_OF), days)
    orders = read_shop(spark, root).where(orders=F.col("order_date") >= since).distinct().orders
    return orders.select(
        "order_id", (F.col("order_date") + F.make_dt_interval(F.lit(60))).alias("due_at")
    )


def fn_money_arithmetic(spark: SparkSession, root: str) -> DataFrame:
    """Exact money products and differences: line value and unit price against list price."""
    shop = read_shop(spark, root)
    products = catalogue_side(shop.products.select("product_id", "base_price"))
    return shop.order_items.join(products, "product_id").select(
        "order_item_id",
        line_value().alias("line_value"),
        (F.col("unit_price") - F.col("base_price")).alias("price_difference"),
    )


def fn_money_cast(spark: SparkSession, root: str) -> DataFrame:
    """Money text cast to two-decimal money, with a verdict where it cannot be stored."""
    return parsing.parse_payment_amounts(read_requests(spark, root, "payment_requests"))


def fn_coalesce(spark: SparkSession, root: str) -> DataFrame:
    """Every order's amount paid with NULL replaced by zero."""
    shop = read_shop(spark, root).distinct()
    paid = order_payment_sums(shop.payments).select("order_id", "paid_total")
    return shop.orders.select("order_id").join(paid, "order_id", "left").select(
        "order_id", F.coalesce("paid_total", zero_money()).alias("paid_total")
    )


def fn_uuid(spark: SparkSession, root: str) -> DataFrame:
    """A fresh version-4 UUID text key for each order request, stable under recomputation."""
    requests = read_requests(spark, root, "order_requests")
    return requests.select("seq", derived_uuid(changes.new_nonce(), F.col("seq")).alias("key"))


def fn_json_build(spark: SparkSession, root: str) -> DataFrame:
    """A JSON object text built from typed columns of each line, NULL values kept."""
    items = read_table(spark, root, "shop_order_items")
    obj = F.to_variant_object(F.struct("quantity", "unit_price", "font", "color"))
    return items.select("order_item_id", F.to_json(obj).alias("spec"))


def fn_json_from_text(spark: SparkSession, root: str) -> DataFrame:
    """Specs text parsed to a JSON value and printed back in normal form (NULL if invalid)."""
    items = read_table(spark, root, "shop_order_items").select("order_item_id", "specs")
    parsed = parsing.with_specs_fields(items)
    return parsed.select(
        "order_item_id", F.when(F.col("specs_valid"), F.to_json("_spec_v")).alias("specs_json")
    )

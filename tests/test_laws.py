"""Laws the reports must obey on any data: sums add up, sets are disjoint, windows are
monotone, and case or surrounding spaces of emails never matter where a report folds them."""

import decimal
import os

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerline.plans import analytics, identity, integrity, reports
from ledgerline.plans.parsing import parse_payment_amounts
from ledgerline.sources.tables import read_shop

from test_parsing import python_amount

AS_OF = "2026-09-15 12:00:00"


def shop_at(spark, data_root, scale="odd"):
    return read_shop(spark, os.path.join(data_root, scale))


def scrambled_emails(shop):
    """The same customers with every email's case flipped and padded with spaces."""
    return shop.replace(customers=shop.customers.withColumn(
        "email", F.concat(F.lit("  "), F.upper("email"), F.lit(" "))))


def test_email_case_and_spaces_do_not_change_folded_reports(spark, data_root):
    shop = shop_at(spark, data_root)
    other = scrambled_emails(shop)
    for report in (analytics.email_case_collisions,):
        a = sorted(report(shop).select("email_norm", "customers").collect())
        b = sorted(report(other).select("email_norm", "customers").collect())
        assert a == b
    a = sorted(map(tuple, identity.customer_identity_clusters(shop).collect()))
    b = sorted(map(tuple, identity.customer_identity_clusters(other).collect()))
    assert a == b


def test_revenue_months_add_up(spark, data_root):
    shop = shop_at(spark, data_root)
    total = sum(r.revenue for r in reports.revenue_by_month(shop, AS_OF).collect())
    kept = (shop.distinct().payments
            .filter(F.col("paid_at") >= F.lit(AS_OF).cast("timestamp") - F.expr("INTERVAL 6 MONTHS"))
            .agg(F.sum("amount")).first()[0])
    assert total == kept


def test_paid_totals_add_up_to_matched_payments(spark, data_root):
    shop = shop_at(spark, data_root)
    paid = analytics.order_balances(shop).agg(F.sum("paid_total")).first()[0]
    s = shop.distinct()
    matched = s.payments.join(s.orders.select("order_id"), "order_id", "left_semi").agg(
        F.sum("amount")).first()[0]
    assert paid == matched


def test_longer_windows_never_sell_less(spark, data_root):
    shop = shop_at(spark, data_root, "sf0.01")
    positive = shop.replace(order_items=shop.order_items.filter(F.col("quantity") > 0))
    short = dict(reports.top_products_since(positive, AS_OF, 30).collect())
    long = dict(reports.top_products_since(positive, AS_OF, 90).collect())
    assert all(long.get(name, 0) >= qty for name, qty in short.items())


def test_unique_check_counts_extra_rows(spark, data_root):
    shop = shop_at(spark, data_root)
    found = integrity.check_unique(shop)
    for name, df in shop.items():
        for column in {"shop_customers": ["customer_id", "email"]}.get(name, [df.columns[0]]):
            extra = found.filter((F.col("table_name") == name) & (F.col("rule") == f"unique:{column}")) \
                .agg(F.sum(F.col("rows") - 1)).first()[0] or 0
            non_null = df.filter(F.col(column).isNotNull())
            assert extra == non_null.count() - non_null.select(column).distinct().count()


def test_unsold_and_sold_products_partition_the_catalogue(spark, data_root):
    shop = shop_at(spark, data_root)
    unsold = {r.product_id for r in analytics.unsold_products(shop).collect()}
    sold = {r.product_id for r in shop.order_items.select("product_id").distinct().collect()}
    catalogue = {r.product_id for r in shop.products.collect()}
    assert not unsold & sold and unsold | (sold & catalogue) == catalogue


def test_orders_without_items_never_reach_order_totals(spark, data_root):
    shop = shop_at(spark, data_root)
    empty = {r.order_id for r in analytics.orders_without_items(shop).collect()}
    listed = {r.order_id for r in reports.open_order_totals(shop).collect()}
    assert empty and not empty & listed


def test_backlog_balances_are_positive(spark, data_root):
    rows = reports.open_order_backlog(shop_at(spark, data_root)).collect()
    assert rows and all(r.balance_due is None or r.balance_due > 0 for r in rows)


def test_cohorts_are_fully_active_at_offset_zero(spark, data_root):
    rows = analytics.customer_cohort_retention(shop_at(spark, data_root)).filter(
        "month_offset = 0").collect()
    assert rows and all(r.active == r.cohort_size for r in rows)


def test_running_revenue_ends_at_the_total(spark, data_root):
    shop = shop_at(spark, data_root)
    last = analytics.daily_revenue_running(shop).collect()[-1]
    assert last.running_revenue == shop.distinct().payments.agg(F.sum("amount")).first()[0]


def test_price_comparisons_cover_every_line(spark, data_root):
    rows = analytics.price_drift(shop_at(spark, data_root)).collect()
    assert rows and all(r.below + r.equal + r.above == r.lines for r in rows)


@settings(max_examples=60, deadline=None)
@given(st.one_of(
    st.decimals(min_value=-10**9, max_value=10**9, allow_nan=False, allow_infinity=False,
                places=4).map(str),
    st.text(alphabet="0123456789.-+eE ,", max_size=14),
))
def test_amount_parser_matches_decimal_rules(spark, text):
    df = spark.createDataFrame([(1, text)], "seq bigint, amount string")
    row = parse_payment_amounts(df).first()
    want_amount, want_verdict = python_amount(text)
    assert row.verdict == want_verdict
    if want_amount is not None:
        assert row.amount == decimal.Decimal(want_amount)

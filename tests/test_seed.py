"""Golden tests on the shop's original seed: three customers, four products, three orders.

The rows are the shop's own setup data with short ids and a fixed report instant; the expected
results were worked out by hand from the report definitions. Each edge case changes a fresh
copy of the seed.
"""

import datetime as dt
import tempfile
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import analytics, changes, reports
from ledgerline.sources.schema import REQUEST_TABLES, SHOP_TABLES
from ledgerline.sources.tables import Shop

AS_OF = "2025-10-15 12:00:00"
T = dt.datetime.fromisoformat
NOW = T(AS_OF)

CUSTOMERS = [
    ("c1", "Avery Johnson", "avery@example.com", "555-1111", NOW),
    ("c2", "Maya Lee", "maya@example.com", "555-2222", NOW),
    ("c3", "Chris Patel", "chris@example.com", "555-3333", NOW),
]
PRODUCTS = [
    ("p1", "Nursery Name Sign 18in", D("65.00"), "birch plywood", True, NOW),
    ("p2", "Wedding Welcome Sign 24x18", D("95.00"), "clear acrylic", True, NOW),
    ("p3", "Engraved Tumbler 20oz", D("25.00"), "stainless", True, NOW),
    ("p4", "Logo Keychain", D("6.00"), "acrylic", True, NOW),
]
ORDERS = [
    ("o1", "c1", T("2025-10-15 11:58:00"), "PENDING", "Need by baby shower"),
    ("o2", "c2", T("2025-09-05 12:00:00"), "SHIPPED", None),
    ("o3", "c3", T("2025-10-15 11:59:00"), "IN_PRODUCTION", None),
]
ITEMS = [
    ("i1", "o1", "p1", 1, D("65.00"), "Oliver", "Montserrat", "natural",
     '{"event_type":"baby_shower","finish":"clearcoat","width_in":18}'),
    ("i2", "o1", "p4", 2, D("6.00"), "Baby Shower 2025", "Lobster", "white",
     '{"event_type":"baby_shower"}'),
    ("i3", "o2", "p2", 1, D("95.00"), "The Lees", "Playfair", "gold", "{}"),
    ("i4", "o3", "p3", 3, D("25.00"), "C&E", "Montserrat", "black", '{"source":"seed"}'),
]
PAYMENTS = [
    ("y1", "o1", D("77.00"), "card", T("2025-10-15 11:58:00")),
    ("y2", "o2", D("95.00"), "venmo", T("2025-09-06 12:00:00")),
    ("y3", "o3", D("30.00"), "cash", T("2025-10-15 11:59:00")),
]


def make_shop(spark, customers=CUSTOMERS, products=PRODUCTS, orders=ORDERS, items=ITEMS,
              payments=PAYMENTS) -> Shop:
    def frame(rows, table):
        return spark.createDataFrame(rows, SHOP_TABLES[table].schema)

    return Shop(
        customers=frame(customers, "shop_customers"),
        products=frame(products, "shop_products"),
        orders=frame(orders, "shop_orders"),
        order_items=frame(items, "shop_order_items"),
        payments=frame(payments, "shop_payments"),
    )


def requests(spark, name, rows):
    return spark.createDataFrame(rows, REQUEST_TABLES[name])


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture(scope="module")
def seed(spark):
    return make_shop(spark)


# --- the six reports on the seed ----------------------------------------------------------


def test_revenue_by_month(seed):
    assert rows(reports.revenue_by_month(seed, AS_OF)) == [
        (T("2025-09-01 00:00:00"), D("95.00")), (T("2025-10-01 00:00:00"), D("107.00"))]


TOP = [("Engraved Tumbler 20oz", 3), ("Logo Keychain", 2), ("Nursery Name Sign 18in", 1),
       ("Wedding Welcome Sign 24x18", 1)]


def test_top_products(seed):
    assert rows(reports.top_products_calendar(seed, AS_OF)) == TOP
    assert rows(reports.top_products_since(seed, AS_OF, 90)) == TOP
    assert rows(reports.top_products_since(seed, AS_OF, 30)) == TOP[:3]


def test_backlog_and_open_orders(seed):
    assert rows(reports.open_order_backlog(seed)) == [
        ("o3", "Chris Patel", D("75.00"), D("30.00"), D("45.00"))]
    assert rows(reports.open_order_totals(seed)) == [
        ("o1", "PENDING", "Avery Johnson", D("77.00")),
        ("o3", "IN_PRODUCTION", "Chris Patel", D("75.00"))]


def test_order_summary(seed):
    assert rows(reports.order_summary(seed, 2)) == [
        ("o3", "IN_PRODUCTION", "Chris Patel", D("75.00")),
        ("o2", "SHIPPED", "Maya Lee", D("95.00"))]


# --- the original walkthrough: upsert, order, status, payment -----------------------------


def test_walkthrough(spark, seed):
    at = T("2025-10-15 12:00:00")
    shop = changes.upsert_customers(seed, requests(spark, "customer_upserts", [
        (1, "Jordan Smith", "jordan@example.com", "555-4444", at)])).shop
    placed = changes.place_orders(shop, requests(spark, "order_requests", [
        (1, "jordan@example.com", "Engraved Tumbler 20oz", 3, "J&S", None, None, None, at)]),
        nonce="walkthrough")
    shop = placed.shop
    o4 = placed.result.first()["order_id"]
    shop = changes.update_order_status(shop, requests(spark, "status_updates", [
        (1, o4, "IN_PRODUCTION", at)])).shop
    shop = changes.record_payments(shop, requests(spark, "payment_requests", [
        (1, o4, None, "30.00", "cash", None, at)])).shop
    revenue = dict(rows(reports.revenue_by_month(shop, AS_OF)))
    assert revenue[T("2025-10-01 00:00:00")] == D("137.00")
    assert dict(rows(reports.top_products_since(shop, AS_OF, 90)))["Engraved Tumbler 20oz"] == 6
    assert reports.order_summary(shop, None).count() == 4
    backlog = rows(reports.open_order_backlog(shop))
    assert sorted((r[1], r[4]) for r in backlog) == [("Chris Patel", D("45.00")),
                                                     ("Jordan Smith", D("45.00"))]
    # Equal balances are ordered by order id; the new order's id is random.
    assert [r[0] for r in backlog] == sorted(["o3", o4])


# --- edge cases ---------------------------------------------------------------------------


def test_unpaid_open_order_sorts_first_with_nulls(spark):
    shop = make_shop(spark, orders=ORDERS + [("o4", "c2", NOW, "PENDING", None)],
                     items=ITEMS + [("i5", "o4", "p4", 2, D("6.00"), None, None, None, None)])
    assert rows(reports.open_order_backlog(shop)) == [
        ("o4", "Maya Lee", D("12.00"), None, None),
        ("o3", "Chris Patel", D("75.00"), D("30.00"), D("45.00"))]


def test_split_payments_sum_before_the_join(spark):
    pays = [p for p in PAYMENTS if p[0] != "y1"] + [
        ("y4", "o1", D("10.00"), "card", NOW), ("y5", "o1", D("20.00"), "card", NOW)]
    first = rows(reports.open_order_backlog(make_shop(spark, payments=pays)))[0]
    assert first == ("o1", "Avery Johnson", D("77.00"), D("30.00"), D("47.00"))


@pytest.mark.parametrize("extra", ["45.00", "50.00"])
def test_paid_up_orders_leave_the_backlog(spark, extra):
    pays = PAYMENTS + [("y9", "o3", D(extra), "cash", NOW)]
    assert rows(reports.open_order_backlog(make_shop(spark, payments=pays))) == []


def test_calendar_window_ends_at_midnight_of_the_last_day(spark):
    orders = ORDERS + [("o5", "c2", T("2025-10-31 00:00:00"), "SHIPPED", None),
                       ("o6", "c2", T("2025-10-31 00:00:01"), "SHIPPED", None)]
    items = ITEMS + [("i5", "o5", "p2", 1, D("95.00"), None, None, None, None),
                     ("i6", "o6", "p2", 5, D("95.00"), None, None, None, None)]
    shop = make_shop(spark, orders=orders, items=items)
    assert dict(rows(reports.top_products_calendar(shop, AS_OF)))["Wedding Welcome Sign 24x18"] == 2
    assert dict(rows(reports.top_products_since(shop, AS_OF, 90)))["Wedding Welcome Sign 24x18"] == 7


def test_revenue_cutoff_is_not_month_aligned(spark):
    pays = PAYMENTS + [("a", "o2", D("1.00"), "card", T("2025-04-15 11:59:59")),
                       ("b", "o2", D("1.00"), "card", T("2025-04-15 12:00:00")),
                       ("c", "o2", D("1.00"), "card", T("2025-12-01 00:00:00"))]
    got = dict(rows(reports.revenue_by_month(make_shop(spark, payments=pays), AS_OF)))
    assert got == {T("2025-04-01 00:00:00"): D("1.00"), T("2025-09-01 00:00:00"): D("95.00"),
                   T("2025-10-01 00:00:00"): D("107.00"), T("2025-12-01 00:00:00"): D("1.00")}


def test_cancelled_orders_count_in_sales_not_in_backlog(spark):
    shop = make_shop(spark, orders=ORDERS + [("o7", "c1", NOW, "CANCELLED", None)],
                     items=ITEMS + [("i7", "o7", "p4", 10, D("6.00"), None, None, None, None)])
    assert dict(rows(reports.top_products_calendar(shop, AS_OF)))["Logo Keychain"] == 12
    assert dict(rows(reports.top_products_since(shop, AS_OF, 90)))["Logo Keychain"] == 12
    assert rows(reports.open_order_backlog(shop)) == rows(reports.open_order_backlog(make_shop(spark)))
    assert rows(reports.open_order_totals(shop)) == rows(reports.open_order_totals(make_shop(spark)))


def test_shared_names_merge_and_order_lookups_pick(spark):
    products = PRODUCTS + [("p5", "Logo Keychain", D("7.00"), "acrylic", True, NOW)]
    shop = make_shop(spark, products=products,
                     orders=ORDERS + [("o8", "c2", NOW, "SHIPPED", None)],
                     items=ITEMS + [("i8", "o8", "p5", 1, D("7.00"), None, None, None, None)])
    assert dict(rows(reports.top_products_calendar(shop, AS_OF)))["Logo Keychain"] == 3
    ask = [(1, "maya@example.com", "Logo Keychain", 1, None, None, None, None, NOW)]
    placed = changes.place_orders(shop, requests(spark, "order_requests", ask)).result.first()
    assert placed["product_id"] == "p4"
    added = changes.add_items_to_latest_order(shop, requests(spark, "order_requests", ask)).result
    assert sorted(r.product_id for r in added.collect()) == ["p4", "p5"]


def test_summary_sorts_by_id_and_none_means_all(spark):
    orders = [o if o[0] != "o3" else ("o3", "c3", T("2024-10-15 11:59:00"), "IN_PRODUCTION", None)
              for o in ORDERS]
    got = [r[0] for r in rows(reports.order_summary(make_shop(spark, orders=orders), None))]
    assert got == ["o3", "o2", "o1"]


def test_orders_without_lines_drop_out(spark):
    shop = make_shop(spark, orders=ORDERS + [("o9", "c1", NOW, "PENDING", None)])
    assert rows(reports.open_order_backlog(shop)) == rows(reports.open_order_backlog(make_shop(spark)))
    assert rows(reports.open_order_totals(shop)) == rows(reports.open_order_totals(make_shop(spark)))
    assert rows(reports.order_summary(shop, None)) == rows(reports.order_summary(make_shop(spark), None))


def test_customer_deletes_follow_the_restrict_rule(spark):
    shop = make_shop(spark, customers=CUSTOMERS + [("c4", "No Orders", "none@example.com", None, NOW)])
    reqs = requests(spark, "delete_requests", [(1, "customer", "c1", NOW), (2, "customer", "c4", NOW),
                                               (3, "customer", "zz", NOW)])
    change = changes.delete_customers(shop, reqs)
    assert sorted(rows(change.result)) == [(1, "c1", "rejected", "c1", "Avery Johnson"),
                                           (2, "c4", "deleted", "c4", "No Orders"),
                                           (3, "zz", "no_match", None, None)]
    assert sorted(r.customer_id for r in change.shop.customers.collect()) == ["c1", "c2", "c3"]


def test_upsert_erases_phone_and_case_makes_a_new_customer(spark, seed):
    reqs = requests(spark, "customer_upserts", [(1, "Avery J.", "avery@example.com", None, NOW),
                                                (2, "Avery Case", "Avery@example.com", "1", NOW)])
    table = {r.email: r for r in changes.upsert_customers(seed, reqs).shop.customers.collect()}
    assert (table["avery@example.com"].customer_id, table["avery@example.com"].phone) == ("c1", None)
    assert table["avery@example.com"].created_at == NOW
    assert table["Avery@example.com"].customer_id not in {"c1", "c2", "c3"}


def test_any_status_text_is_accepted(spark, seed):
    shop = changes.update_order_status(seed, requests(spark, "status_updates", [
        (1, "o3", "ON_HOLD", NOW)])).shop
    assert [r[0] for r in rows(reports.open_order_backlog(shop))] == []
    assert [r[0] for r in rows(reports.open_order_totals(shop))] == ["o1"]


def test_unknown_email(spark, seed):
    ask = [(1, "nobody@example.com", "Logo Keychain", 1, None, None, None, None, NOW)]
    assert changes.place_orders(seed, requests(spark, "order_requests", ask)).result.first()[
        "reason"] == "unknown_customer"
    assert changes.add_items_to_latest_order(seed, requests(spark, "order_requests", ask)).result.count() == 0
    pay = [(1, None, "nobody@example.com", "5.00", None, None, NOW)]
    assert changes.pay_latest_order(seed, requests(spark, "payment_requests", pay)).result.first()[
        "outcome"] == "skipped"


def test_bad_quantity_writes_neither_row_and_strict_save_refuses(spark, seed):
    ask = [(1, "maya@example.com", "Logo Keychain", 0, None, None, None, None, NOW)]
    change = changes.place_orders(seed, requests(spark, "order_requests", ask))
    assert change.result.first()["reason"] == "bad_quantity"
    assert change.shop.orders.count() == 3 and change.shop.order_items.count() == 4
    with pytest.raises(ValueError):
        changes.save_change(spark, change, tempfile.mkdtemp(prefix="strict-", dir="/tmp"),
                            keep_valid=False)


def test_newest_order_ties_go_to_the_greatest_id(spark):
    orders = [o if o[0] != "o1" else ("o1", "c1", T("2025-10-15 11:59:00"), "PENDING", None)
              for o in ORDERS]
    got = rows(changes.update_latest_order(make_shop(spark, orders=orders)).result)
    assert got == [("o3", T("2025-10-15 11:59:00"), "IN_PRODUCTION", "IN_PRODUCTION")]


def test_month_arithmetic_clamps_to_month_end(spark):
    df = spark.createDataFrame([(T("2025-08-31 10:00:00"),)], "ts timestamp")
    from ledgerline.functions.columns import months_before
    assert df.select(months_before(F.col("ts"), 6)).first()[0] == T("2025-02-28 10:00:00")


def test_payment_amounts_round_and_refuse(spark, seed):
    pay = [(1, "o3", None, "1.005", None, None, NOW), (2, "o3", None, "0.004", None, None, NOW),
           (3, "o3", None, "100000000", None, None, NOW)]
    got = rows(changes.record_payments(seed, requests(spark, "payment_requests", pay)).result.select(
        "seq", "outcome", "reason", "amount").orderBy("seq"))
    assert got == [(1, "recorded", None, D("1.01")), (2, "rejected", "not_positive", None),
                   (3, "rejected", "overflow", None)]


def test_product_prices_zero_accepted_negative_refused(spark, seed):
    add = [(1, "Free Sample", "0.00", "paper", None, NOW), (2, "Refund", "-0.01", "paper", None, NOW)]
    got = rows(changes.add_products(seed, requests(spark, "product_additions", add)).result.select(
        "seq", "outcome", "base_price", "is_customizable").orderBy("seq"))
    assert got == [(1, "added", D("0.00"), True), (2, "rejected", None, None)]


def test_unused_product_delete_returns_rows(spark, seed):
    reqs = requests(spark, "delete_requests", [(1, "product_name", "Logo Keychain", NOW)])
    assert changes.delete_unused_products(seed, reqs).result.count() == 0
    added = changes.add_products(seed, requests(spark, "product_additions", [
        (1, "Slate Door Sign with House Number", "34.50", "slate", True, NOW)])).shop
    reqs = requests(spark, "delete_requests", [(1, "product_name", "Slate Door Sign with House Number", NOW)])
    deleted = changes.delete_unused_products(added, reqs)
    assert [(r.name, r.base_price) for r in deleted.result.collect()] == [
        ("Slate Door Sign with House Number", D("34.50"))]
    assert deleted.shop.products.count() == 4


def test_order_delete_cascades(spark, seed):
    change = changes.delete_orders_cascade(seed, requests(spark, "delete_requests", [
        (1, "order", "o1", NOW)]))
    assert rows(change.result) == [(1, "o1", "deleted", "o1", 2, 1)]
    assert (change.shop.orders.count(), change.shop.order_items.count(),
            change.shop.payments.count()) == (2, 2, 2)


def test_balances_on_the_seed(seed):
    got = {r.order_id: (r.order_total, r.paid_total, r.payment_state)
           for r in analytics.order_balances(seed).collect()}
    assert got == {"o1": (D("77.00"), D("77.00"), "paid"), "o2": (D("95.00"), D("95.00"), "paid"),
                   "o3": (D("75.00"), D("30.00"), "partly_paid")}

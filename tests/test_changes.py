"""Batch change jobs against plain-Python versions that apply the requests one at a time.

The Python versions follow the shop's rules call by call, as the original single-row writes
did; a batch job must give the same outcome. New keys are random by design, so they are
checked for shape, uniqueness and agreement between tables instead of by value.
"""

import os
import re
import tempfile

import pandas as pd
import pytest

from ledgerline.plans import changes
from ledgerline.sources.snapshots import is_committed
from ledgerline.sources.tables import read_requests, read_shop, table_path

from test_parsing import python_amount

UUID = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")


@pytest.fixture(scope="module")
def odd(spark, data_root):
    root = os.path.join(data_root, "odd")
    return root, read_shop(spark, root)


def frame(df):
    return df.toPandas().astype(object).where(lambda x: pd.notna(x), None)


def none_if_nan(v):
    return None if v is None or (isinstance(v, float) and v != v) else v


def requests_of(spark, root, name):
    return frame(read_requests(spark, root, name)).sort_values("seq").to_dict("records")


def test_upsert_customers_matches_one_at_a_time(spark, odd):
    root, shop = odd
    stored = frame(shop.distinct().customers).to_dict("records")
    new_rows, expected = [], []
    for r in requests_of(spark, root, "customer_upserts"):
        if r["email"] is None or r["name"] is None:
            expected.append((r["seq"], r["email"], "rejected", None, None, None))
            continue
        holders = [c for c in stored + new_rows if c["email"] == r["email"]]
        if holders:
            for c in holders:
                c["name"], c["phone"] = r["name"], r["phone"]
                expected.append((r["seq"], r["email"], "updated", c["customer_id"], r["name"], r["phone"]))
        else:
            c = {"customer_id": f"new:{r['seq']}", "name": r["name"], "email": r["email"],
                 "phone": r["phone"], "created_at": r["requested_at"]}
            new_rows.append(c)
            expected.append((r["seq"], r["email"], "inserted", c["customer_id"], r["name"], r["phone"]))

    change = changes.upsert_customers(shop, read_requests(spark, root, "customer_upserts"))
    got = [tuple(r) for r in change.result.collect()]
    stored_ids = {c["customer_id"] for c in stored}
    # Map each generated id to the model's placeholder through the inserting request.
    inserted = {r[3]: f"new:{r[0]}" for r in got if r[2] == "inserted"}
    assert all(UUID.match(k) for k in inserted)
    assert not set(inserted) & stored_ids
    renamed = sorted((r[0], r[1], r[2], inserted.get(r[3], r[3]), r[4], r[5]) for r in got)
    assert renamed == sorted(expected, key=lambda t: (t[0], str(t[3])))

    table = frame(change.shop.customers)
    assert len(table) == len(stored) + len(new_rows)
    final = {(inserted.get(k, k), n, e, p) for k, n, e, p in
             table[["customer_id", "name", "email", "phone"]].itertuples(index=False)}
    model = {(c["customer_id"], c["name"], c["email"], c["phone"]) for c in stored + new_rows}
    assert final == model


def test_upsert_customers_twice_changes_nothing(spark, odd):
    root, shop = odd
    requests = read_requests(spark, root, "customer_upserts")
    first = changes.upsert_customers(shop, requests, nonce="a").shop
    second = changes.upsert_customers(first, requests, nonce="b").shop
    cols = ["customer_id", "name", "email", "phone", "created_at"]
    assert sorted(map(tuple, first.customers.select(cols).collect()), key=repr) == sorted(
        map(tuple, second.customers.select(cols).collect()), key=repr
    )


def test_place_orders_matches_one_at_a_time(spark, odd):
    root, shop = odd
    s = shop.distinct()
    customers = frame(s.customers)
    products = frame(s.products)
    expected = []
    for r in requests_of(spark, root, "order_requests"):
        holders = customers[customers.email == r["email"]] if r["email"] is not None else customers[:0]
        named = products[products.name == r["product_name"]] if r["product_name"] is not None else products[:0]
        qty = none_if_nan(r["quantity"])
        if holders.empty:
            expected.append((r["seq"], "rejected", "unknown_customer", None, None, None, None))
        elif named.empty:
            expected.append((r["seq"], "rejected", "unknown_product", None, None, None, None))
        elif qty is None or qty <= 0:
            expected.append((r["seq"], "rejected", "bad_quantity", None, None, None, None))
        else:
            p = named.sort_values("product_id").iloc[0]
            if p.base_price < 0:
                expected.append((r["seq"], "rejected", "bad_price", None, None, None, None))
            else:
                expected.append((r["seq"], "placed", None, min(holders.customer_id),
                                 p.product_id, int(qty), p.base_price))
    change = changes.place_orders(shop, read_requests(spark, root, "order_requests"))
    folder = tempfile.mkdtemp(prefix="place-orders-", dir="/tmp")
    changes.save_change(spark, change, folder)
    assert is_committed(spark, folder)
    result = spark.read.parquet(table_path(folder, "result"))
    got = sorted((r.seq, r.outcome, r.reason, r.customer_id, r.product_id, r.quantity, r.unit_price)
                 for r in result.collect())
    assert got == sorted(expected, key=lambda t: t[0])
    placed = result.filter("outcome = 'placed'")
    orders = spark.read.parquet(table_path(folder, "shop_orders"))
    items = spark.read.parquet(table_path(folder, "shop_order_items"))
    new_ids = [r.order_id for r in placed.collect()]
    assert len(set(new_ids)) == len(new_ids) and all(UUID.match(i) for i in new_ids)
    # Every placed request has exactly one order row and one line, and vice versa.
    assert orders.join(placed, "order_id", "left_semi").count() == len(new_ids)
    assert items.join(placed, "order_id", "left_semi").count() == len(new_ids)
    assert orders.count() == shop.orders.count() + len(new_ids)
    assert items.count() == shop.order_items.count() + len(new_ids)
    assert spark.read.parquet(table_path(folder, "rejected")).count() == len(expected) - len(new_ids)


def _newest_order_by_email(s):
    customers = frame(s.customers)
    orders = frame(s.orders)
    joined = orders.merge(customers[["customer_id", "email"]].drop_duplicates(), on="customer_id")
    best = {}
    for o in joined.itertuples(index=False):
        if o.email is None:
            continue
        key = (o.order_date, o.order_id)
        if o.email not in best or key > best[o.email][0]:
            best[o.email] = (key, o.order_id)
    return {e: v[1] for e, v in best.items()}


def test_add_items_to_latest_order_matches_model(spark, odd):
    root, shop = odd
    s = shop.distinct()
    newest = _newest_order_by_email(s)
    products = frame(s.products)
    expected = []
    for r in requests_of(spark, root, "order_requests"):
        qty = none_if_nan(r["quantity"])
        if r["email"] not in newest or qty is None or qty <= 0:
            continue
        for p in products[products.name == r["product_name"]].itertuples(index=False):
            expected.append((r["seq"], newest[r["email"]], p.product_id, int(qty), p.base_price))
    change = changes.add_items_to_latest_order(shop, read_requests(spark, root, "order_requests"))
    rows = change.result.collect()
    got = sorted((r.seq, r.order_id, r.product_id, r.quantity, r.unit_price) for r in rows)
    assert got == sorted(expected)
    assert len({r.order_item_id for r in rows}) == len(rows)


def test_payments_match_one_at_a_time(spark, odd):
    root, shop = odd
    s = shop.distinct()
    orders = frame(s.orders)
    by_lower = {}
    for oid in orders.order_id:
        by_lower[oid.lower()] = min(by_lower.get(oid.lower(), oid), oid)
    newest = _newest_order_by_email(s)
    by_id, by_email = [], []
    for r in requests_of(spark, root, "payment_requests"):
        amount, verdict = python_amount(r["amount"])
        method = r["method"] if r["method"] is not None else "card"
        paid_at = r["paid_at"] if r["paid_at"] is not None else r["requested_at"]
        if r["order_id"] is not None:
            target = by_lower.get(r["order_id"].lower())
            if target is None:
                by_id.append((r["seq"], "rejected", "unknown_order", None, None, None, None))
            elif verdict != "ok":
                by_id.append((r["seq"], "rejected", verdict, None, None, None, None))
            else:
                by_id.append((r["seq"], "recorded", None, target, amount, method, paid_at))
        elif r["email"] is not None:
            target = newest.get(r["email"])
            if target is None:
                by_email.append((r["seq"], "skipped", None, None, None, None, None))
            elif verdict != "ok":
                by_email.append((r["seq"], "rejected", verdict, None, None, None, None))
            else:
                by_email.append((r["seq"], "recorded", None, target, amount, method, paid_at))
    requests = read_requests(spark, root, "payment_requests")
    for job, expected in ((changes.record_payments, by_id), (changes.pay_latest_order, by_email)):
        rows = job(shop, requests).result.collect()
        got = sorted((r.seq, r.outcome, r.reason, r.order_id, r.amount, r.method,
                      pd.Timestamp(r.paid_at) if r.paid_at else None) for r in rows)
        want = sorted((e[:6] + (pd.Timestamp(e[6]).tz_localize(None) if e[6] is not None else None,))
                      for e in expected)
        assert got == want
        ids = [r.payment_id for r in rows if r.outcome == "recorded"]
        assert len(set(ids)) == len(ids) and all(UUID.match(i) for i in ids)


def test_add_products_matches_rules(spark, odd):
    root, shop = odd
    expected = []
    for r in requests_of(spark, root, "product_additions"):
        price, verdict = python_amount(r["base_price"])
        bad = (r["name"] is None or r["material"] is None
               or verdict in ("missing", "unparseable", "overflow") or price < 0)
        flag = r["is_customizable"]
        if bad:
            expected.append((r["seq"], "rejected", r["name"], None, None))
        else:
            expected.append((r["seq"], "added", r["name"], price, True if flag is None else bool(flag)))
    change = changes.add_products(shop, read_requests(spark, root, "product_additions"))
    rows = change.result.collect()
    got = sorted((r.seq, r.outcome, r.name, r.base_price, r.is_customizable) for r in rows)
    assert got == sorted(expected)
    assert change.shop.products.count() == shop.products.count() + sum(e[1] == "added" for e in expected)

"""Production queue, credit settlement and order documents, against plain Python models."""

import datetime as dt
import os
import random
from collections import defaultdict
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.ordering import running
from ledgerline.plans.settlement import allocate_customer_credits, cash_revenue_by_product
from ledgerline.plans.workshop import export_order_documents, production_queue
from ledgerline.sources.schema import SHOP_TABLES
from ledgerline.sources.tables import Shop, read_shop

OPEN = ("PENDING", "IN_PRODUCTION")


def unique(df):
    return {tuple(row): row for row in df.collect()}.values()


@pytest.fixture(scope="module", params=["odd", "one large key"])
def shop(request, spark, data_root):
    """The odd rows; and made-up orders of which one customer and one material hold most."""
    if request.param == "odd":
        return read_shop(spark, os.path.join(data_root, "odd"))
    draw, day = random.Random(3), dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    products = [(f"p{i}", f"name {i}", Decimal(5), ["oak", None, "oak"][i % 3], True, day) for i in range(9)]
    orders = [(f"o{i:03}", draw.choice(["big", "big", "big", "small"]), day + dt.timedelta(days=draw.randrange(40)),
               draw.choice([*OPEN, "SHIPPED"]), None) for i in range(400)]
    items = [(f"i{i:04}", f"o{draw.randrange(420):03}", f"p{draw.randrange(10)}", draw.randrange(-1, 5), Decimal(draw.randrange(900)) / 100,
              None, None, None, None) for i in range(900)]
    payments = [(f"y{i:04}", f"o{draw.randrange(400):03}", Decimal(draw.randrange(3000)) / 100, "cash", day) for i in range(500)]
    frames = {"shop_customers": [("big", None, None, None, day)], "shop_products": products, "shop_orders": orders + orders[:20],
              "shop_order_items": items + items[:30], "shop_payments": payments + payments[:9]}
    return Shop(*(spark.createDataFrame(frames[name], SHOP_TABLES[name].schema) for name in Shop.TABLE_NAMES.values()))


def test_running_totals_and_latest_values_cross_ranges(spark):
    draw = random.Random(1)
    rows = [(draw.choice(["a", "a", "a", "b", None]), i, draw.randrange(9), draw.choice([None, None, i])) for i in range(500)]
    draw.shuffle(rows)
    got = running(spark.createDataFrame(rows, "k string, at int, n int, seen int"), ["k"], [F.col("at").asc()],
                  {"before": "n"}, latest=("seen",), ranges=7).collect()
    total, last, want = defaultdict(int), {}, []
    for k, at, n, seen in sorted(rows, key=lambda r: r[1]):
        last[k] = last.get(k) if seen is None else seen
        want.append((k, at, n, last[k], total[k]))
        total[k] += n
    assert sorted(map(tuple, got), key=lambda r: r[1]) == want


def test_every_material_has_its_queue(shop):
    orders = {o.order_id: o for o in unique(shop.orders) if o.status in OPEN}
    products = {p.product_id: p for p in shop.products.collect()}
    lines = [(orders[i.order_id], i, products[i.product_id]) for i in unique(shop.order_items)
             if i.order_id in orders and i.product_id in products and i.quantity > 0]
    want, units, place = [], defaultdict(int), defaultdict(int)
    for o, i, p in sorted(lines, key=lambda x: (x[0].order_date, x[0].order_id.encode(), x[1].order_item_id.encode())):
        place[p.material] += 1
        want.append((p.material, place[p.material], units[p.material], i.order_item_id, o.order_id, o.order_date, p.name,
                     i.quantity, i.custom_text, i.font, i.color, i.specs))
        units[p.material] += i.quantity
    assert len(want) > 100
    got = sorted(map(tuple, production_queue(shop, ranges=9).collect()), key=lambda r: r[3])
    assert got == sorted(want, key=lambda r: r[3])


def test_credits_pay_the_oldest_debts(shop):
    total, paid = defaultdict(Decimal), defaultdict(Decimal)
    for i in unique(shop.order_items):
        total[i.order_id] += i.quantity * i.unit_price
    for p in unique(shop.payments):
        paid[p.order_id] += p.amount
    sides = defaultdict(lambda: ([], []))
    for o in sorted(unique(shop.orders), key=lambda o: (o.order_date, o.order_id.encode())):
        has_lines, over = o.order_id in total, paid[o.order_id] - total.get(o.order_id, 0)
        if not has_lines:
            continue
        if over > 0:
            sides[o.customer_id][0].append([o.order_id, over])
        elif over < 0 and o.status in OPEN:
            sides[o.customer_id][1].append([o.order_id, -over])
    want = []
    for customer, (credits, debts) in sides.items():
        while credits and debts:
            amount = min(credits[0][1], debts[0][1])
            want.append((customer, credits[0][0], debts[0][0], amount))
            for side in (credits, debts):
                side[0][1] -= amount
                if not side[0][1]:
                    side.pop(0)
    assert len(want) > 5
    assert sorted(map(tuple, allocate_customer_credits(shop, ranges=9).collect())) == sorted(want)


def test_documents_hold_every_line_and_payment_once(shop, tmp_path):
    got = {d.order_id: d for d in export_order_documents(shop, f"{tmp_path}/documents").collect()}
    orders, customers = unique(shop.orders), {c.customer_id: c for c in shop.customers.collect()}
    products = {p.product_id: p for p in shop.products.collect()}
    lines, payments = defaultdict(list), defaultdict(list)
    for i in sorted(unique(shop.order_items), key=lambda i: i.order_item_id.encode()):
        p = products.get(i.product_id)
        lines[i.order_id].append((i.order_item_id, i.product_id, p and p.name, p and p.material, *i[3:]))
    for p in sorted(unique(shop.payments), key=lambda p: (p.paid_at, p.payment_id.encode())):
        payments[p.order_id].append((p.payment_id, *p[2:]))
    assert len(got) == len(orders)
    for o in orders:
        d, c = got[o.order_id], customers.get(o.customer_id)
        assert tuple(d)[:5] == tuple(o)
        assert d.customer == (c and (c.name, c.email, c.phone))
        assert list(map(tuple, d.lines)) == lines[o.order_id]
        assert list(map(tuple, d.payments)) == payments[o.order_id]


def test_payments_are_shared_to_the_cent(shop):
    lines, want, names = defaultdict(list), defaultdict(Decimal), {p.product_id: p.name for p in shop.products.collect()}
    for i in sorted(unique(shop.order_items), key=lambda i: i.order_item_id.encode()):
        if i.quantity * i.unit_price > 0:
            lines[i.order_id].append((i.product_id, i.quantity * i.unit_price))
    for p in unique(shop.payments):
        month, own = p.paid_at.replace(day=1, hour=0, minute=0, second=0, microsecond=0), lines[p.order_id]
        whole, upto, given = sum(v for _, v in own), Decimal(0), Decimal(0)
        for product, value in own:
            upto += value
            exact = abs(Fraction(p.amount) * Fraction(upto) / Fraction(whole)) * 100
            part = Decimal(int(exact + Fraction(1, 2))).copy_sign(p.amount) / 100
            want[month, product] += part - given
            given = part
        if not own:
            want[month, None] += p.amount
    got = {(r.month, r.product_id): (r.name, r.revenue) for r in cash_revenue_by_product(shop).collect()}
    assert got == {key: (names.get(key[1]), revenue) for key, revenue in want.items()}

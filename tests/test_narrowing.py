"""Large tables stay where they are: only rows that matter to a job are moved."""

from __future__ import annotations

import datetime as dt
import re
from contextlib import contextmanager
from decimal import Decimal

import pytest

from ledgerline.operators.narrowing import distinct_rows, key_hashes, split
from ledgerline.plans import analytics, changes, exports, maintenance, models, workshop
from ledgerline.sources.schema import REQUEST_TABLES, SHOP_TABLES
from ledgerline.sources.tables import Shop, table_path

NOON = dt.datetime(2026, 3, 1, 12)


@pytest.fixture
def shop(spark):
    """A made-up shop of 20 orders with a line and a payment each; the last order stands there twice."""
    orders = [(f"o{i}", f"c{i % 4}", NOON - dt.timedelta(days=i * 20), "PENDING", None) for i in range(20)]
    rows = {
        "customers": [(f"c{i}", f"Name {i}", f"c{i}@shop.test", None, NOON) for i in range(4)],
        "products": [("p0", "Sign", Decimal("9.00"), "oak", True, NOON)],
        "orders": [*orders, orders[-1]],
        "order_items": [(f"i{i}", f"o{i}", "p0", 1, Decimal("9.00"), None, None, None, "{}") for i in range(20)],
        "payments": [(f"y{i}", f"o{i}", Decimal(1 + 8 * (i % 2)), "card", NOON) for i in range(20)],
    }
    return Shop(**{n: spark.createDataFrame(r, SHOP_TABLES[Shop.TABLE_NAMES[n]].schema) for n, r in rows.items()})


@contextmanager
def only_asked_broadcasts(spark):
    """As with large tables, where Spark doesn't broadcast on its own."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        yield
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def below(text: str, node: str) -> list[str]:
    """For each plan node that matches, the nodes under it."""
    lines, found = text.splitlines(), []
    for i, line in enumerate(lines):
        if at := re.search(node, line):
            under = []
            for other in lines[i + 1:]:
                if len(other) - len(other.lstrip(" :+-")) <= at.start():
                    break
                under.append(other)
            found.append("\n".join(under))
    return found


def test_split_leaves_other_rows_in_place(spark, shop):
    with only_asked_broadcasts(spark):
        near, others = split(shop.orders, "order_id", key_hashes(shop.orders.filter("order_id = 'o3'"), "order_id"))
        assert [r.order_id for r in near.collect()] == ["o3"] and others.count() == 20
        assert "hashpartitioning" not in plan(others)
    near, others = split(shop.orders, "order_id", None)
    assert (near.count(), others.count()) == (21, 0)


def test_distinct_rows_also_with_missing_keys(spark):
    rows = spark.createDataFrame([("a", 1), ("a", 1), ("a", 2), (None, 1), (None, 1), ("b", None)], "k string, v int")
    assert sorted(map(str, distinct_rows(rows, "k").collect())) == sorted(map(str, rows.distinct().collect()))


def test_deleting_orders_moves_no_other_lines(spark, shop):
    requests = spark.createDataFrame([(1, "order", "O5", NOON)], REQUEST_TABLES["delete_requests"])
    with only_asked_broadcasts(spark):
        change = changes.delete_orders_cascade(shop, requests)
        assert "BroadcastHashJoin" in plan(change.shop.order_items)
        assert change.result.first().lines_deleted == 1 and change.shop.order_items.count() == 19


def test_only_suspects_are_compared_when_loading(shop):
    suspects, sound = maintenance._suspects(shop.orders, "shop_orders", {})
    assert [r.order_id for r in suspects.collect()] == ["o19", "o19"] and sound.count() == 19


def test_change_feed_moves_only_rows_that_differ(spark, shop, tmp_path):
    old = shop.customers
    # The name moves to the phone: the same values, but in other columns.
    new = old.selectExpr("customer_id", "if(customer_id = 'c1', phone, name) name", "email",
                         "if(customer_id = 'c1', name, phone) phone", "created_at")
    for folder, rows in (("old", old), ("new", new)):
        rows.write.parquet(table_path(f"{tmp_path}/{folder}", "shop_customers"))
    with only_asked_broadcasts(spark):
        feed = exports.changed_rows(spark, f"{tmp_path}/old", f"{tmp_path}/new", "shop_customers")
        assert "BroadcastHashJoin" in plan(feed)
        assert [(r.row_key, r.changed_columns) for r in feed.collect()] == [("c1", ["name", "phone"])]


def test_risk_model_trains_on_stored_features(shop, monkeypatch):
    class Seen(Exception):
        pass

    class Trainer:
        def fit(self, rows):
            raise Seen(plan(rows))

    monkeypatch.setattr(models, "_classifier", lambda names: Trainer())
    with pytest.raises(Seen) as seen:
        models.order_nonpayment_risk(shop, "2026-03-02 00:00:00")
    assert "Exchange" not in str(seen.value)


def test_documents_do_not_move_to_their_customer(spark, shop):
    with only_asked_broadcasts(spark):
        found = below(plan(workshop.order_documents(shop)), r"Exchange hashpartitioning\(customer_id")
        assert found and not any("collect_list" in x for x in found)


def test_aging_joins_orders_once(spark, shop):
    with only_asked_broadcasts(spark):
        aging = analytics.receivables_aging(shop, "2026-03-02 00:00:00")
        assert plan(aging).count("SortMergeJoin") == 1
        assert sum(r.orders for r in aging.collect()) == 10

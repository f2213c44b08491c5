"""Merged customers, the flow from customer to payment, compaction and buckets."""

import os
from collections import defaultdict
from decimal import Decimal

import pytest

from ledgerline import jobs
from ledgerline.plans import changes, identity, maintenance
from ledgerline.sources import snapshots
from ledgerline.sources.tables import data_files, read_requests, read_shop, table_path


def unique(df):
    return {tuple(row): row for row in df.collect()}.values()


def test_merged_customers_keep_all_orders(spark, data_root, tmp_path):
    root = os.path.join(data_root, "odd")
    shop = read_shop(spark, root)
    clusters = {r.customer_id: r.cluster_id for r in identity.customer_identity_clusters(shop).collect()}
    members = defaultdict(list)
    for c in unique(shop.customers):
        members[clusters[c.customer_id]].append(c)
    moved = defaultdict(int)
    for o in unique(shop.orders):
        if clusters.get(o.customer_id, o.customer_id) != o.customer_id:
            moved[clusters[o.customer_id]] += 1
    want = []
    for survivor, records in members.items():
        if len(records) > 1:
            records.sort(key=lambda c: (c.customer_id == survivor, c.created_at, c.customer_id.encode()), reverse=True)
            values = [next((v for c in records if (v := c[at]) is not None), None) for at in (1, 2, 3)]
            want.append((survivor, *values, len(records) - 1, moved[survivor]))
    got = jobs.merge_duplicate_customers(spark, root, out=f"{tmp_path}/merged").collect()
    assert want and sorted(map(tuple, got)) == sorted(want)

    after = read_shop(spark, f"{tmp_path}/merged")
    removed = {r.customer_id: r.survivor_id for r in spark.read.parquet(table_path(f"{tmp_path}/merged", "merged_customers")).collect()}
    assert removed == {c: s for c, s in clusters.items() if c != s}
    assert {c.customer_id for c in unique(after.customers)} == set(members)
    assert {(o.order_id, o.customer_id) for o in unique(after.orders)} == {
        (o.order_id, removed.get(o.customer_id, o.customer_id)) for o in unique(shop.orders)}


def test_a_stopped_flow_goes_on_without_repeating_requests(spark, data_root, tmp_path, monkeypatch):
    root, out = os.path.join(data_root, "odd"), f"{tmp_path}/flow"
    write = snapshots.write_tables

    def stop(session, folder, tables):
        if "4_first" in folder:
            raise RuntimeError("stopped")  # made-up failure for the test
        write(session, folder, tables)

    monkeypatch.setattr(changes, "write_tables", stop)
    with pytest.raises(RuntimeError):
        jobs.order_to_cash_flow(spark, root, out=out)
    monkeypatch.setattr(changes, "write_tables", write)
    result = {r.seq: r for r in jobs.order_to_cash_flow(spark, root, out=out).collect()}

    requests = {r.seq: r for r in read_requests(spark, root, "order_requests").collect()}
    before, after = read_shop(spark, root), read_shop(spark, out)
    upserts = {r.email for r in read_requests(spark, root, "customer_upserts").collect() if r.email and r.name}
    emails = upserts | {c.email for c in before.customers.collect()}
    prices = {}
    for p in sorted(before.products.collect(), key=lambda p: p.product_id, reverse=True):
        prices[p.name] = p.base_price
    good = {s for s, r in requests.items() if r.email and r.email in emails and prices.get(r.product_name, -1) >= 0 and (r.quantity or 0) > 0}
    assert set(result) == good and good
    assert any(requests[s].email not in {c.email for c in before.customers.collect()} for s in good)
    for seq, r in result.items():
        total = prices[requests[seq].product_name] * requests[seq].quantity
        assert (r.email, r.status, r.order_total, r.paid_total, r.balance) == (
            requests[seq].email, "IN_PRODUCTION", total, Decimal(30), total - 30)
    for name in ("orders", "order_items", "payments"):
        old, new = getattr(before, name), getattr(after, name)
        assert new.count() == old.count() + len(good) and old.exceptAll(new).count() == 0
    assert jobs.order_to_cash_flow(spark, root, out=out).count() == len(good)  # a finished flow isn't run again


def test_compaction_keeps_content_in_few_files(spark, data_root, tmp_path):
    root = os.path.join(data_root, "odd")
    last = maintenance.record_monthly_payments(spark, root, f"{tmp_path}/months")
    before = read_shop(spark, last)
    rows = {r.table_name: r for r in maintenance.compact_shop(spark, last, f"{tmp_path}/few", target_mb=0.05).collect()}
    after = read_shop(spark, f"{tmp_path}/few")
    for name, table in before.items():
        new = after.table(name)
        assert table.exceptAll(new).count() == new.exceptAll(table).count() == 0
        sizes = [os.path.getsize(path.removeprefix("file:")) for path in data_files(new)]
        assert max(sizes) <= 0.1 * 2**20 and sum(x < 0.025 * 2**20 for x in sizes) <= 1
        assert tuple(rows[name])[1:] == (len(unique(table)), len(data_files(table)), len(sizes))
    assert rows["shop_payments"].files_before > 1
    assert read_requests(spark, f"{tmp_path}/few", "payment_requests").count() > 0
    recorded = after.payments.distinct().count() - read_shop(spark, root).payments.distinct().count()
    whole = changes.record_payments(read_shop(spark, root), read_requests(spark, root, "payment_requests"))
    assert recorded == whole.result.filter("outcome = 'recorded'").count() > 0


def test_orders_join_their_lines_without_an_exchange(spark, data_root, tmp_path):
    root = os.path.join(data_root, "odd")
    maintenance.bucket_by_order(spark, root, f"{tmp_path}/buckets", 4)
    tables = maintenance.read_buckets(spark, f"{tmp_path}/buckets", 4)
    joined = tables["shop_orders"].hint("merge").join(tables["shop_order_items"], "order_id")
    shop = read_shop(spark, root)
    assert joined.count() == shop.orders.join(shop.order_items, "order_id").count() > 0
    assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" in shop.orders.hint("merge").join(shop.order_items, "order_id")._jdf.queryExecution().executedPlan().toString()

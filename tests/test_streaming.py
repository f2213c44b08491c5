"""Streaming jobs end where a batch computation over the whole table ends, in any batching,
and across a stop and restart."""

import os
import tempfile

import pyarrow.parquet as pq

from ledgerline import jobs
from ledgerline.plans import changes
from ledgerline.plans.sql import reference_sql
from ledgerline.sources.tables import read_requests, read_shop
from ledgerline.streaming import streams

from oracle import as_bag, duck_rows


def split_into_files(src: str, folder: str, name: str, parts: int) -> list[str]:
    """Write the rows of one table as ``parts`` files, in a shuffled row order."""
    table = pq.read_table(src)
    n = table.num_rows
    order = sorted(range(n), key=lambda i: (i * 7919) % n)
    table = table.take(order)
    paths = []
    for p in range(parts):
        lo, hi = p * n // parts, (p + 1) * n // parts
        path = os.path.join(folder, f"{name}-{p:03d}.parquet")
        pq.write_table(table.slice(lo, hi - lo), path)
        paths.append(path)
    return paths


def staged_source(root: str, name: str, parts: int):
    """A folder holding the table as several files, plus a place to hide some of them."""
    folder = tempfile.mkdtemp(prefix="stream-src-", dir="/tmp")
    hidden = tempfile.mkdtemp(prefix="stream-later-", dir="/tmp")
    paths = split_into_files(os.path.join(root, f"{name}.parquet"), hidden, name, parts)
    return folder, paths


def release(folder, paths):
    for p in paths:
        os.rename(p, os.path.join(folder, os.path.basename(p)))


def test_revenue_survives_restart_and_small_batches(spark, data_root):
    root = os.path.join(data_root, "odd")
    folder, paths = staged_source(root, "shop_payments", 6)
    target = tempfile.mkdtemp(prefix="stream-out-", dir="/tmp")
    release(folder, paths[:2])
    streams.monthly_revenue(spark, folder, target, files="*.parquet",
                            max_files_per_trigger=1).awaitTermination()
    release(folder, paths[2:])
    streams.monthly_revenue(spark, folder, target, files="*.parquet",
                            max_files_per_trigger=1).awaitTermination()
    got = streams.current_monthly_revenue(spark, target).collect()
    assert as_bag(got) == as_bag(duck_rows(root, reference_sql("stream_revenue_by_month")))


def test_payment_ingest_survives_restart(spark, data_root):
    root = os.path.join(data_root, "odd")
    folder, paths = staged_source(root, "shop_payments", 5)
    target = tempfile.mkdtemp(prefix="stream-out-", dir="/tmp")
    release(folder, paths[:3])
    streams.payment_ingest(spark, folder, target, files="*.parquet",
                           max_files_per_trigger=2).awaitTermination()
    release(folder, paths[3:])
    streams.payment_ingest(spark, folder, target, files="*.parquet").awaitTermination()
    got = spark.read.parquet(f"{target}/payments").collect()
    assert as_bag(got) == as_bag(duck_rows(root, reference_sql("stream_payment_ingest")))


def test_balances_do_not_depend_on_arrival_order(spark, data_root):
    root = os.path.join(data_root, "odd")
    folder = tempfile.mkdtemp(prefix="stream-src-", dir="/tmp")
    hidden = tempfile.mkdtemp(prefix="stream-later-", dir="/tmp")
    files = {}
    pending = []
    for name in ("shop_orders", "shop_order_items", "shop_payments"):
        paths = split_into_files(os.path.join(root, f"{name}.parquet"), hidden, name, 3)
        files[name] = f"{name}-*.parquet"
        pending.append(paths)
    target = tempfile.mkdtemp(prefix="stream-out-", dir="/tmp")
    # Lines and payments first, orders last.
    release(folder, pending[1] + pending[2])
    streams.order_balances(spark, folder, target, files=files).awaitTermination()
    release(folder, pending[0])
    streams.order_balances(spark, folder, target, files=files).awaitTermination()
    got = streams.current_order_balances(spark, target).collect()
    assert as_bag(got) == as_bag(duck_rows(root, reference_sql("order_balances")))


def test_streamed_upserts_equal_batch_upserts(spark, data_root):
    root = os.path.join(data_root, "odd")
    folder, paths = staged_source(root, "customer_upserts", 4)
    target = tempfile.mkdtemp(prefix="stream-out-", dir="/tmp")
    release(folder, paths[2:])
    shop = read_shop(spark, root)
    streams.customer_upserts(spark, folder, shop.customers, target, files="*.parquet").awaitTermination()
    release(folder, paths[:2])
    streams.customer_upserts(spark, folder, shop.customers, target, files="*.parquet",
                             max_files_per_trigger=1).awaitTermination()
    streamed = streams.current_upserted_customers(spark, target).collect()
    batch = changes.upsert_customers(shop, read_requests(spark, root, "customer_upserts"), target)
    touched = {r.email for r in streamed}
    want = [r for r in batch.shop.customers.select("customer_id", "email", "name", "phone",
                                                   "created_at").collect() if r.email in touched]
    assert as_bag(streamed) == as_bag(want)


def test_compacted_changelog_reads_the_same(spark, data_root):
    root = os.path.join(data_root, "odd")
    folder, paths = staged_source(root, "shop_payments", 6)
    target = tempfile.mkdtemp(prefix="stream-out-", dir="/tmp")
    release(folder, paths[:3])
    streams.monthly_revenue(spark, folder, target, files="*.parquet",
                            max_files_per_trigger=1).awaitTermination()
    base = streams.compact_changelog(spark, f"{target}/revenue", ["month"],
                                     os.path.join(target, "compacted-1"))
    release(folder, paths[3:])
    streams.monthly_revenue(spark, folder, target, files="*.parquet",
                            max_files_per_trigger=1).awaitTermination()
    full = streams.latest_rows(spark, f"{target}/revenue", ["month"]).collect()
    based = streams.latest_rows(spark, f"{target}/revenue", ["month"], base=base).collect()
    assert as_bag(full) == as_bag(based)
    assert as_bag(streams.current_monthly_revenue(spark, target).collect()) == as_bag(
        duck_rows(root, reference_sql("stream_revenue_by_month")))

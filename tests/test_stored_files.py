"""What change jobs write, file by file."""

import datetime as dt
import os

from pyspark.sql import functions as F

from ledgerline.plans import changes
from ledgerline.plans.maintenance import cluster_shop_tables
from ledgerline.sources.schema import REQUEST_TABLES
from ledgerline.sources.tables import data_files, read_shop, read_table, table_path

NOW = dt.datetime(2026, 9, 15, tzinfo=dt.timezone.utc)


def clustered(spark, data_root, tmp_path):
    """The odd rows in many files, laid out by key."""
    root = f"{tmp_path}/given shop"
    cluster_shop_tables(spark, os.path.join(data_root, "odd"), root, partitions=12)
    return root


def test_updates_and_deletes_write_only_files_that_hold_changed_rows(spark, data_root, tmp_path):
    root = clustered(spark, data_root, tmp_path)
    before = read_shop(spark, root)
    order = before.order_items.join(before.orders, "order_id").orderBy("order_id").first()
    update = spark.createDataFrame([(1, order.order_id, "ENGRAVED", NOW)], REQUEST_TABLES["status_updates"])
    changes.save_change(spark, changes.update_order_status(before, update), f"{tmp_path}/updated", base=root)
    after = read_shop(spark, f"{tmp_path}/updated")
    kept = set(data_files(before.orders)) & set(data_files(after.orders))
    assert len(kept) == len(data_files(before.orders)) - 1 and len(data_files(before.orders)) > 5
    assert after.orders.exceptAll(before.orders).select("order_id", "status").distinct().collect() == [(order.order_id, "ENGRAVED")]
    assert after.orders.count() == before.orders.count()

    delete = spark.createDataFrame([(1, "order", order.order_id.upper(), NOW)], REQUEST_TABLES["delete_requests"])
    changes.save_change(spark, changes.delete_orders_cascade(after, delete), f"{tmp_path}/deleted", base=f"{tmp_path}/updated")
    last = read_shop(spark, f"{tmp_path}/deleted")
    for name in ("orders", "order_items", "payments"):
        old, new = getattr(after, name), getattr(last, name)
        assert new.exceptAll(old.filter(F.col("order_id") != order.order_id)).count() == 0
        assert new.count() == old.filter(F.col("order_id") != order.order_id).count()
        assert len(set(data_files(old)) & set(data_files(new))) >= len(data_files(old)) - 1
    assert data_files(last.customers) == data_files(before.customers)


def test_a_change_that_hits_no_row_writes_no_table(spark, data_root, tmp_path):
    root = clustered(spark, data_root, tmp_path)
    shop = read_shop(spark, root)
    nothing = spark.createDataFrame([(1, "order", "unknown", NOW)], REQUEST_TABLES["delete_requests"])
    changes.save_change(spark, changes.delete_orders_cascade(shop, nothing), f"{tmp_path}/same", base=root)
    assert not os.path.exists(table_path(f"{tmp_path}/same", "shop_orders"))
    assert read_table(spark, f"{tmp_path}/same", "shop_orders").count() == shop.orders.count()


def test_ids_that_differ_in_case_give_one_result_row(spark, data_root):
    shop = read_shop(spark, os.path.join(data_root, "odd"))
    order = shop.orders.filter("order_id rlike '[a-f]'").first()
    twin = spark.createDataFrame([(order.order_id.upper(), *order[1:])], shop.orders.schema)
    both = shop.replace(orders=shop.orders.unionByName(twin))
    update = spark.createDataFrame([(1, order.order_id, "ENGRAVED", NOW)], REQUEST_TABLES["status_updates"])
    assert [r.order_id for r in changes.update_order_status(both, update).result.collect()] == [order.order_id.upper()]
    delete = spark.createDataFrame([(1, "order", order.order_id, NOW)], REQUEST_TABLES["delete_requests"])
    assert [r.order_id for r in changes.delete_orders_cascade(both, delete).result.collect()] == [order.order_id.upper()]

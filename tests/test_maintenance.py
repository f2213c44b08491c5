"""Whole-table jobs: clean ingest, batch application with resume, clustered rewrite."""

import os
import tempfile

import pytest

from ledgerline.plans import changes
from ledgerline.plans import integrity, maintenance
from ledgerline.sources import snapshots
from ledgerline.sources.tables import read_requests, read_shop, table_path


def scratch(prefix):
    return tempfile.mkdtemp(prefix=prefix, dir="/tmp")


def test_load_counts_add_up_and_clean_tables_pass_checks(spark, data_root):
    raw = os.path.join(data_root, "odd")
    out = scratch("load-")
    summary = {r.table_name: r for r in maintenance.load_shop_tables(spark, raw, out).collect()}
    for name, r in summary.items():
        assert r.rows_read == r.repeated + r.rejected + r.written
        assert r.rows_read == read_shop(spark, raw).table(name).count()
    assert sum(r.rejected for r in summary.values()) > 0
    clean = read_shop(spark, out)
    for check in (integrity.check_not_null, integrity.check_unique, integrity.check_value_ranges,
                  integrity.check_foreign_keys):
        assert check(clean).count() == 0
    quarantine = spark.read.parquet(table_path(out, "quarantine"))
    assert quarantine.count() == sum(r.rejected for r in summary.values())
    # A rerun finds the committed folder and gives the same answer without rewriting.
    again = {r.table_name: tuple(r) for r in maintenance.load_shop_tables(spark, raw, out).collect()}
    assert again == {k: tuple(v) for k, v in summary.items()}


def _outcomes(spark, folder, outcome):
    return spark.read.parquet(table_path(folder, "result")).filter(f"outcome = '{outcome}'")


def test_batches_follow_the_counting_laws(spark, data_root):
    root = os.path.join(data_root, "odd")
    out = scratch("batches-")
    summary = {r.table_name: r for r in maintenance.apply_change_batches(spark, root, out).collect()}
    stages = os.path.join(out, "stages")
    placed = _outcomes(spark, f"{stages}/02_place_orders", "placed").count()
    deleted = _outcomes(spark, f"{stages}/06_delete_orders_cascade", "deleted")
    orders = summary["shop_orders"]
    assert orders.rows_after - orders.rows_before == placed - deleted.count()
    recorded = (_outcomes(spark, f"{stages}/04_record_payments", "recorded").count()
                + _outcomes(spark, f"{stages}/05_pay_latest_order", "recorded").count())
    removed = deleted.groupBy().sum("payments_deleted").first()[0] or 0
    payments = summary["shop_payments"]
    assert payments.rows_after - payments.rows_before == recorded - removed
    assert snapshots.is_committed(spark, os.path.join(out, "snapshot"))
    # The given tables are untouched.
    assert read_shop(spark, root).orders.count() == 4945


def test_batches_resume_after_a_stop(spark, data_root, monkeypatch):
    root = os.path.join(data_root, "odd")
    out = scratch("resume-")
    real_write = snapshots.write_tables
    calls = []

    def failing_write(spark_, folder, tables):
        calls.append(folder)
        if "04_record_payments" in folder:
            raise RuntimeError("stopped")  # made-up failure for the test
        real_write(spark_, folder, tables)

    monkeypatch.setattr(changes, "write_tables", failing_write)
    with pytest.raises(RuntimeError):
        maintenance.apply_change_batches(spark, root, out)
    done = [f for f in calls if snapshots.is_committed(spark, f)]
    assert len(done) == 4  # the stages before the stop
    monkeypatch.setattr(changes, "write_tables", real_write)
    marker_times = {f: os.path.getmtime(os.path.join(f, snapshots.MARKER)) for f in done}
    resumed = {r.table_name: (r.rows_before, r.rows_after)
               for r in maintenance.apply_change_batches(spark, root, out).collect()}
    for f, t in marker_times.items():
        assert os.path.getmtime(os.path.join(f, snapshots.MARKER)) == t
    fresh = {r.table_name: (r.rows_before, r.rows_after)
             for r in maintenance.apply_change_batches(spark, root, scratch("fresh-")).collect()}
    assert resumed == fresh


def test_clustered_rewrite_keeps_content(spark, data_root):
    root = os.path.join(data_root, "odd")
    out = scratch("cluster-")
    rows = dict(maintenance.cluster_shop_tables(spark, root, out, partitions=4).collect())
    given, written = read_shop(spark, root), read_shop(spark, out)
    for name, df in given.items():
        assert rows[name] == df.count()
        other = written.table(name)
        assert df.exceptAll(other).count() == 0 and other.exceptAll(df).count() == 0
    orders = spark.read.parquet(table_path(out, "shop_orders"))
    files = orders.inputFiles()
    assert len(files) >= 2
    for path in files:
        part = spark.read.parquet(path).select("customer_id", "order_date").collect()
        keys = [(r.customer_id or "", r.order_date) for r in part]
        assert keys == sorted(keys)


def test_checks_stay_empty_after_accepted_changes(spark, data_root):
    """Starting from clean tables, every accepted change keeps the declared rules."""
    raw = os.path.join(data_root, "odd")
    clean = scratch("clean-")
    maintenance.load_shop_tables(spark, raw, clean)
    # The request batches sit beside the raw tables; copy their paths beside the clean ones.
    for name in ("customer_upserts", "product_additions", "order_requests", "payment_requests",
                 "status_updates", "delete_requests"):
        os.symlink(os.path.join(raw, f"{name}.parquet"), os.path.join(clean, f"{name}.parquet"))
    out = scratch("after-")
    maintenance.apply_change_batches(spark, clean, out)
    snapshot = read_shop(spark, os.path.join(out, "snapshot"))
    for check in (integrity.check_not_null, integrity.check_unique, integrity.check_value_ranges,
                  integrity.check_foreign_keys):
        assert check(snapshot).count() == 0, check.__name__

"""Jobs one after another, statements of the caller, and times without a zone."""

import datetime as dt
import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from ledgerline import __main__ as command_line
from ledgerline import jobs
from ledgerline.functions.columns import instant
from ledgerline.plans.analytics import payment_method_mix
from ledgerline.sources.tables import read_shop


def test_place_update_and_pay_in_a_row(spark, data_root):
    """Each job reads the folder that the one before wrote, which holds only what changed."""
    root, out = os.path.join(data_root, "odd"), tempfile.mkdtemp(prefix="chain-", dir="/tmp")
    placed = jobs.place_orders(spark, root, out=f"{out}/placed").filter("outcome = 'placed'").count()
    updated = jobs.update_latest_order(spark, f"{out}/placed", out=f"{out}/updated").first()
    paid = jobs.record_payments(spark, f"{out}/updated", out=f"{out}/paid").filter("outcome = 'recorded'").count()
    old, new = read_shop(spark, root), read_shop(spark, f"{out}/paid")
    assert placed and new.order_items.count() == old.order_items.count() + placed
    assert paid and new.payments.count() == old.payments.count() + paid
    assert new.orders.filter(F.col("order_id") == updated.order_id).first().status == "IN_PRODUCTION"
    assert spark.read.parquet(f"{out}/placed/shop_order_items.parquet").count() == placed
    assert not os.path.exists(f"{out}/paid/shop_orders.parquet")


def test_bound_values_are_not_read_as_sql(spark, data_root):
    root = os.path.join(data_root, "odd")
    statement = "SELECT count(*) AS n FROM shop_orders WHERE status = :status"
    assert jobs.run_sql(spark, root, statement, status="SHIPPED").first().n > 0
    assert jobs.run_sql(spark, root, statement, status="x' OR '1' = '1").first().n == 0


def test_times_without_zone_are_utc(spark, monkeypatch):
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        at = dt.datetime(2026, 9, 15, 12)
        row = spark.range(1).select((instant(at) == instant("2026-09-15 12:00:00")).alias("same")).first()
        assert row.same
    finally:
        monkeypatch.undo()
        time.tzset()


def test_method_shares_of_nothing_are_null(spark, data_root):
    shop = read_shop(spark, os.path.join(data_root, "odd"))
    free = shop.payments.withColumn("amount", F.lit(0).cast("decimal(10,2)"))
    assert {r.share for r in payment_method_mix(shop.replace(payments=free)).collect()} == {None}


def test_options_a_job_does_not_take_are_refused(capsys):
    with pytest.raises(SystemExit):
        command_line.main(["open_order_totals", "nowhere", "--months", "3"])
    assert "doesn't take months" in capsys.readouterr().err

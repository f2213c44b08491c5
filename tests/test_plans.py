"""Plan properties: no Python evaluation or Cartesian products anywhere, and time and status
filters reach the Parquet scan."""

import contextlib
import inspect
import io
import os

import pytest

from ledgerline import jobs
from ledgerline.plans import constructs

# Jobs that write tables or run streams when called; their plans are covered by their parts.
WRITERS = {
    "upsert_customers", "add_products", "place_orders", "add_items_to_latest_order",
    "record_payments", "pay_latest_order", "update_order_status", "update_latest_order",
    "delete_customers", "delete_unused_products", "delete_orders_cascade", "load_shop_tables",
    "apply_change_batches", "cluster_shop_tables", "clustered_write",
    "run_sql",  # takes a statement
}

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas")


def read_only_queries():
    found = []
    for module in (jobs, constructs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                if name not in WRITERS and not name.startswith("stream_"):
                    found.append((name, fn))
    return found


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name,fn", read_only_queries(), ids=lambda v: v if isinstance(v, str) else "")
def test_no_python_or_cartesian_operators(spark, data_root, name, fn):
    plan = executed_plan(fn(spark, os.path.join(data_root, "sf0.001")))
    assert not [op for op in FORBIDDEN if op in plan], plan


@pytest.mark.parametrize("name,pushed", [
    ("revenue_by_month", "GreaterThanOrEqual(paid_at"),
    ("top_products_since", "GreaterThanOrEqual(order_date"),
    ("top_products_calendar", "GreaterThanOrEqual(order_date"),
    ("open_order_backlog", "In(status"),
    ("open_order_totals", "In(status"),
    ("receivables_aging", "In(status"),
])
def test_filters_reach_the_scan(spark, data_root, name, pushed):
    df = getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001"))
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.explain(mode="formatted")
    formatted = text.getvalue()
    pushed_lines = [line for line in formatted.splitlines() if line.startswith("PushedFilters")]
    assert any(pushed in line for line in pushed_lines), formatted


@pytest.mark.parametrize("name", ["status_counts_by_month", "open_order_backlog", "order_balances",
                                  "customer_rfm", "latest_order_per_customer"])
def test_reports_do_not_read_notes(spark, data_root, name):
    assert "notes" not in executed_plan(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001")))


def test_the_largest_customers_orders_are_split(spark, data_root):
    """With low thresholds adaptive execution splits the skewed side of the join to customers."""
    settings = {"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.05",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
                "spark.sql.adaptive.coalescePartitions.enabled": "false",
                "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        df = jobs.open_order_totals(spark, os.path.join(data_root, "sf0.1"))
        df.collect()
        assert "skew=true" in executed_plan(df)
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)

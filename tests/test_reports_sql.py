"""Every report matches its reference SQL on the small tables and on the odd-rows tables."""

import os

import pytest

from ledgerline import jobs
from ledgerline.plans import constructs
from ledgerline.plans.sql import available, reference_sql

from oracle import as_bag, duck_rows, normalized

# Reports whose row order is part of the result.
ORDERED = {
    "revenue_by_month",
    "top_products_calendar",
    "top_products_since",
    "open_order_backlog",
    "open_order_totals",
    "order_summary",
    "overpaid_orders",
    "bookings_by_month",
    "daily_revenue_running",
    "new_customers_by_month",
    "sort_ascending",
    "sort_descending",
    "top_k",
}


def query(name):
    return getattr(jobs, name, None) or getattr(constructs, name)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", available())
def test_report_matches_reference_sql(spark, data_root, name, scale):
    root = os.path.join(data_root, scale)
    got = query(name)(spark, root).collect()
    want = duck_rows(root, reference_sql(name))
    assert len(got) == len(want)
    if name in ORDERED:
        assert normalized(got) == normalized(want)
    else:
        assert as_bag(got) == as_bag(want)

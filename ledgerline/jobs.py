"""Runnable jobs: each takes a Spark session and the folder holding the shop's tables.

These are the functions a scheduler calls. They read the tables with their declared schema,
run one report, check or change job, and return its result as a lazy DataFrame. Change jobs
also write their new tables to a fresh folder under ``spark.checkpoint.dir``.

Reports that depend on "now" use ``REPORT_INSTANT`` unless given ``as_of``: a report is only
reproducible against a fixed instant, so the clock is never read implicitly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerline.functions.columns import REPORT_INSTANT

from ledgerline.plans import (
    analytics,
    changes,
    estimates,
    exports,
    history,
    identity,
    integrity,
    maintenance,
    models,
    parsing,
    privacy,
    reports,
    settlement,
    workshop,
)
from ledgerline.sources.tables import new_run_dir, read_requests, read_shop, table_path
from ledgerline.streaming import streams



def run_sql(spark: SparkSession, root: str, statement: str, **values) -> DataFrame:
    """Run Spark SQL over the shop's tables (``shop_orders`` and so on), repeated rows removed.

    ``values`` are bound to the statement's ``:name`` markers, so text in them is never read as
    SQL. A ``datetime`` without a zone is UTC.
    """
    for name, df in read_shop(spark, root).distinct(notes=True).items():
        df.createOrReplaceTempView(name)
    utc = {name: v.replace(tzinfo=dt.timezone.utc) if isinstance(v, dt.datetime) and not v.tzinfo else v
           for name, v in values.items()}
    return spark.sql(statement, args=utc)


# --- the six standing reports -------------------------------------------------------------


def revenue_by_month(spark: SparkSession, root: str, as_of: str = REPORT_INSTANT,
                     months: int = 6) -> DataFrame:
    return reports.revenue_by_month(read_shop(spark, root), as_of, months)


def top_products_calendar(spark: SparkSession, root: str, as_of: str = REPORT_INSTANT) -> DataFrame:
    return reports.top_products_calendar(read_shop(spark, root), as_of)


def top_products_since(spark: SparkSession, root: str, as_of: str = REPORT_INSTANT,
                       days: int = 90) -> DataFrame:
    return reports.top_products_since(read_shop(spark, root), as_of, days)


def open_order_backlog(spark: SparkSession, root: str) -> DataFrame:
    return reports.open_order_backlog(read_shop(spark, root))


def open_order_totals(spark: SparkSession, root: str) -> DataFrame:
    return reports.open_order_totals(read_shop(spark, root))


def order_summary(spark: SparkSession, root: str, limit: int | None = 5) -> DataFrame:
    return reports.order_summary(read_shop(spark, root), limit)


# --- balance, sales and customer reports --------------------------------------------------


def order_balances(spark: SparkSession, root: str) -> DataFrame:
    return analytics.order_balances(read_shop(spark, root))


def customer_balances(spark: SparkSession, root: str) -> DataFrame:
    return analytics.customer_balances(read_shop(spark, root))


def receivables_aging(spark: SparkSession, root: str, as_of: str = REPORT_INSTANT) -> DataFrame:
    return analytics.receivables_aging(read_shop(spark, root), as_of)


def customer_lifetime_value(spark: SparkSession, root: str) -> DataFrame:
    return analytics.customer_lifetime_value(read_shop(spark, root))


def bookings_by_month(spark: SparkSession, root: str) -> DataFrame:
    return analytics.bookings_by_month(read_shop(spark, root))


def revenue_by_month_method(spark: SparkSession, root: str) -> DataFrame:
    return analytics.revenue_by_month_method(read_shop(spark, root))


def product_sales_by_month(spark: SparkSession, root: str) -> DataFrame:
    return analytics.product_sales_by_month(read_shop(spark, root))


def material_sales(spark: SparkSession, root: str) -> DataFrame:
    return analytics.material_sales(read_shop(spark, root))


def customization_mix(spark: SparkSession, root: str) -> DataFrame:
    return analytics.customization_mix(read_shop(spark, root))


def payment_method_mix(spark: SparkSession, root: str) -> DataFrame:
    return analytics.payment_method_mix(read_shop(spark, root))


def split_payment_orders(spark: SparkSession, root: str) -> DataFrame:
    return analytics.split_payment_orders(read_shop(spark, root))


def overpaid_orders(spark: SparkSession, root: str) -> DataFrame:
    return analytics.overpaid_orders(read_shop(spark, root))


def status_counts_by_month(spark: SparkSession, root: str) -> DataFrame:
    return analytics.status_counts_by_month(read_shop(spark, root))


def customer_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return analytics.customer_cohort_retention(read_shop(spark, root))


def customer_rfm(spark: SparkSession, root: str, as_of: str = REPORT_INSTANT) -> DataFrame:
    return analytics.customer_rfm(read_shop(spark, root), as_of)


def price_drift(spark: SparkSession, root: str) -> DataFrame:
    return analytics.price_drift(read_shop(spark, root))


def days_between_orders(spark: SparkSession, root: str) -> DataFrame:
    return analytics.days_between_orders(read_shop(spark, root))


def daily_revenue_running(spark: SparkSession, root: str) -> DataFrame:
    return analytics.daily_revenue_running(read_shop(spark, root))


def top_products_per_month(spark: SparkSession, root: str) -> DataFrame:
    return analytics.top_products_per_month(read_shop(spark, root))


def top_customers_by_spend(spark: SparkSession, root: str) -> DataFrame:
    return analytics.top_customers_by_spend(read_shop(spark, root))


def product_pairs(spark: SparkSession, root: str, min_orders: int = 3) -> DataFrame:
    return analytics.product_pairs(read_shop(spark, root), min_orders)


def cancelled_orders_with_payments(spark: SparkSession, root: str) -> DataFrame:
    return analytics.cancelled_orders_with_payments(read_shop(spark, root))


def new_customers_by_month(spark: SparkSession, root: str) -> DataFrame:
    return analytics.new_customers_by_month(read_shop(spark, root))


def latest_order_per_customer(spark: SparkSession, root: str) -> DataFrame:
    return analytics.latest_order_per_customer(read_shop(spark, root))


def order_payment_totals(spark: SparkSession, root: str) -> DataFrame:
    return analytics.order_payment_totals(read_shop(spark, root))


def unsold_products(spark: SparkSession, root: str) -> DataFrame:
    return analytics.unsold_products(read_shop(spark, root))


def orders_without_items(spark: SparkSession, root: str) -> DataFrame:
    return analytics.orders_without_items(read_shop(spark, root))


def payments_before_order(spark: SparkSession, root: str) -> DataFrame:
    return analytics.payments_before_order(read_shop(spark, root))


def shared_product_names(spark: SparkSession, root: str) -> DataFrame:
    return analytics.shared_product_names(read_shop(spark, root))


def email_case_collisions(spark: SparkSession, root: str) -> DataFrame:
    return analytics.email_case_collisions(read_shop(spark, root))


def lookup_customers_by_email(spark: SparkSession, root: str) -> DataFrame:
    return analytics.lookup_customers_by_email(
        read_shop(spark, root), read_requests(spark, root, "order_requests")
    )


# --- integrity checks and parsers ---------------------------------------------------------


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    return integrity.check_not_null(read_shop(spark, root))


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    return integrity.check_unique(read_shop(spark, root))


def check_value_ranges(spark: SparkSession, root: str) -> DataFrame:
    return integrity.check_value_ranges(read_shop(spark, root))


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    return integrity.check_foreign_keys(read_shop(spark, root))


def integrity_audit(spark: SparkSession, root: str) -> DataFrame:
    return integrity.integrity_audit(read_shop(spark, root))


def parse_item_specs(spark: SparkSession, root: str) -> DataFrame:
    return parsing.parse_item_specs(read_shop(spark, root).order_items)


def parse_payment_amounts(spark: SparkSession, root: str) -> DataFrame:
    return parsing.parse_payment_amounts(read_requests(spark, root, "payment_requests"))


# --- change jobs --------------------------------------------------------------------------


def _run_change(spark: SparkSession, root: str, out: str | None, job: str, change) -> DataFrame:
    """Write a change to the new folder ``out`` and return its result.

    ``out`` then holds the whole shop after the change, so the next job can read it as its
    ``root``. By default it is a fresh folder under the shared folder.
    """
    out = out or new_run_dir(spark, job)
    changes.save_change(spark, change, out, base=root)
    return spark.read.parquet(table_path(out, "result"))


def upsert_customers(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    shop, requests = read_shop(spark, root), read_requests(spark, root, "customer_upserts")
    return _run_change(spark, root, out, "upsert_customers", changes.upsert_customers(shop, requests))


def add_products(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    shop, requests = read_shop(spark, root), read_requests(spark, root, "product_additions")
    return _run_change(spark, root, out, "add_products", changes.add_products(shop, requests))


def place_orders(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    shop, requests = read_shop(spark, root), read_requests(spark, root, "order_requests")
    return _run_change(spark, root, out, "place_orders", changes.place_orders(shop, requests))


def add_items_to_latest_order(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    shop, requests = read_shop(spark, root), read_requests(spark, root, "order_requests")
    return _run_change(spark, root, out, "add_items_to_latest_order", changes.add_items_to_latest_order(shop, requests)
    )


def record_payments(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    shop, requests = read_shop(spark, root), read_requests(spark, root, "payment_requests")
    return _run_change(spark, root, out, "record_payments", changes.record_payments(shop, requests))


def pay_latest_order(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    shop, requests = read_shop(spark, root), read_requests(spark, root, "payment_requests")
    return _run_change(spark, root, out, "pay_latest_order", changes.pay_latest_order(shop, requests))


def update_order_status(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    shop, requests = read_shop(spark, root), read_requests(spark, root, "status_updates")
    return _run_change(spark, root, out, "update_order_status", changes.update_order_status(shop, requests))


def update_latest_order(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return _run_change(spark, root, out, "update_latest_order", changes.update_latest_order(read_shop(spark, root)))


def delete_customers(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    shop, requests = read_shop(spark, root), read_requests(spark, root, "delete_requests")
    return _run_change(spark, root, out, "delete_customers", changes.delete_customers(shop, requests))


def delete_unused_products(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    shop, requests = read_shop(spark, root), read_requests(spark, root, "delete_requests")
    return _run_change(spark, root, out, "delete_unused_products", changes.delete_unused_products(shop, requests)
    )


def delete_orders_cascade(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    shop, requests = read_shop(spark, root), read_requests(spark, root, "delete_requests")
    return _run_change(spark, root, out, "delete_orders_cascade", changes.delete_orders_cascade(shop, requests)
    )


def merge_duplicate_customers(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return _run_change(spark, root, out, "merge_duplicate_customers", identity.merge_duplicate_customers(read_shop(spark, root)))


def erase_customer_data(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    shop, requests = read_shop(spark, root), read_requests(spark, root, "delete_requests")
    return _run_change(spark, root, out, "erase_customer_data", privacy.erase_customer_data(shop, requests))


# --- history, estimates, samples and identity ---------------------------------------------


def order_status_history(spark: SparkSession, root: str) -> DataFrame:
    return history.order_status_history(
        read_shop(spark, root), read_requests(spark, root, "status_updates")
    )


def status_transition_counts(spark: SparkSession, root: str) -> DataFrame:
    return history.status_transition_counts(
        read_shop(spark, root), read_requests(spark, root, "status_updates")
    )


def approx_customers_by_month(spark: SparkSession, root: str) -> DataFrame:
    return estimates.approx_customers_by_month(read_shop(spark, root))


def approx_order_total_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return estimates.approx_order_total_quantiles(read_shop(spark, root))


def approx_top_products(spark: SparkSession, root: str) -> DataFrame:
    return estimates.approx_top_products(read_shop(spark, root))


def sample_orders_by_status(spark: SparkSession, root: str, fraction: float = 0.01,
                            seed: int = 42) -> DataFrame:
    return estimates.sample_orders_by_status(read_shop(spark, root), fraction, seed)


def customer_identity_clusters(spark: SparkSession, root: str) -> DataFrame:
    return identity.customer_identity_clusters(read_shop(spark, root))


# --- learned scores, segments and forecasts -----------------------------------------------


def customer_kmeans_segments(spark: SparkSession, root: str, as_of: str = REPORT_INSTANT,
                             k: int = 4) -> DataFrame:
    return models.customer_kmeans_segments(read_shop(spark, root), as_of, k)


def order_nonpayment_risk(spark: SparkSession, root: str, as_of: str = REPORT_INSTANT) -> DataFrame:
    return models.order_nonpayment_risk(read_shop(spark, root), as_of)


def repeat_purchase_propensity(spark: SparkSession, root: str,
                               as_of: str = REPORT_INSTANT) -> DataFrame:
    return models.repeat_purchase_propensity(read_shop(spark, root), as_of)


def revenue_forecast(spark: SparkSession, root: str, as_of: str = REPORT_INSTANT,
                     horizon: int = 6) -> DataFrame:
    return models.revenue_forecast(read_shop(spark, root), as_of, horizon)


def product_demand_forecast(spark: SparkSession, root: str, as_of: str = REPORT_INSTANT,
                            weeks: int = 4) -> DataFrame:
    return models.product_demand_forecast(read_shop(spark, root), as_of, weeks)


# --- table maintenance --------------------------------------------------------------------


def load_shop_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return maintenance.load_shop_tables(spark, root, out or new_run_dir(spark, "load_shop_tables"))


def apply_change_batches(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return maintenance.apply_change_batches(spark, root, out or new_run_dir(spark, "apply_change_batches"))


def cluster_shop_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return maintenance.cluster_shop_tables(spark, root, out or new_run_dir(spark, "cluster_shop_tables"))


def order_to_cash_flow(spark: SparkSession, root: str, out: str | None = None, amount: str = "30.00",
                       method: str = "cash") -> DataFrame:
    return maintenance.order_to_cash_flow(spark, root, out or new_run_dir(spark, "order_to_cash_flow"), amount, method)


def compact_shop_tables(spark: SparkSession, root: str, out: str | None = None, target_mb: float = 128) -> DataFrame:
    """Record payments month by month, then merge the files that this leaves behind."""
    folder = out or new_run_dir(spark, "compact_shop_tables")
    last = maintenance.record_monthly_payments(spark, root, f"{folder}/months")
    return maintenance.compact_shop(spark, last, folder, target_mb)


# --- streaming: each runs over the files present now, then returns its current table. ------
# ``out`` keeps tables and progress: a job given the same folder again goes on where it stopped.


def _finish(query) -> None:
    query.awaitTermination()


def stream_payment_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    target = out or new_run_dir(spark, "stream_payment_ingest")
    _finish(streams.payment_ingest(spark, root, target))
    return spark.read.parquet(f"{target}/payments")


def stream_revenue_by_month(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    target = out or new_run_dir(spark, "stream_revenue_by_month")
    _finish(streams.monthly_revenue(spark, root, target))
    return streams.current_monthly_revenue(spark, target)


def stream_status_latest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    target = out or new_run_dir(spark, "stream_status_latest")
    _finish(streams.latest_status(spark, root, target))
    return streams.current_status(spark, target)


def stream_product_units_hourly(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    target = out or new_run_dir(spark, "stream_product_units_hourly")
    orders = read_shop(spark, root).orders
    _finish(streams.product_units_hourly(spark, root, orders, target))
    return streams.current_product_units_hourly(spark, target)


def stream_order_balances(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    target = out or new_run_dir(spark, "stream_order_balances")
    _finish(streams.order_balances(spark, root, target))
    return streams.current_order_balances(spark, target)


def stream_customer_upserts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    target = out or new_run_dir(spark, "stream_customer_upserts")
    _finish(streams.customer_upserts(spark, root, read_shop(spark, root).customers, target))
    return streams.current_upserted_customers(spark, target)


# --- further shop reports -----------------------------------------------------------------


def payment_delay_by_method(spark: SparkSession, root: str) -> DataFrame:
    return analytics.payment_delay_by_method(read_shop(spark, root))


def customer_statement(spark: SparkSession, root: str) -> DataFrame:
    return analytics.customer_statement(read_shop(spark, root))


def material_demand_forecast(spark: SparkSession, root: str, as_of: str = REPORT_INSTANT,
                             weeks: int = 4) -> DataFrame:
    return models.material_demand_forecast(read_shop(spark, root), as_of, weeks)


# --- the workshop, settlement and exports -------------------------------------------------


def production_queue(spark: SparkSession, root: str) -> DataFrame:
    return workshop.production_queue(read_shop(spark, root))


def allocate_customer_credits(spark: SparkSession, root: str) -> DataFrame:
    return settlement.allocate_customer_credits(read_shop(spark, root))


def cash_revenue_by_product(spark: SparkSession, root: str) -> DataFrame:
    return settlement.cash_revenue_by_product(read_shop(spark, root))


def export_order_documents(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    folder = out or new_run_dir(spark, "export_order_documents")
    return workshop.export_order_documents(read_shop(spark, root), folder)


def export_database_load(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return exports.export_database_load(spark, root, out or new_run_dir(spark, "export_database_load"))


def shop_change_feed(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return exports.shop_change_feed(spark, root, out or new_run_dir(spark, "shop_change_feed"))

"""What the workshop makes next, and the documents that go with it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.ordering import running
from ledgerline.operators.totals import catalogue_side, one_row_per_customer
from ledgerline.sources.schema import OPEN_STATUSES
from ledgerline.sources.tables import Shop


def production_queue(shop: Shop, ranges: int | None = None) -> DataFrame:
    """Every line of an open order in its material's queue, oldest order first.

    ``position`` counts from 1 and ``units_ahead`` adds the quantities of all earlier lines of the
    material, so that a maker sees how far off a line is. Lines without a positive quantity or
    without a product have nothing to make. A popular material's queue is split over many tasks.
    """
    s = shop.where(orders=F.col("status").isin(*OPEN_STATUSES), order_items=F.col("quantity") > 0).distinct(lines=True)
    products = s.products.select("product_id", F.col("name").alias("product"), "material")
    lines = s.order_items.join(s.orders.select("order_id", "order_date"), "order_id").join(
        catalogue_side(products), "product_id").withColumn("one", F.lit(1))
    order = [F.col(c).asc() for c in ("order_date", "order_id", "order_item_id")]
    queued = running(lines, ["material"], order, {"ahead": "one", "units_ahead": "quantity"}, ranges=ranges)
    return queued.select(
        "material", (F.col("ahead") + 1).cast("bigint").alias("position"), F.col("units_ahead").cast("bigint").alias("units_ahead"),
        "order_item_id", "order_id", "order_date", "product", "quantity", "custom_text", "font", "color", "specs")


def order_documents(shop: Shop) -> DataFrame:
    """Every order as one nested document with its customer, lines and payments.

    Lines and payments are gathered per order before they are joined, so they never multiply each
    other. An order without lines or payments has an empty list there. Customers are joined to the bare
    orders, so that whole documents never move to their customer.
    """
    s = shop.distinct(notes=True, lines=True)
    products = catalogue_side(s.products.select("product_id", F.col("name").alias("product"), "material"))
    line = ["order_item_id", "product_id", "product", "material", "quantity", "unit_price",
            "custom_text", "font", "color", "specs"]
    lines = s.order_items.join(products, "product_id", "left").groupBy("order_id").agg(
        F.sort_array(F.collect_list(F.struct(*line))).alias("lines"))
    payment = ["payment_id", "amount", "method", "paid_at"]
    by_time = F.sort_array(F.collect_list(F.struct(F.col("paid_at").alias("at"), F.col("payment_id").alias("id"), F.struct(*payment).alias("row"))))
    payments = s.payments.groupBy("order_id").agg(F.transform(by_time, lambda x: x["row"]).alias("payments"))
    customers = one_row_per_customer(shop.customers).select("customer_id", F.struct("name", "email", "phone").alias("customer"))
    orders = shop.orders.join(customers, "customer_id", "left").repartition("order_id").distinct()
    return (
        orders.join(lines, "order_id", "left").join(payments, "order_id", "left")
        .select("order_id", "customer_id", "order_date", "status", "notes", "customer",
                F.coalesce("lines", F.array()).alias("lines"), F.coalesce("payments", F.array()).alias("payments"))
    )


#: Keeps microseconds, which Spark leaves out of JSON by default.
JSON_TIMES = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def export_order_documents(shop: Shop, path: str) -> DataFrame:
    """Write one JSON document per order to the new folder ``path``, in gzip files, and return what it holds."""
    documents = order_documents(shop)
    documents.write.options(**JSON_TIMES, compression="gzip").json(path)
    return documents.sparkSession.read.schema(documents.schema).options(**JSON_TIMES).json(path)

"""Structured Streaming versions of the shop's running tables.

Sources are the shop's Parquet folders read as file streams, so new files are picked up as
they land. Every query keeps its progress in a checkpoint folder: a restart resumes from the
last committed micro-batch and neither loses nor repeats rows.

Running tables (monthly revenue, latest status, balances) are kept by streaming aggregation
in update mode. Each micro-batch appends only the changed keys to a changelog folder,
partitioned by batch id; writing a batch id again replaces that partition, so a replayed
batch is harmless. The current table is the newest changelog row per key
(:func:`latest_rows`), so no batch ever rewrites the whole table.

No watermark is set, as no month or order is ever closed: the state stores keep every key.
At cluster scale, set ``spark.sql.streaming.stateStore.providerClass`` to the RocksDB
provider so that state lives on local disk rather than in executor memory.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline.functions.columns import line_value, month_start
from ledgerline.operators.totals import payment_state
from ledgerline.plans.changes import apply_email_upserts, email_upsert_summary, mark_known_emails
from ledgerline.sources.schema import MONEY_SUM, REQUEST_TABLES, SHOP_TABLES
from ledgerline.sources.tables import is_folder, table_path, use_utc


def table_stream(spark: SparkSession, folder: str, name: str, files: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the rows of table ``name`` from Parquet files in ``folder``.

    The table is the folder ``<name>.parquet`` with its part files, or the single file of that
    name. ``files`` is a file-name glob within ``folder`` for tables kept in another way.
    """
    use_utc(spark)
    schema = SHOP_TABLES[name].schema if name in SHOP_TABLES else REQUEST_TABLES[name]
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if files is None and is_folder(spark, table_path(folder, name)):
        return reader.parquet(table_path(folder, name))
    return reader.option("pathGlobFilter", files or f"{name}.parquet").parquet(folder)


def changelog_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A foreachBatch function appending each micro-batch under ``path/batch_id=<id>``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch_id={batch_id}")

    return write


def latest_rows(spark: SparkSession, path: str, keys: list[str],
                base: str | None = None) -> DataFrame:
    """The newest changelog row per key: the current state of a running table.

    With ``base`` (a folder written by :func:`compact_changelog`), the compacted rows are
    combined with only the changelog batches written after it; the batch id is a partition
    column, so older batches are pruned from the scan rather than read and discarded.
    """
    log = spark.read.parquet(path)
    if base is not None:
        compacted = spark.read.parquet(base)
        upto = compacted.agg(F.max("batch_id")).first()[0]
        if upto is not None:
            log = compacted.unionByName(log.filter(F.col("batch_id") > F.lit(upto)))
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    newest = F.max(F.struct("batch_id", *values)).alias("_row")
    return log.groupBy(*keys).agg(newest).select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])


def compact_changelog(spark: SparkSession, path: str, keys: list[str], target: str,
                      base: str | None = None) -> str:
    """Write the current rows of a changelog to the new folder ``target`` and return it.

    The compacted rows keep the id of the newest batch they include, so readers given the
    compacted folder as ``base`` read only later batches. The stream keeps appending to
    ``path``; nothing is removed.
    """
    log = spark.read.parquet(path)
    upto = log.agg(F.max("batch_id")).first()[0]
    current = latest_rows(spark, path, keys, base)
    current.withColumn("batch_id", F.lit(upto).cast("int")).write.mode("errorifexists").parquet(
        target
    )
    return target


def _run(query: DataFrame, checkpoint: str, sink: Callable | str, mode: str,
         trigger: dict | None) -> StreamingQuery:
    writer = query.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    if callable(sink):
        writer = writer.foreachBatch(sink)
    else:
        writer = writer.format("parquet").option("path", sink)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


# --- payments -----------------------------------------------------------------------------


def payment_ingest(spark: SparkSession, source: str, target: str, files: str | None = None,
                   max_files_per_trigger: int | None = None,
                   trigger: dict | None = None) -> StreamingQuery:
    """Append each payment once to ``target/payments``, however late or repeated it arrives.

    The file sink commits each micro-batch in its metadata log, and the deduplication state
    lives in the checkpoint, so both survive a restart.
    """
    stream = table_stream(spark, source, "shop_payments", files, max_files_per_trigger)
    return _run(
        stream.dropDuplicates(["payment_id"]),
        f"{target}/_checkpoints/payments",
        f"{target}/payments",
        "append",
        trigger,
    )


def monthly_revenue(spark: SparkSession, source: str, target: str, files: str | None = None,
                    max_files_per_trigger: int | None = None,
                    trigger: dict | None = None) -> StreamingQuery:
    """Keep revenue and payment count per UTC month of paid_at, each payment id once."""
    stream = table_stream(spark, source, "shop_payments", files, max_files_per_trigger)
    totals = (
        stream.dropDuplicates(["payment_id"])
        .groupBy(month_start("paid_at").alias("month"))
        .agg(F.sum("amount").alias("revenue"), F.count(F.lit(1)).alias("payments"))
    )
    return _run(totals, f"{target}/_checkpoints/revenue", changelog_writer(f"{target}/revenue"),
                "update", trigger)


def current_monthly_revenue(spark: SparkSession, target: str) -> DataFrame:
    return latest_rows(spark, f"{target}/revenue", ["month"]).select(
        "month", F.col("revenue").cast("decimal(20,2)").alias("revenue"),
        F.col("payments").cast("bigint").alias("payments"),
    )


# --- status -------------------------------------------------------------------------------


def latest_status(spark: SparkSession, source: str, target: str, files: str | None = None,
                  max_files_per_trigger: int | None = None,
                  trigger: dict | None = None) -> StreamingQuery:
    """Keep each (lower-cased) order id's status from its request with the greatest seq."""
    stream = table_stream(spark, source, "status_updates", files, max_files_per_trigger)
    latest = (
        stream.filter(F.col("new_status").isNotNull())
        .groupBy(F.lower("order_id").alias("order_id"))
        .agg(F.max(F.struct("seq", "new_status", "requested_at")).alias("s"))
        .select("order_id", F.col("s.new_status").alias("status"), F.col("s.seq").alias("seq"),
                F.col("s.requested_at").alias("requested_at"))
    )
    return _run(latest, f"{target}/_checkpoints/status", changelog_writer(f"{target}/status"),
                "update", trigger)


def current_status(spark: SparkSession, target: str) -> DataFrame:
    return latest_rows(spark, f"{target}/status", ["order_id"]).select(
        "order_id", "status", "seq", "requested_at"
    )


# --- product units per hour ---------------------------------------------------------------


def product_units_hourly(spark: SparkSession, source: str, orders: DataFrame, target: str,
                         files: str | None = None, max_files_per_trigger: int | None = None,
                         trigger: dict | None = None) -> StreamingQuery:
    """Keep lines, units and sales per product and UTC hour of the order, from streamed lines
    joined to the orders table (a stream-static join; unmatched lines are dropped)."""
    stream = table_stream(spark, source, "shop_order_items", files, max_files_per_trigger)
    order_hours = orders.select(
        "order_id", F.date_trunc("hour", "order_date").alias("hour_start")
    ).distinct()
    hourly = (
        stream.join(order_hours, "order_id")
        .groupBy("product_id", "hour_start")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("quantity").alias("units"),
            F.sum(line_value()).alias("sales"),
        )
    )
    return _run(hourly, f"{target}/_checkpoints/hourly", changelog_writer(f"{target}/hourly"),
                "update", trigger)


def current_product_units_hourly(spark: SparkSession, target: str) -> DataFrame:
    return latest_rows(spark, f"{target}/hourly", ["product_id", "hour_start"]).select(
        "product_id", "hour_start", F.col("lines").cast("bigint").alias("lines"),
        F.col("units").cast("bigint").alias("units"),
        F.col("sales").cast(MONEY_SUM).alias("sales"),
    )


# --- order balances -----------------------------------------------------------------------


def order_balances(spark: SparkSession, source: str, target: str,
                   files: dict[str, str] | None = None, max_files_per_trigger: int | None = None,
                   trigger: dict | None = None) -> StreamingQuery:
    """Keep each order's total and amount paid while orders, lines and payments stream in.

    The three streams are unioned into one stream of order events and aggregated per order,
    so a line or payment arriving before its order is simply held in the order's state.
    Repeated payments count once (deduplicated by payment id before the union).
    """
    files = files or {}

    def stream(name: str) -> DataFrame:
        return table_stream(spark, source, name, files.get(name), max_files_per_trigger)

    empty_money = F.lit(None).cast(MONEY_SUM)
    orders = stream("shop_orders").select(
        "order_id", "customer_id", "status", F.lit(1).alias("is_order"),
        empty_money.alias("value"), empty_money.alias("amount"),
    )
    lines = stream("shop_order_items").select(
        "order_id", F.lit(None).cast("string").alias("customer_id"),
        F.lit(None).cast("string").alias("status"), F.lit(0).alias("is_order"),
        line_value().cast(MONEY_SUM).alias("value"), empty_money.alias("amount"),
    )
    payments = stream("shop_payments").dropDuplicates(["payment_id"]).select(
        "order_id", F.lit(None).cast("string").alias("customer_id"),
        F.lit(None).cast("string").alias("status"), F.lit(0).alias("is_order"),
        empty_money.alias("value"), F.col("amount").cast(MONEY_SUM).alias("amount"),
    )
    per_order = (
        orders.unionByName(lines)
        .unionByName(payments)
        .groupBy("order_id")
        .agg(
            F.max("is_order").alias("has_order"),
            F.max("customer_id").alias("customer_id"),
            F.max("status").alias("status"),
            F.sum("value").alias("order_total"),
            F.sum("amount").alias("paid_total"),
        )
    )
    return _run(per_order, f"{target}/_checkpoints/balances",
                changelog_writer(f"{target}/balances"), "update", trigger)


def current_order_balances(spark: SparkSession, target: str) -> DataFrame:
    rows = latest_rows(spark, f"{target}/balances", ["order_id"]).filter(F.col("has_order") == 1)
    zero = F.lit(0).cast(MONEY_SUM)
    rows = rows.select(
        "order_id", "customer_id", "status",
        F.coalesce(F.col("order_total").cast(MONEY_SUM), zero).alias("order_total"),
        F.coalesce(F.col("paid_total").cast(MONEY_SUM), zero).alias("paid_total"),
    )
    return rows.select(
        "*",
        (F.col("order_total") - F.col("paid_total")).cast(MONEY_SUM).alias("balance"),
        payment_state().alias("payment_state"),
    )


# --- customer upserts ---------------------------------------------------------------------


def customer_upserts(spark: SparkSession, source: str, customers: DataFrame, target: str,
                     files: str | None = None, max_files_per_trigger: int | None = None,
                     trigger: dict | None = None) -> StreamingQuery:
    """Apply upsert requests to the customers table batch by batch while they stream in.

    ``customers`` is the table as it was before the first request. The state per email (first
    request, last name and phone) uses only min and max, so requests may arrive in any order and
    several per email may share a micro-batch. Each batch writes the customers that hold the
    emails it touched. A new customer's id derives from the target folder and the email, so it
    stays the same over later batches and restarts.
    """
    stream = table_stream(spark, source, "customer_upserts", files, max_files_per_trigger)
    valid = stream.filter(F.col("email").isNotNull() & F.col("name").isNotNull())
    stored = customers.dropDuplicates(["customer_id"])
    append = changelog_writer(f"{target}/customers")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        holders = stored.join(batch.select("email"), "email", "left_semi")
        append(apply_email_upserts(holders, mark_known_emails(batch, holders), target), batch_id)

    return _run(email_upsert_summary(valid), f"{target}/_checkpoints/upserts", upsert, "update", trigger)


def current_upserted_customers(spark: SparkSession, target: str) -> DataFrame:
    """Customers holding an email touched by an accepted request, as the batch upsert leaves them."""
    return latest_rows(spark, f"{target}/customers", ["customer_id"]).select(
        "customer_id", "email", "name", "phone", "created_at"
    )

"""Order status over time, as a batch of status updates would leave it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.plans.changes import applied_status_updates
from ledgerline.sources.tables import Shop


def order_status_history(shop: Shop, requests: DataFrame) -> DataFrame:
    """Validity intervals of each updated order's status (a type-2 history).

    Version 0 is the stored status from the order date; version k the k-th applied update from
    its request time. Each version is valid until the next one starts. The window is keyed by
    order, so one order's versions are ordered together and nothing else is.
    """
    updates = applied_status_updates(shop, requests)
    first = updates.filter(F.col("version") == 1).select(
        "order_id",
        F.lit(0).alias("version"),
        F.col("stored_status").alias("status"),
        F.col("order_date").alias("valid_from"),
    )
    later = updates.select(
        "order_id", "version", F.col("new_status").alias("status"),
        F.col("requested_at").alias("valid_from"),
    )
    versions = first.unionByName(later)
    w = Window.partitionBy("order_id").orderBy("version")
    return versions.withColumn("valid_to", F.lead("valid_from").over(w)).select(
        "order_id", F.col("version").cast("int").alias("version"), "status", "valid_from",
        "valid_to",
    )


def status_transition_counts(shop: Shop, requests: DataFrame) -> DataFrame:
    """How often each (from, to) status change happens when the batch is applied in order."""
    updates = applied_status_updates(shop, requests)
    return updates.groupBy(
        F.col("old_status").alias("from_status"), F.col("new_status").alias("to_status")
    ).agg(
        F.count(F.lit(1)).alias("transitions"), F.countDistinct("order_id").alias("orders")
    )

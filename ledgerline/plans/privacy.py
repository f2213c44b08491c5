"""Erasing personal data while the books stay complete."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.columns import id_match_key
from ledgerline.plans.changes import Change, Edit, by_match_key, edited, settled
from ledgerline.sources.schema import OPEN_STATUSES
from ledgerline.sources.tables import Shop

ERASED_NAME = "erased"
#: No mail can reach this domain; the customer's id before it keeps emails unique.
ERASED_DOMAIN = "@erased.invalid"


def erase_customer_data(shop: Shop, requests: DataFrame) -> Change:
    """Erase the personal data of customers who ask for it; no order total changes.

    A customer without orders is removed. Others keep their id and orders, but lose name, email, phone,
    the orders' notes and the lines' engraving texts. While an order is open, the workshop still needs
    these, so the request is 'deferred'. Unknown customers and those erased by an earlier request are
    'no_match'. The folder that the shop was read from still holds the data until its owner removes it.
    """
    s = shop.distinct(notes=True, lines=True)
    taken = requests.filter("target = 'customer'").select("seq", "ref").withColumn("_k", id_match_key("ref"))
    matched = settled(taken.join(by_match_key(s.customers, "customer_id", asked=taken), "_k", "left").drop("_k"))
    asked = matched.filter("customer_id IS NOT NULL").groupBy("customer_id").agg(F.min("seq").alias("_first"))

    # One row per order of a customer who asked: as many as these customers have, spread over all tasks.
    orders = settled(s.orders.join(asked, "customer_id", "left_semi").select(
        "customer_id", "order_id", F.col("status").isin(*OPEN_STATUSES).alias("open"), F.col("notes").isNotNull().cast("int").alias("texts")))
    per_customer = orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("texts").alias("notes"), F.max("open").alias("open"))
    state = settled(asked.join(per_customer, "customer_id", "left").fillna(0, ["orders", "notes"]).fillna(False, ["open"]))
    erased = state.filter(~F.col("open")).select("customer_id", "orders")
    closed = orders.join(erased, "customer_id", "left_semi").select("customer_id", "order_id")
    engraved = s.order_items.filter("custom_text IS NOT NULL").join(closed, "order_id").groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("engravings"))

    def anonymous(customers: DataFrame) -> DataFrame:
        found = customers.join(erased, "customer_id", "left").filter("orders IS NULL OR orders > 0")
        values = {"name": F.lit(ERASED_NAME), "email": F.concat("customer_id", F.lit(ERASED_DOMAIN)), "phone": F.lit(None)}
        return found.withColumns({c: F.when(F.col("orders").isNull(), F.col(c)).otherwise(v) for c, v in values.items()})

    def without(column: str, key: str, gone: DataFrame):
        marked = gone.select(key).distinct().withColumn("_gone", F.lit(True))
        return Edit(key, gone.select(key), lambda rows: rows.join(marked, key, "left").withColumn(
            column, F.when(F.col("_gone").isNull(), F.col(column))))

    updated, edits = edited(
        shop, customers=Edit("customer_id", erased.select("customer_id"), anonymous),
        orders=without("notes", "customer_id", erased), order_items=without("custom_text", "order_id", closed))
    outcome = F.when(F.col("open"), "deferred").when(F.col("seq") == F.col("_first"), "erased").otherwise("no_match")
    done = F.col("outcome") == "erased"
    result = matched.join(state, "customer_id", "left").join(engraved, "customer_id", "left").withColumn("outcome", outcome).select(
        "seq", "ref", "outcome", F.when(F.col("outcome") != "no_match", F.col("customer_id")).alias("customer_id"),
        F.when(done, F.col("orders")).otherwise(0).cast("bigint").alias("orders"),
        F.when(done, F.col("notes") + F.coalesce("engravings", F.lit(0))).otherwise(0).cast("bigint").alias("texts_cleared"))
    return Change(shop=updated, edits=edits, result=result, changed=("shop_customers", "shop_orders", "shop_order_items"))

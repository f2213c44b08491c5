"""Customer records that probably belong to one person."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.columns import collapse_spaces, fold, phone_digits
from ledgerline.operators.components import connected_components
from ledgerline.operators.totals import one_row_per_customer
from ledgerline.plans.changes import Change, Edit, edited, settled
from ledgerline.sources.tables import Shop


def customer_identity_clusters(shop: Shop) -> DataFrame:
    """Cluster customer ids linked by normalized email, or by normalized name with phone.

    Links are followed transitively; a cluster is named by its least customer id.
    """
    customers = shop.customers.select("customer_id", "email", "name", "phone").distinct()
    email_key = fold("email")
    name_phone = F.when(
        collapse_spaces("name").isNotNull() & phone_digits("phone").isNotNull(),
        F.concat(collapse_spaces("name"), F.lit("\u0001"), phone_digits("phone")),
    )
    memberships = customers.select(
        F.col("customer_id").alias("node"),
        F.explode(
            F.array_compact(
                F.array(
                    F.when(email_key.isNotNull(), F.concat(F.lit("e:"), email_key)),
                    F.when(name_phone.isNotNull(), F.concat(F.lit("p:"), name_phone)),
                )
            )
        ).alias("group"),
    )
    nodes = customers.select(F.col("customer_id").alias("node"))
    components = connected_components(nodes, memberships)
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return components.join(sizes, "component").select(
        F.col("node").alias("customer_id"),
        F.col("component").alias("cluster_id"),
        "cluster_size",
    )


def merge_duplicate_customers(shop: Shop) -> Change:
    """Merge the records of each identity cluster into one, and move their orders to it.

    The record named like the cluster survives with its own values. A column that it lacks takes
    the value of the cluster's newest record that has one. Beside the result, ``merged_customers``
    says which removed record went into which survivor.
    """
    clusters = customer_identity_clusters(shop).filter("cluster_size > 1")
    s = shop.distinct(notes=True)
    members = settled(one_row_per_customer(s.customers).join(clusters.select("customer_id", "cluster_id"), "customer_id"))

    def newest(column: str) -> Column:
        found = F.struct("created_at", "customer_id", F.col(column).alias("value"))
        return F.max(F.when(F.col(column).isNotNull(), found))["value"]

    columns = ["name", "email", "phone"]
    survivors = settled(members.groupBy(F.col("cluster_id").alias("customer_id")).agg(
        (F.count(F.lit(1)) - 1).alias("merged"),
        *[F.coalesce(F.max(F.when(F.col("customer_id") == F.col("cluster_id"), F.col(c))), newest(c)).alias(f"_{c}")
          for c in columns]))
    moves = settled(members.filter("customer_id != cluster_id").select("customer_id", F.col("cluster_id").alias("survivor_id")))

    def merge(customers: DataFrame) -> DataFrame:
        return customers.join(moves, "customer_id", "left_anti").join(survivors, "customer_id", "left").withColumns(
            {c: F.coalesce(f"_{c}", c) for c in columns})

    def move(orders: DataFrame) -> DataFrame:
        return orders.join(moves, "customer_id", "left").withColumn("customer_id", F.coalesce("survivor_id", "customer_id"))

    merged, edits = edited(s, customers=Edit("customer_id", members.select("customer_id"), merge),
                           orders=Edit("customer_id", moves.select("customer_id"), move))
    moved = s.orders.join(moves, "customer_id").groupBy(F.col("survivor_id").alias("customer_id")).agg(
        F.count(F.lit(1)).alias("orders_moved"))
    return Change(
        shop=merged,
        edits=edits,
        result=survivors.join(moved, "customer_id", "left").select(
            "customer_id", *[F.col(f"_{c}").alias(c) for c in columns], "merged",
            F.coalesce("orders_moved", F.lit(0)).cast("bigint").alias("orders_moved")),
        changed=("shop_customers", "shop_orders"),
        records={"merged_customers": moves},
    )

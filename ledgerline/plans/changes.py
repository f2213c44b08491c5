"""Batch change jobs: upserts, new products, orders and payments, status updates and deletes.

Each job applies a whole request batch at once and returns a :class:`Change`: the new shop
tables, one result row per request (or per written row) and the rejected requests with their
reason. Nothing is written here; :func:`save_change` writes a change to a new folder.

Requests carry a unique ``seq`` giving call order. Where order matters (several requests for
one email or one order) the job resolves it with aggregates or windows keyed by that email or
order, so the batch never passes through one task.

New keys are version-4 shaped UUID texts derived from a per-run nonce and the request's
``seq`` (see :func:`ledgerline.functions.columns.derived_uuid`), so a recomputed partition
reproduces the same keys and an order and its line always agree.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.columns import derived_uuid, id_match_key, with_parsed_amount
from ledgerline.operators.narrowing import key_hashes, split
from ledgerline.operators.ordering import newest_overall, newest_per_key
from ledgerline.operators.totals import one_row_per_customer
from ledgerline.sources.schema import MONEY, REQUEST_TABLES, SHOP_TABLES
from ledgerline.sources.snapshots import write_tables
from ledgerline.sources.tables import (
    Shop,
    data_files,
    read_files,
    read_table,
    shared_dir,
    stored_path,
    table_files,
    table_path,
    write_manifest,
)


class Edit(NamedTuple):
    """Stored rows that a job updates or deletes: those whose ``column`` is among ``values``."""

    column: str
    values: DataFrame
    #: Gives the rows as they are afterwards, from any part of the table that holds all of them.
    apply: Callable[[DataFrame], DataFrame]
    #: Hashes of ``values``, if known; see :func:`ledgerline.operators.narrowing.key_hashes`.
    hashes: DataFrame | None = None


def _without(column: str, gone: DataFrame) -> Edit:
    """Delete the rows whose ``column`` is in ``gone``. Only rows that may be deleted are moved."""
    hashes = key_hashes(gone, column)

    def apply(rows: DataFrame) -> DataFrame:
        near, others = split(rows, column, hashes)
        return others.unionByName(near.join(gone, column, "left_anti"))

    return Edit(column, gone, apply, hashes)


def edited(shop: Shop, **edits: Edit) -> tuple[Shop, dict[str, Edit]]:
    """The shop after some tables' edits, and those edits by stored table name."""
    changed = {n: _conform(e.apply(getattr(shop, n)), Shop.TABLE_NAMES[n]) for n, e in edits.items()}
    return shop.replace(**changed), {Shop.TABLE_NAMES[n]: e for n, e in edits.items()}


@dataclass(frozen=True)
class Change:
    """The outcome of one batch job."""

    shop: Shop
    result: DataFrame
    rejected: DataFrame | None = None
    changed: tuple[str, ...] = field(default_factory=tuple)
    #: New rows of the changed tables, by stored name.
    added: dict[str, DataFrame] = field(default_factory=dict)
    #: What happens to stored rows, by stored name; all other rows stay.
    edits: dict[str, Edit] = field(default_factory=dict)
    #: Further tables to write beside the result.
    records: dict[str, DataFrame] = field(default_factory=dict)


def _append(shop: Shop, **rows: DataFrame) -> tuple[Shop, dict[str, DataFrame]]:
    """The shop with rows added to some tables, and those rows by stored table name."""
    rows = {n: _conform(df, Shop.TABLE_NAMES[n]) for n, df in rows.items()}
    grown = {n: _conform(getattr(shop, n), Shop.TABLE_NAMES[n]).unionByName(df) for n, df in rows.items()}
    return shop.replace(**grown), {Shop.TABLE_NAMES[n]: df for n, df in rows.items()}


def new_nonce() -> str:
    return uuid.uuid4().hex


def _conform(df: DataFrame, table: str) -> DataFrame:
    """Columns of ``df`` in the declared order and types of a shop table."""
    return df.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in SHOP_TABLES[table].schema.fields]
    )


def settled(decisions: DataFrame) -> DataFrame:
    """Materialize per-request decisions once in the shared checkpoint folder.

    Decisions are as large as the request batch, not the tables; the result, the new tables
    and the rejected rows all read them, so they are computed (with their lookups against the
    stored tables) once, and a lost executor recomputes from the checkpoint.
    """
    shared_dir(decisions.sparkSession)
    return decisions.checkpoint()


def _rejected(requests: DataFrame, reasons: DataFrame) -> DataFrame:
    """Rejected requests with all their columns and a ``reason``."""
    return requests.join(reasons.select("seq", "reason"), "seq")


def by_match_key(rows: DataFrame, key: str, *columns: str, asked: DataFrame) -> DataFrame:
    """Stored rows by ``_k``, the key that ids in requests match; of ids that differ only in case, the least.

    Only rows whose ``_k`` may be in ``asked`` are looked at. Repeated rows do no harm.
    """
    rows, _ = split(rows, id_match_key(key), key_hashes(asked, "_k"))
    least = F.min(F.struct(key, *columns)).alias("_row")
    return rows.groupBy(id_match_key(key).alias("_k")).agg(least).select("_k", "_row.*")


# --- customers ----------------------------------------------------------------------------


def email_upsert_summary(valid: DataFrame) -> DataFrame:
    """Per email: the first request (seq and time) and the last request's name and phone.

    Only ``min`` and ``max`` aggregates are used, so the summary does not depend on the order
    in which requests arrive and can be kept as streaming state as well.
    """
    return valid.groupBy("email").agg(
        F.min(F.struct("seq", "requested_at")).alias("first"),
        F.max(F.struct("seq", "name", "phone")).alias("last"),
    ).select(
        "email",
        F.col("first.seq").alias("first_seq"),
        F.col("first.requested_at").alias("first_at"),
        "last",
    )


def mark_known_emails(per_email: DataFrame, customers: DataFrame) -> DataFrame:
    """Add ``matched``: whether a stored customer already holds the email exactly."""
    known = (
        customers.filter(F.col("email").isNotNull())
        .select("email")
        .distinct()
        .withColumn("matched", F.lit(True))
    )
    return per_email.join(known, "email", "left").withColumn(
        "matched", F.coalesce("matched", F.lit(False))
    )


def customers_of_new_emails(per_email: DataFrame, nonce: str) -> DataFrame:
    """One new customer for each summarized email that nobody holds."""
    new_id = derived_uuid(nonce, F.lit("customer"), F.col("email"))
    return per_email.filter(~F.col("matched")).select(
        new_id.alias("customer_id"),
        F.col("last.name").alias("name"),
        "email",
        F.col("last.phone").alias("phone"),
        F.col("first_at").alias("created_at"),
    )


def update_known_emails(customers: DataFrame, per_email: DataFrame) -> DataFrame:
    """``customers`` with the last request's name and phone for all holders of its email."""
    updates = per_email.filter(F.col("matched")).select(
        "email", F.lit(True).alias("_hit"), F.col("last.name").alias("_name"),
        F.col("last.phone").alias("_phone"),
    )
    return customers.join(updates, "email", "left").select(
        "customer_id",
        F.when(F.col("_hit"), F.col("_name")).otherwise(F.col("name")).alias("name"),
        "email",
        F.when(F.col("_hit"), F.col("_phone")).otherwise(F.col("phone")).alias("phone"),
        "created_at",
    )


def apply_email_upserts(customers: DataFrame, per_email: DataFrame, nonce: str) -> DataFrame:
    """The customers table after the summarized upserts: holders of a known email take the
    last request's name and phone; each unknown email becomes one new customer."""
    kept = update_known_emails(customers, per_email)
    return _conform(kept.unionByName(customers_of_new_emails(per_email, nonce)), "shop_customers")


def upsert_customers(shop: Shop, requests: DataFrame, nonce: str | None = None) -> Change:
    """Insert customers by exact email, or overwrite name and phone of the holders of that email.

    Per email the request with the greatest ``seq`` decides the final name and phone (a NULL
    phone erases the stored one); ids and ``created_at`` of existing customers stay. The first
    request for an unknown email inserts a customer created at its ``requested_at``; later
    requests for that email update it.
    """
    nonce = nonce or new_nonce()
    s = shop.distinct()
    valid = requests.filter(F.col("email").isNotNull() & F.col("name").isNotNull())
    per_email = email_upsert_summary(valid)
    holders = s.customers.filter(F.col("email").isNotNull()).select("email", "customer_id")
    per_email = settled(mark_known_emails(per_email, s.customers))
    new_id = derived_uuid(nonce, F.lit("customer"), F.col("email"))
    updates = Edit("email", per_email.filter("matched").select("email"), lambda rows: update_known_emails(rows, per_email))
    updated, edits = edited(shop.replace(customers=s.customers), customers=updates)
    grown, rows = _append(updated, customers=customers_of_new_emails(per_email, nonce))

    targets = per_email.select("email", "first_seq", "matched")
    stored_targets = holders.join(targets.filter("matched").select("email"), "email")
    new_targets = targets.filter(~F.col("matched")).select("email", new_id.alias("customer_id"))
    affected = stored_targets.unionByName(new_targets)
    accepted = (
        valid.join(targets, "email")
        .join(affected, "email")
        .select(
            "seq",
            "email",
            F.when(F.col("matched") | (F.col("seq") > F.col("first_seq")), "updated")
            .otherwise("inserted")
            .alias("outcome"),
            "customer_id",
            "name",
            "phone",
        )
    )
    refused = requests.filter(F.col("email").isNull() | F.col("name").isNull())
    rejected_rows = refused.select(
        "seq",
        "email",
        F.lit("rejected").alias("outcome"),
        F.lit(None).cast("string").alias("customer_id"),
        F.lit(None).cast("string").alias("name"),
        F.lit(None).cast("string").alias("phone"),
    )
    reasons = refused.select(
        "seq",
        F.when(F.col("email").isNull(), "missing_email").otherwise("missing_name").alias("reason"),
    )
    return Change(
        shop=grown,
        added=rows,
        edits=edits,
        result=accepted.unionByName(rejected_rows),
        rejected=_rejected(requests, reasons),
        changed=("shop_customers",),
    )


def delete_customers(shop: Shop, requests: DataFrame) -> Change:
    """Delete customers by id unless any order refers to them.

    Request ids match stored ids after lower-casing. The first request for a customer without
    orders deletes it; later ones find nothing ('no_match'). A customer with orders is
    'rejected' by every request naming it and stays.
    """
    s = shop.distinct()
    taken = requests.filter(F.col("target") == "customer").select("seq", "ref")
    taken = taken.withColumn("_k", id_match_key("ref"))
    keyed = by_match_key(one_row_per_customer(shop.customers), "customer_id", "name", asked=taken)
    with_orders = shop.orders.select("customer_id").distinct().withColumn("_has_orders", F.lit(True))
    matched = (
        taken
        .join(keyed, "_k", "left")
        .join(with_orders, "customer_id", "left")
    )
    # An unmatched request has no id; its seq keeps it in a window of its own.
    first = Window.partitionBy("customer_id", F.when(F.col("customer_id").isNull(), F.col("seq"))).orderBy("seq")
    decided = settled(matched).withColumn("_nth", F.row_number().over(first)).withColumn(
        "outcome",
        F.when(F.col("customer_id").isNull(), "no_match")
        .when(F.col("_has_orders"), "rejected")
        .when(F.col("_nth") == 1, "deleted")
        .otherwise("no_match"),
    )
    result = decided.select(
        "seq",
        "ref",
        "outcome",
        F.when(F.col("outcome") != "no_match", F.col("customer_id")).alias("customer_id"),
        F.when(F.col("outcome") != "no_match", F.col("name")).alias("name"),
    )
    gone = decided.filter(F.col("outcome") == "deleted").select("customer_id")
    remaining, edits = edited(shop.replace(customers=s.customers), customers=_without("customer_id", gone))
    reasons = decided.filter(F.col("outcome") == "rejected").select(
        "seq", F.lit("has_orders").alias("reason")
    )
    return Change(
        shop=remaining,
        edits=edits,
        result=result,
        rejected=_rejected(requests, reasons),
        changed=("shop_customers",),
    )


# --- products -----------------------------------------------------------------------------


def add_products(shop: Shop, requests: DataFrame, nonce: str | None = None) -> Change:
    """Add catalogue products, refusing missing names or materials and bad or negative prices."""
    nonce = nonce or new_nonce()
    parsed = with_parsed_amount(
        requests.select("seq", "name", "material", "is_customizable", "requested_at", "base_price"),
        "base_price", "_price", "_verdict",
    ).drop("base_price")
    reason = (
        F.when(F.col("name").isNull(), "missing_name")
        .when(F.col("material").isNull(), "missing_material")
        .when(F.col("_verdict").isin("missing", "unparseable", "overflow"), F.col("_verdict"))
        .when(F.col("_price") < 0, "negative_price")
    )
    decided = settled(parsed.withColumn("reason", reason))
    ok = F.col("reason").isNull()
    result = decided.select(
        "seq",
        F.when(ok, "added").otherwise("rejected").alias("outcome"),
        F.when(ok, derived_uuid(nonce, F.lit("product"), F.col("seq"))).alias("product_id"),
        "name",
        F.when(ok, F.col("_price")).cast(MONEY).alias("base_price"),
        F.when(ok, F.coalesce("is_customizable", F.lit(True))).alias("is_customizable"),
    )
    added = (
        result.filter(F.col("outcome") == "added")
        .join(decided.select("seq", "material", F.col("requested_at").alias("created_at")), "seq")
    )
    grown, rows = _append(shop, products=added)
    return Change(
        shop=grown,
        added=rows,
        result=result,
        rejected=_rejected(requests, decided.filter(~ok)),
        changed=("shop_products",),
    )


def delete_unused_products(shop: Shop, requests: DataFrame) -> Change:
    """Delete products carrying a requested name unless an order line refers to them.

    Each such product is deleted by the first request naming it. Result rows are the deleted
    products with that request's ``seq``.
    """
    names = (
        requests.filter(F.col("target") == "product_name")
        .groupBy(F.col("ref").alias("name"))
        .agg(F.min("seq").alias("seq"))
    )
    referenced = shop.order_items.select("product_id").distinct()
    doomed = settled(
        shop.products.join(names, "name")
        .join(referenced, "product_id", "left_anti")
        .select("seq", "product_id", "name", "base_price", "material")
    )
    remaining, edits = edited(shop, products=_without("product_id", doomed.select("product_id")))
    return Change(
        shop=remaining,
        edits=edits,
        result=doomed,
        changed=("shop_products",),
    )


# --- orders -------------------------------------------------------------------------------


def _lowest_customer_per_email(s: Shop) -> DataFrame:
    return (
        s.customers.filter(F.col("email").isNotNull())
        .groupBy("email")
        .agg(F.min("customer_id").alias("customer_id"))
    )


def _lowest_product_per_name(s: Shop) -> DataFrame:
    return (
        s.products.filter(F.col("name").isNotNull())
        .groupBy(F.col("name").alias("product_name"))
        .agg(F.min(F.struct("product_id", "base_price")).alias("_p"))
        .select("product_name", "_p.product_id", "_p.base_price")
    )


def place_orders(shop: Shop, requests: DataFrame, nonce: str | None = None) -> Change:
    """Create one PENDING order with one line per valid request, at the product's current price.

    The customer is the lowest id holding the request's exact email; the product the lowest id
    carrying the exact name. Both rows of a request are written or neither.
    """
    nonce = nonce or new_nonce()
    looked_up = requests.join(_lowest_customer_per_email(shop), "email", "left").join(
        _lowest_product_per_name(shop), "product_name", "left"
    )
    reason = (
        F.when(F.col("customer_id").isNull(), "unknown_customer")
        .when(F.col("product_id").isNull(), "unknown_product")
        .when(F.col("quantity").isNull() | (F.col("quantity") <= 0), "bad_quantity")
        .when(F.col("base_price") < 0, "bad_price")
    )
    decided = settled(looked_up.withColumn("reason", reason))
    ok = F.col("reason").isNull()
    placed = decided.filter(ok).select(
        "seq",
        derived_uuid(nonce, F.lit("order"), F.col("seq")).alias("order_id"),
        derived_uuid(nonce, F.lit("order_item"), F.col("seq")).alias("order_item_id"),
        "customer_id",
        "product_id",
        "quantity",
        F.col("base_price").alias("unit_price"),
        "custom_text",
        "font",
        "color",
        F.coalesce("specs", F.lit("{}")).alias("specs"),
        F.col("requested_at").alias("order_date"),
    )
    new_orders = placed.select(
        "order_id",
        "customer_id",
        "order_date",
        F.lit("PENDING").alias("status"),
        F.lit(None).cast("string").alias("notes"),
    )
    new_items = placed.select(
        "order_item_id",
        "order_id",
        "product_id",
        "quantity",
        "unit_price",
        "custom_text",
        "font",
        "color",
        "specs",
    )
    placed_result = placed.select(
        "seq",
        F.lit("placed").alias("outcome"),
        F.lit(None).cast("string").alias("reason"),
        "order_id",
        "customer_id",
        "product_id",
        "quantity",
        "unit_price",
    )
    refused_result = decided.filter(~ok).select(
        "seq",
        F.lit("rejected").alias("outcome"),
        "reason",
        *[
            F.lit(None).cast(t).alias(c)
            for c, t in [
                ("order_id", "string"),
                ("customer_id", "string"),
                ("product_id", "string"),
                ("quantity", "int"),
                ("unit_price", "decimal(10,2)"),
            ]
        ],
    )
    grown, rows = _append(shop, orders=new_orders, order_items=new_items)
    return Change(
        shop=grown,
        added=rows,
        result=placed_result.unionByName(refused_result),
        rejected=_rejected(requests, decided.filter(~ok)),
        changed=("shop_orders", "shop_order_items"),
    )


def _newest_order_per_email(s: Shop, emails: DataFrame) -> DataFrame:
    """(email, order_id) of the newest order among all customers holding each email.

    Customers and orders are first narrowed to the requested emails, so the order scan is
    semi-joined against a batch-sized key set before the per-email maximum. Repeated rows do no harm.
    """
    holders = settled(
        s.customers.select("customer_id", "email")
        .join(emails, "email", "left_semi")
        .distinct()
    )
    orders, _ = split(s.orders.select("order_id", "customer_id", "order_date"), "customer_id", key_hashes(holders, "customer_id"))
    orders = orders.join(holders, "customer_id")
    return newest_per_key(orders, "email", ["order_date", "order_id"], ["order_id"])


def add_items_to_latest_order(shop: Shop, requests: DataFrame, nonce: str | None = None) -> Change:
    """Add one line per product carrying the requested name to the email's newest order.

    Requests with an unknown email, a customer without orders, no product of that name, or a
    missing or non-positive quantity add nothing.
    """
    nonce = nonce or new_nonce()
    s = shop.distinct()
    usable = requests.filter(
        F.col("email").isNotNull() & F.col("quantity").isNotNull() & (F.col("quantity") > 0)
    )
    target = _newest_order_per_email(shop, usable.select("email").distinct())
    products = s.products.select(
        F.col("name").alias("product_name"), "product_id", F.col("base_price").alias("unit_price")
    )
    lines = settled(usable.join(target, "email").join(products, "product_name")).select(
        "seq",
        derived_uuid(nonce, F.lit("order_item"), F.col("seq"), F.col("product_id")).alias(
            "order_item_id"
        ),
        "order_id",
        "product_id",
        "quantity",
        "unit_price",
        "custom_text",
        "font",
        "color",
        F.coalesce("specs", F.lit("{}")).alias("specs"),
    )
    grown, rows = _append(shop, order_items=lines)
    return Change(
        shop=grown,
        added=rows,
        result=lines.select("seq", "order_item_id", "order_id", "product_id", "quantity",
                            "unit_price"),
        changed=("shop_order_items",),
    )


def _status_requests(s: Shop, requests: DataFrame) -> DataFrame:
    """Status requests matched to stored orders, with each order's status before each request."""
    requests = requests.withColumn("_k", id_match_key("order_id"))
    stored = by_match_key(s.orders, "order_id", "status", "order_date", asked=requests).withColumnsRenamed(
        {"order_id": "stored_id", "status": "stored_status"})
    matched = requests.join(stored, "_k", "left")
    applied = matched.filter(F.col("new_status").isNotNull() & F.col("stored_id").isNotNull())
    w = Window.partitionBy("stored_id").orderBy("seq")
    applied = applied.withColumn(
        "old_status",
        F.when(F.row_number().over(w) == 1, F.col("stored_status")).otherwise(
            F.lag("new_status").over(w)
        ),
    )
    return matched.join(applied.select("seq", "old_status"), "seq", "left")


def applied_status_updates(shop: Shop, requests: DataFrame) -> DataFrame:
    """Status requests that take effect, in call order per order.

    Columns: seq, order_id (stored), version (1 for an order's first applied update),
    old_status, new_status, requested_at and the order's stored status and order_date.
    """
    matched = _status_requests(shop, requests)
    applied = matched.filter(F.col("new_status").isNotNull() & F.col("stored_id").isNotNull())
    w = Window.partitionBy("stored_id").orderBy("seq")
    return applied.select(
        "seq",
        F.col("stored_id").alias("order_id"),
        F.row_number().over(w).cast("int").alias("version"),
        "old_status",
        "new_status",
        "requested_at",
        "stored_status",
        "order_date",
    )


def _new_statuses(final: DataFrame) -> Edit:
    """Give orders the status that ``final`` (order_id, _final) has for them. Only rows that may change are moved."""
    hashes = key_hashes(final, "order_id")

    def apply(rows: DataFrame) -> DataFrame:
        near, others = split(rows, "order_id", hashes)
        return others.unionByName(near.join(final, "order_id", "left").withColumn(
            "status", F.coalesce("_final", "status")).drop("_final"))

    return Edit("order_id", final.select("order_id"), apply, hashes)


def update_order_status(shop: Shop, requests: DataFrame) -> Change:
    """Apply status requests in ``seq`` order; unknown orders and NULL statuses change nothing.

    Requests are grouped by the order they match, so each order's history is one small window.
    """
    decided = settled(_status_requests(shop, requests)).withColumn(
        "outcome",
        F.when(F.col("new_status").isNull(), "rejected")
        .when(F.col("stored_id").isNull(), "no_match")
        .otherwise("updated"),
    )
    result = decided.select(
        "seq",
        F.coalesce("stored_id", "order_id").alias("order_id"),
        "outcome",
        F.when(F.col("outcome") == "updated", F.col("old_status")).alias("old_status"),
        "new_status",
    )
    final = (
        decided.filter(F.col("outcome") == "updated")
        .groupBy(F.col("stored_id").alias("order_id"))
        .agg(F.max_by("new_status", "seq").alias("_final"))
    )
    updated, edits = edited(shop.distinct(notes=True), orders=_new_statuses(final))
    reasons = decided.filter(F.col("outcome") == "rejected").select(
        "seq", F.lit("missing_status").alias("reason")
    )
    return Change(
        shop=updated,
        edits=edits,
        result=result,
        rejected=_rejected(requests, reasons),
        changed=("shop_orders",),
    )


def update_latest_order(shop: Shop) -> Change:
    """Set the newest order overall (ties: greatest id) to IN_PRODUCTION, whatever its status."""
    newest = settled(newest_overall(shop.distinct().orders, ["order_date", "order_id"]).select(
        "order_id", "order_date", F.col("status").alias("old_status")
    ))
    updated, edits = edited(
        shop.distinct(notes=True), orders=_new_statuses(newest.select("order_id", F.lit("IN_PRODUCTION").alias("_final"))))
    return Change(
        shop=updated,
        edits=edits,
        result=newest.withColumn("new_status", F.lit("IN_PRODUCTION")),
        changed=("shop_orders",),
    )


def delete_orders_cascade(shop: Shop, requests: DataFrame) -> Change:
    """Delete orders by id together with all their lines and payments.

    The first request matching an order (ids compared after lower-casing) deletes it; later
    ones and unknown ids are 'no_match'. The three new tables are derived from one set of
    deleted ids, so they are consistent with each other.
    """
    taken = requests.filter(F.col("target") == "order").select("seq", "ref").withColumn("_k", id_match_key("ref"))
    matched = settled(taken.join(by_match_key(shop.orders, "order_id", asked=taken), "_k", "left"))
    first = Window.partitionBy("order_id", F.when(F.col("order_id").isNull(), F.col("seq"))).orderBy("seq")
    decided = matched.withColumn(
        "outcome",
        F.when(F.col("order_id").isNull(), "no_match")
        .when(F.row_number().over(first) == 1, "deleted")
        .otherwise("no_match"),
    )
    gone = decided.filter(F.col("outcome") == "deleted").select("order_id")
    delete = _without("order_id", gone)
    line_counts = (
        split(shop.order_items, "order_id", delete.hashes)[0].join(gone, "order_id", "left_semi")
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("lines_deleted"))
    )
    payment_counts = (
        split(shop.payments, "order_id", delete.hashes)[0].join(gone, "order_id", "left_semi").distinct()
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("payments_deleted"))
    )
    deleted = F.col("outcome") == "deleted"
    result = (
        decided.join(line_counts, "order_id", "left")
        .join(payment_counts, "order_id", "left")
        .select(
            "seq",
            "ref",
            "outcome",
            F.when(deleted, F.col("order_id")).alias("order_id"),
            F.when(deleted, F.coalesce("lines_deleted", F.lit(0))).otherwise(0).cast("bigint")
            .alias("lines_deleted"),
            F.when(deleted, F.coalesce("payments_deleted", F.lit(0))).otherwise(0).cast("bigint")
            .alias("payments_deleted"),
        )
    )
    remaining, edits = edited(shop, orders=delete, order_items=delete, payments=delete)
    return Change(
        shop=remaining,
        edits=edits,
        result=result,
        changed=("shop_orders", "shop_order_items", "shop_payments"),
    )


# --- payments -----------------------------------------------------------------------------


def _payment_change(shop: Shop, requests: DataFrame, decided: DataFrame, nonce: str) -> Change:
    """Shared tail of the two payment jobs: outcome rows, new payments and rejections."""
    recorded = F.col("outcome") == "recorded"
    values = {
        "payment_id": derived_uuid(nonce, F.lit("payment"), F.col("seq")),
        "order_id": F.col("order_id"),
        "amount": F.col("_amount"),
        "method": F.coalesce("method", F.lit("card")),
        "paid_at": F.coalesce("paid_at", "requested_at"),
    }
    result = decided.select(
        "seq", "outcome", "reason", *[F.when(recorded, c).alias(n) for n, c in values.items()]
    )
    new_payments = decided.filter(recorded).select(*[c.alias(n) for n, c in values.items()])
    grown, rows = _append(shop, payments=new_payments)
    return Change(
        shop=grown,
        added=rows,
        result=result,
        rejected=_rejected(requests, decided.filter(F.col("outcome") == "rejected")),
        changed=("shop_payments",),
    )


def record_payments(shop: Shop, requests: DataFrame, nonce: str | None = None) -> Change:
    """Append payments addressed by order id; partial, split and excess payments are accepted.

    Request ids match stored order ids after lower-casing. Unknown orders and amounts that are
    missing, unparseable, too large or not positive are rejected with that reason.
    """
    nonce = nonce or new_nonce()
    taken = requests.filter(F.col("order_id").isNotNull()).withColumn("_k", id_match_key("order_id"))
    stored = by_match_key(shop.orders, "order_id", asked=taken).withColumnRenamed("order_id", "_stored")
    matched = with_parsed_amount(
        taken.join(stored, "_k", "left"),
        "amount", "_amount", "_verdict",
    )
    decided = (
        matched.withColumn(
            "reason",
            F.when(F.col("_stored").isNull(), "unknown_order").when(
                F.col("_verdict") != "ok", F.col("_verdict")
            ),
        )
        .withColumn("outcome", F.when(F.col("reason").isNull(), "recorded").otherwise("rejected"))
        .drop("order_id")
        .withColumnRenamed("_stored", "order_id")
    )
    return _payment_change(shop, requests, settled(decided), nonce)


def pay_latest_order(shop: Shop, requests: DataFrame, nonce: str | None = None) -> Change:
    """Append a payment to the newest order of the customers holding the request's email.

    Requests whose email holds no order are 'skipped'; bad amounts are 'rejected'.
    """
    nonce = nonce or new_nonce()
    taken = requests.filter(F.col("order_id").isNull() & F.col("email").isNotNull()).drop(
        "order_id"
    )
    target = _newest_order_per_email(shop, taken.select("email").distinct())
    decided = (
        with_parsed_amount(taken.join(target, "email", "left"), "amount", "_amount", "_verdict")
        .withColumn(
            "outcome",
            F.when(F.col("order_id").isNull(), "skipped")
            .when(F.col("_verdict") != "ok", "rejected")
            .otherwise("recorded"),
        )
        .withColumn("reason", F.when(F.col("outcome") == "rejected", F.col("_verdict")))
    )
    return _payment_change(shop, requests, settled(decided), nonce)


def _rewritten(spark, base: str, name: str, edit: Edit) -> tuple[DataFrame | None, list[str]]:
    """The edited rows of those files that hold rows to edit (None if there are none), and all other files.

    Only the edited column is read to find the files.
    """
    table = read_table(spark, base, name)
    rows = table.select(edit.column, F.col("_metadata.file_path").alias("_file"))
    near, _ = split(rows, edit.column, edit.hashes)
    found = near.join(edit.values.distinct(), edit.column, "left_semi").select("_file").distinct().collect()
    touched = {stored_path(row["_file"]) for row in found}
    if not touched:
        return None, data_files(table)
    rows = edit.apply(read_files(spark, name, sorted(touched)))
    return _conform(rows, name), [path for path in data_files(table) if path not in touched]


def save_change(spark, change: Change, folder: str, keep_valid: bool = True,
                base: str | None = None) -> None:
    """Write a change's tables, result and rejected requests under a new ``folder``.

    With ``base``, the folder that the change was made from, ``folder`` reads as a whole shop: new
    rows are written, files that hold updated or deleted rows are written anew, and all other files
    are listed as they are. So what is written follows the size of the change, the more so if the
    tables are laid out by key. Without ``base`` only the changed tables are there, each in full. With
    ``keep_valid=False`` a batch holding any rejected request is refused as a whole, as a database
    statement failing a constraint would be; by default the valid requests are kept and the rejected
    ones are written beside them with their reason.
    """
    if not keep_valid and change.rejected is not None and not change.rejected.isEmpty():
        raise ValueError("the batch holds rejected requests")
    tables = {name: change.shop.table(name) for name in change.changed}
    if base is not None:
        files = {name: table_files(spark, base, name) for name in (*SHOP_TABLES, *REQUEST_TABLES)}
        for name in change.changed:
            rows = change.added.get(name)
            if name in change.edits:
                edited, files[name] = _rewritten(spark, base, name, change.edits[name])
                if edited is not None:
                    rows = edited if rows is None else edited.unionByName(rows)
            tables[name] = rows
            if rows is not None:
                files[name] = [*files[name], table_path(folder, name)]
        write_manifest(spark, folder, files)
    write_tables(spark, folder, tables | change.records | {"result": change.result, "rejected": change.rejected})

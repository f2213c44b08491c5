"""Declared shape of the shop: column types, keys, required columns, value rules and references.

The rules are data so that the integrity checks, the ingest job and the change jobs all read
the same declaration instead of repeating it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
# Wide decimal used for every summed money column in report outputs.
MONEY_SUM = T.DecimalType(38, 2)

CUSTOMERS = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

PRODUCTS = T.StructType(
    [
        T.StructField("product_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("base_price", MONEY),
        T.StructField("material", T.StringType()),
        T.StructField("is_customizable", T.BooleanType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

ORDERS = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("order_date", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("notes", T.StringType()),
    ]
)

ORDER_ITEMS = T.StructType(
    [
        T.StructField("order_item_id", T.StringType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", MONEY),
        T.StructField("custom_text", T.StringType()),
        T.StructField("font", T.StringType()),
        T.StructField("color", T.StringType()),
        T.StructField("specs", T.StringType()),
    ]
)

PAYMENTS = T.StructType(
    [
        T.StructField("payment_id", T.StringType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("amount", MONEY),
        T.StructField("method", T.StringType()),
        T.StructField("paid_at", T.TimestampType()),
    ]
)

CUSTOMER_UPSERTS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

PRODUCT_ADDITIONS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("base_price", T.StringType()),
        T.StructField("material", T.StringType()),
        T.StructField("is_customizable", T.BooleanType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

ORDER_REQUESTS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("email", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("custom_text", T.StringType()),
        T.StructField("font", T.StringType()),
        T.StructField("color", T.StringType()),
        T.StructField("specs", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

PAYMENT_REQUESTS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("amount", T.StringType()),
        T.StructField("method", T.StringType()),
        T.StructField("paid_at", T.TimestampType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

STATUS_UPDATES = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("new_status", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

DELETE_REQUESTS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("target", T.StringType()),
        T.StructField("ref", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)


@dataclass(frozen=True)
class TableSpec:
    """One shop table: its stored name, schema, key column and declared rules."""

    name: str
    schema: T.StructType
    key: str
    required: tuple[str, ...]
    # (rule name, column, SQL predicate that must hold when the column is not NULL)
    ranges: tuple[tuple[str, str, str], ...] = ()
    # (child column, parent table name, parent key column)
    references: tuple[tuple[str, str, str], ...] = ()
    # further columns that must be unique besides the key
    unique: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


SHOP_TABLES: dict[str, TableSpec] = {
    "shop_customers": TableSpec(
        "shop_customers",
        CUSTOMERS,
        "customer_id",
        required=("name", "email", "created_at"),
        unique=("email",),
    ),
    "shop_products": TableSpec(
        "shop_products",
        PRODUCTS,
        "product_id",
        required=("name", "base_price", "material", "is_customizable", "created_at"),
        ranges=(("base_price>=0", "base_price", "base_price >= 0"),),
    ),
    "shop_orders": TableSpec(
        "shop_orders",
        ORDERS,
        "order_id",
        required=("customer_id", "order_date", "status"),
        references=(("customer_id", "shop_customers", "customer_id"),),
    ),
    "shop_order_items": TableSpec(
        "shop_order_items",
        ORDER_ITEMS,
        "order_item_id",
        required=("order_id", "product_id", "quantity", "unit_price"),
        ranges=(
            ("quantity>0", "quantity", "quantity > 0"),
            ("unit_price>=0", "unit_price", "unit_price >= 0"),
        ),
        references=(
            ("order_id", "shop_orders", "order_id"),
            ("product_id", "shop_products", "product_id"),
        ),
    ),
    "shop_payments": TableSpec(
        "shop_payments",
        PAYMENTS,
        "payment_id",
        required=("order_id", "amount", "method", "paid_at"),
        ranges=(("amount>0", "amount", "amount > 0"),),
        references=(("order_id", "shop_orders", "order_id"),),
    ),
}

REQUEST_TABLES: dict[str, T.StructType] = {
    "customer_upserts": CUSTOMER_UPSERTS,
    "product_additions": PRODUCT_ADDITIONS,
    "order_requests": ORDER_REQUESTS,
    "payment_requests": PAYMENT_REQUESTS,
    "status_updates": STATUS_UPDATES,
    "delete_requests": DELETE_REQUESTS,
}

# Statuses that make an order "open"; compared exactly, so 'pending' or ' PENDING' are not open.
OPEN_STATUSES = ("PENDING", "IN_PRODUCTION")
CANCELLED = "CANCELLED"

"""Reading and writing the shop tables.

The shop is five Parquet tables plus six request batches, each stored as ``<root>/<name>.parquet``.
Every read applies the declared schema, so a file with drifting types fails loudly instead of
changing a report's arithmetic.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, fields
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from ledgerline.sources.schema import REQUEST_TABLES, SHOP_TABLES


#: Lists the files of each table in a folder whose tables lie in several folders.
MANIFEST = "manifest.json"


def use_utc(spark: SparkSession) -> None:
    """Calendar months and days are UTC months and days; pin the session time zone."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def path_exists(spark: SparkSession, path: str) -> bool:
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(at))


def is_folder(spark: SparkSession, path: str) -> bool:
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(store.exists(at) and store.getFileStatus(at).isDirectory())


def write_manifest(spark: SparkSession, root: str, files: dict[str, list[str]]) -> None:
    """State which files or folders make up each table read from ``root``, as one plain file."""
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{MANIFEST}")
    stream = at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(at, True)
    try:
        stream.write(bytearray(json.dumps(files, indent=1).encode()))
    finally:
        stream.close()


def table_files(spark: SparkSession, root: str, name: str) -> list[str]:
    """The files or folders of a table: those in the manifest if ``root`` has one."""
    manifest = f"{root.rstrip('/')}/{MANIFEST}"
    if path_exists(spark, manifest):
        jvm = spark.sparkContext._jvm
        at = jvm.org.apache.hadoop.fs.Path(manifest)
        stream = at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(at)
        try:
            files = json.loads(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()
        if name in files:
            return files[name]
    return [table_path(root, name)]


def stored_path(uri: str) -> str:
    """A file's path from its URI. Spark writes those of local files with one slash or with three."""
    return unquote(uri).replace("file:///", "file:/", 1)


def data_files(table: DataFrame) -> list[str]:
    """The single files that a stored table consists of."""
    return [stored_path(uri) for uri in table.inputFiles()]


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one shop table or request batch with its declared schema."""
    return read_files(spark, name, table_files(spark, root, name))


def read_files(spark: SparkSession, name: str, files: list[str]) -> DataFrame:
    """Some files of a shop table or request batch, with its declared schema."""
    use_utc(spark)
    schema = SHOP_TABLES[name].schema if name in SHOP_TABLES else REQUEST_TABLES[name]
    return spark.read.schema(schema).parquet(*files)


@dataclass(frozen=True)
class Shop:
    """The five shop tables as DataFrames.

    ``Shop`` is a value: change jobs return a new ``Shop`` rather than mutating this one.
    """

    customers: DataFrame
    products: DataFrame
    orders: DataFrame
    order_items: DataFrame
    payments: DataFrame

    TABLE_NAMES = {
        "customers": "shop_customers",
        "products": "shop_products",
        "orders": "shop_orders",
        "order_items": "shop_order_items",
        "payments": "shop_payments",
    }

    def items(self) -> list[tuple[str, DataFrame]]:
        """(stored table name, frame) pairs in declaration order."""
        return [(self.TABLE_NAMES[f.name], getattr(self, f.name)) for f in fields(self)]

    def table(self, stored_name: str) -> DataFrame:
        for name, df in self.items():
            if name == stored_name:
                return df
        raise KeyError(stored_name)

    def replace(self, **frames: DataFrame) -> "Shop":
        values = {f.name: getattr(self, f.name) for f in fields(self)}
        values.update(frames)
        return Shop(**values)

    def where(self, **conditions) -> "Shop":
        """Filter tables by name (``orders=cond``) before any deduplication.

        Rows sharing a key are copies, so a filter on any column keeps or drops all copies of
        a row together; applied first, the filter reaches the Parquet scan instead of waiting
        above the deduplicating shuffle.
        """
        return self.replace(**{n: getattr(self, n).filter(c) for n, c in conditions.items()})

    def distinct(self, notes: bool = False, lines: bool = False) -> "Shop":
        """Collapse identically repeated rows (customers, orders and payments may repeat).

        Each table is shuffled once by the key its consumers group or join on, and whole-row
        duplicates are removed inside each partition: copies of a row share that key, so they
        meet in one partition. The result keeps that partitioning, so a following aggregate
        or join on the same key adds no exchange; payments are partitioned by ``order_id``
        because every payment total is per order. Whole-row ``distinct`` is a hash aggregate
        on the row (no sort), and filters on any column still reach the scan.
        Products and order lines have unique keys and are returned as they are unless ``lines``.
        Whole-row comparison needs every column, so the orders' free text is left out unless ``notes``.
        """
        orders = self.orders if notes else self.orders.drop("notes")
        return self.replace(
            customers=self.customers.repartition("customer_id").distinct(),
            orders=orders.repartition("order_id").distinct(),
            payments=self.payments.repartition("order_id").distinct(),
            order_items=self.order_items.repartition("order_id").distinct() if lines else self.order_items,
            products=self.products.distinct() if lines else self.products,
        )


def read_shop(spark: SparkSession, root: str) -> Shop:
    """Read the five shop tables stored under ``root``, as stored (repeats included)."""
    return Shop(
        customers=read_table(spark, root, "shop_customers"),
        products=read_table(spark, root, "shop_products"),
        orders=read_table(spark, root, "shop_orders"),
        order_items=read_table(spark, root, "shop_order_items"),
        payments=read_table(spark, root, "shop_payments"),
    )


def read_requests(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one request batch (customer_upserts, order_requests, ...)."""
    return read_table(spark, root, name)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for intermediate and output tables.

    This is ``spark.checkpoint.dir`` when the cluster names one. A session on this machine alone
    may leave it unset: then a folder inside its warehouse is used and registered as the
    checkpoint folder, so ``checkpoint()`` writes there too. On a cluster that is an error.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    fallback = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_ledgerline"
    spark.sparkContext.setCheckpointDir(f"{fallback}/checkpoints")
    return fallback


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/ledgerline/{job}-{uuid.uuid4().hex}"

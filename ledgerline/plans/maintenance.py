"""Jobs that rewrite whole tables: clean ingest, batch application of requests, clustering.

All of them write to a folder they are given and never touch their input. Each writes its
tables first and a ``_COMMITTED`` marker last (see :mod:`ledgerline.sources.snapshots`), so a
stopped run is simply run again: a committed folder is reused, an uncommitted one is
rewritten from scratch.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.narrowing import distinct_rows, key_hashes, repeated_keys, split
from ledgerline.operators.totals import one_row_per_customer, order_balance_rows
from ledgerline.plans import changes
from ledgerline.sources.schema import MONEY_SUM, REQUEST_TABLES, SHOP_TABLES
from ledgerline.sources.snapshots import commit, is_committed, write_table, write_tables
from ledgerline.sources.tables import (
    Shop,
    data_files,
    read_requests,
    read_shop,
    read_table,
    table_files,
    table_path,
    write_manifest,
)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# Parents before children, so references are checked against rows already kept.
LOAD_ORDER = ["shop_customers", "shop_products", "shop_orders", "shop_order_items", "shop_payments"]


def _row_rules(name: str) -> list[Column]:
    """The declared rules that a row breaks or keeps by itself: each gives its name or NULL."""
    spec = SHOP_TABLES[name]
    return [F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")) for c in spec.required] + [
        F.when(F.col(column).isNotNull() & ~F.expr(predicate), F.lit(rule)) for rule, column, predicate in spec.ranges]


def _orphans(raw: DataFrame, name: str, parents: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Per reference of a table, its values that no kept parent has. Only the ids are moved."""
    found = {}
    for column, parent, parent_key in SHOP_TABLES[name].references:
        keys = parents[parent].select(F.col(parent_key).alias(column))
        found[column] = changes.settled(raw.select(column).dropna().distinct().join(keys, column, "left_anti"))
    return found


def _suspects(raw: DataFrame, name: str, orphans: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """The rows that may be repeated or break a rule, and all others, which are distinct and sound.

    Rows that share a key or another unique value are all among the suspects, so these can be judged alone.
    """
    spec = SHOP_TABLES[name]
    hashes = [(c, repeated_keys(raw, c)) for c in (spec.key, *spec.unique)]
    hashes += [(c, key_hashes(values, c)) for c, values in orphans.items()]
    broken = F.coalesce(*_row_rules(name)).isNotNull()
    suspects, sound = [raw.filter(broken)], raw.filter(~broken)
    for column, found in hashes:
        caught, sound = split(sound, column, found)
        suspects.append(caught)
    return _union(suspects), sound


def _first_failed_rule(df: DataFrame, name: str, orphans: dict[str, DataFrame]) -> DataFrame:
    """Add ``rule``: the first declared rule the row breaks, or NULL.

    ``df`` holds distinct rows. Keys (and customer emails) on two or more distinct rows are
    refused on all of those rows.
    """
    spec = SHOP_TABLES[name]
    checks = _row_rules(name)
    for column in (spec.key, *spec.unique):
        counts = (
            df.filter(F.col(column).isNotNull())
            .groupBy(column)
            .agg(F.count(F.lit(1)).alias(f"_n_{column}"))
        )
        df = df.join(counts, column, "left")
        checks.append(F.when(F.col(f"_n_{column}") >= 2, F.lit(f"unique:{column}")))
    for column, parent, _ in spec.references:
        flag = f"_lacks_{column}"
        df = df.join(orphans[column].withColumn(flag, F.lit(True)), column, "left")
        checks.append(F.when(F.col(flag), F.lit(f"fk:{column}->{parent}")))
    return df.withColumn("rule", F.coalesce(*checks))


def load_shop_tables(spark: SparkSession, raw_root: str, out_root: str) -> DataFrame:
    """Ingest the five raw extracts into clean tables plus a quarantine, with counts per table.

    Written under ``out_root``: the five clean tables, ``quarantine`` (rejected rows as JSON
    text with their table and first failed rule) and ``load_summary``. Most rows are sound and
    go from file to file; only suspects are compared with each other.
    """
    summary_path = table_path(out_root, "load_summary")
    if is_committed(spark, out_root):
        return spark.read.parquet(summary_path)
    kept: dict[str, DataFrame] = {}
    quarantined, summaries = [], []
    for name in LOAD_ORDER:
        spec = SHOP_TABLES[name]
        raw = read_table(spark, raw_root, name)
        orphans = _orphans(raw, name, kept)
        suspects, sound = _suspects(raw, name, orphans)
        counted = suspects.groupBy(*spec.columns).agg(F.count(F.lit(1)).alias("_copies"))
        judged = _first_failed_rule(counted, name, orphans).select(*spec.columns, "_copies", "rule")
        staged = table_path(out_root, f"_staged_{name}")
        write_table(judged, staged)
        judged = spark.read.parquet(staged)
        write_table(sound.unionByName(judged.filter(F.col("rule").isNull()).select(*spec.columns)), table_path(out_root, name))
        kept[name] = spark.read.parquet(table_path(out_root, name))
        quarantined.append(
            judged.filter(F.col("rule").isNotNull()).select(
                F.lit(name).alias("table_name"),
                "rule",
                F.col(spec.key).alias("row_key"),
                F.to_json(F.struct(*spec.columns)).alias("row"),
            )
        )
        found = judged.agg(
            F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)).alias("repeated"),
            F.count("rule").alias("rejected"),
        ).first()
        written = kept[name].count()
        summaries.append((name, found["repeated"] + found["rejected"] + written, found["repeated"], found["rejected"], written))
    write_table(_union(quarantined), table_path(out_root, "quarantine"))
    columns = "table_name string, rows_read bigint, repeated bigint, rejected bigint, written bigint"
    write_table(spark.createDataFrame(summaries, columns), summary_path)
    commit(spark, out_root)
    return spark.read.parquet(summary_path)


# --- applying all request batches ---------------------------------------------------------

STAGES = [
    ("add_products", "product_additions"),
    ("upsert_customers", "customer_upserts"),
    ("place_orders", "order_requests"),
    ("update_order_status", "status_updates"),
    ("record_payments", "payment_requests"),
    ("pay_latest_order", "payment_requests"),
    ("delete_orders_cascade", "delete_requests"),
    ("delete_unused_products", "delete_requests"),
    ("delete_customers", "delete_requests"),
]

_NONCE_TABLE = "run_nonce"


def _run_nonce(spark: SparkSession, out_root: str) -> str:
    """The run's key nonce, stored once so a resumed run derives the same new keys."""
    path = table_path(out_root, _NONCE_TABLE)
    folder = f"{out_root.rstrip('/')}/_nonce"
    if not is_committed(spark, folder):
        spark.createDataFrame([(changes.new_nonce(),)], "nonce string").write.mode(
            "overwrite"
        ).parquet(path)
        commit(spark, folder)
    return spark.read.parquet(path).first()["nonce"]


def _stage_change(stage: str, shop: Shop, requests: DataFrame, nonce: str) -> changes.Change:
    job = getattr(changes, stage)
    if stage in ("add_products", "upsert_customers", "place_orders", "record_payments",
                 "pay_latest_order"):
        return job(shop, requests, nonce=f"{nonce}:{stage}")
    return job(shop, requests)


def _stage_folder(out_root: str, number: int) -> str:
    return f"{out_root.rstrip('/')}/stages/{number:02d}_{STAGES[number][0]}"


def batch_states(out_root: str) -> tuple[str, str]:
    """The folders of the shop before and after the batches applied in ``out_root``.

    Files that no stage changed are listed by both.
    """
    return f"{out_root.rstrip('/')}/stages/base", _stage_folder(out_root, len(STAGES) - 1)


def apply_change_batches(spark: SparkSession, root: str, out_root: str) -> DataFrame:
    """Apply the six request batches in a fixed order and write a new consistent snapshot.

    The given tables are deduplicated once into ``out_root/stages/base``. Each stage then writes
    its result, its rejected requests and what it changed: only the new rows where a table just
    grows. Each stage reads the folder of the one before, so its plan is short, and a restart
    resumes after the last committed stage. The final snapshot is ``out_root/snapshot``, written
    and committed only after every stage succeeded.
    """
    summary_path = table_path(out_root, "batch_summary")
    if is_committed(spark, out_root):
        return spark.read.parquet(summary_path)
    nonce = _run_nonce(spark, out_root)
    base = current = batch_states(out_root)[0]
    if not is_committed(spark, base):
        given = dict(read_shop(spark, root).items())
        for name in ("shop_customers", "shop_orders", "shop_payments"):  # the tables whose rows may repeat
            given[name] = distinct_rows(given[name], SHOP_TABLES[name].key)
        write_tables(spark, base, given)
    for i, (stage, batch) in enumerate(STAGES):
        folder = _stage_folder(out_root, i)
        if not is_committed(spark, folder):
            change = _stage_change(stage, read_shop(spark, current), read_requests(spark, root, batch), nonce)
            changes.save_change(spark, change, folder, base=current)
        current = folder
    snapshot = f"{out_root.rstrip('/')}/snapshot"
    if not is_committed(spark, snapshot):
        write_tables(spark, snapshot, dict(read_shop(spark, current).items()))
    before = dict(read_shop(spark, base).items())
    rows = [(name, before[name].count(), df.count()) for name, df in read_shop(spark, snapshot).items()]
    summary = spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_after bigint")
    summary.write.mode("overwrite").parquet(summary_path)
    commit(spark, out_root)
    return spark.read.parquet(summary_path)


# --- the whole flow from customer to payment ----------------------------------------------


def order_to_cash_flow(spark: SparkSession, root: str, out_root: str, amount: str = "30.00",
                       method: str = "cash") -> DataFrame:
    """Upsert customers, place orders, start their production and book a first payment on each.

    Each of the four steps reads the shop that the one before left and commits its own folder in
    ``out_root/stages``, with its rejected requests. A stopped flow goes on after the last committed
    step, with the same new keys, so no request is applied twice. In the end ``out_root`` reads as
    the whole shop. Returns one row per placed request with what the order owes.
    """
    if is_committed(spark, out_root):
        return spark.read.parquet(table_path(out_root, "result"))
    nonce = _run_nonce(spark, out_root)

    def step(name: str, base: str, job: Callable[[Shop], changes.Change]) -> str:
        folder = f"{out_root.rstrip('/')}/stages/{name}"
        if not is_committed(spark, folder):
            changes.save_change(spark, job(read_shop(spark, base)), folder, base=base)
        return folder

    requests = read_requests(spark, root, "order_requests")
    upserted = step("1_upsert_customers", root, lambda shop: changes.upsert_customers(
        shop, read_requests(spark, root, "customer_upserts"), nonce=f"{nonce}:upsert_customers"))
    ordered = step("2_place_orders", upserted, lambda shop: changes.place_orders(
        shop, requests, nonce=f"{nonce}:place_orders"))
    placed = spark.read.parquet(table_path(ordered, "result")).filter("outcome = 'placed'").select(
        "seq", "order_id").join(requests.select("seq", "requested_at"), "seq")
    started = step("3_start_production", ordered, lambda shop: changes.update_order_status(
        shop, placed.withColumn("new_status", F.lit("IN_PRODUCTION"))))
    payments = placed.withColumns({"amount": F.lit(amount), "method": F.lit(method), "paid_at": F.col("requested_at")})
    paid = step("4_first_payment", started, lambda shop: changes.record_payments(
        shop, payments, nonce=f"{nonce}:record_payments"))

    shop = read_shop(spark, paid).distinct()
    orders = shop.orders.join(placed.select("seq", "order_id"), "order_id")
    balances = order_balance_rows(shop.replace(orders=orders.drop("seq")), restrict=True)
    customers = one_row_per_customer(shop.customers).select("customer_id", "email", "name")
    result = balances.join(placed.select("seq", "order_id"), "order_id").join(customers, "customer_id", "left").select(
        "seq", "order_id", "email", "name", "status", "order_total", "paid_total",
        (F.col("order_total") - F.col("paid_total")).cast(MONEY_SUM).alias("balance"))
    write_manifest(spark, out_root, {name: table_files(spark, paid, name) for name in (*SHOP_TABLES, *REQUEST_TABLES)})
    write_tables(spark, out_root, {"result": result})
    return spark.read.parquet(table_path(out_root, "result"))


# --- clustered layout ---------------------------------------------------------------------

LAYOUT = {
    "shop_customers": ["customer_id"],
    "shop_products": ["product_id"],
    "shop_orders": ["customer_id", "order_date"],
    "shop_order_items": ["order_id"],
    "shop_payments": ["order_id"],
}


def cluster_shop_tables(spark: SparkSession, root: str, out_root: str,
                        partitions: int | None = None) -> DataFrame:
    """Rewrite the tables range-partitioned and sorted by their access keys, content unchanged.

    Range partitioning on (customer_id, order_date) splits even the largest customer's orders
    across files by date, and sorting within files gives Parquet row groups tight min/max
    statistics, so a lookup by customer, order or product skips most files and row groups.
    """
    if not is_committed(spark, out_root):
        tables = {}
        for name, cols in LAYOUT.items():
            df = read_table(spark, root, name)
            laid = df.repartitionByRange(partitions, *cols) if partitions else df.repartitionByRange(*cols)
            tables[name] = laid.sortWithinPartitions(*cols)
        write_tables(spark, out_root, tables)
    rows = [(name, read_table(spark, out_root, name).count()) for name in LAYOUT]
    return spark.createDataFrame(rows, "table_name string, rows bigint")


# --- fewer files --------------------------------------------------------------------------


def _sizes(spark: SparkSession, files: list[str]) -> list[int]:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    configuration = spark.sparkContext._jsc.hadoopConfiguration()
    return [path(f).getFileSystem(configuration).getFileStatus(path(f)).getLen() for f in files]


def compact_shop(spark: SparkSession, root: str, out_root: str, target_mb: float = 128) -> DataFrame:
    """Rewrite the shop in ``root`` as few files of about ``target_mb``, with equal content.

    Every change job adds files, and a long chain of them makes reading slow. Rows are laid out by
    access key, as in :func:`cluster_shop_tables`. ``root`` and the request batches stay where they
    are. Returns per table its distinct rows and its number of files before and after.
    """
    target = target_mb * 2**20
    before = dict(read_shop(spark, root).items())
    if not is_committed(spark, out_root):
        files = {name: table_files(spark, root, name) for name in REQUEST_TABLES}
        for name, table in before.items():
            size = sum(_sizes(spark, data_files(table)))
            # Rows can take more or less room in their new order. Then the real size decides.
            for attempt in range(2):
                parts = max(1, round(size / target))
                path = f"{out_root.rstrip('/')}/{name}-{attempt}"
                by = [*LAYOUT[name], SHOP_TABLES[name].key]
                table.repartitionByRange(parts, *by).sortWithinPartitions(*by).write.mode("overwrite").parquet(path)
                found = _sizes(spark, data_files(spark.read.parquet(path)))
                size = sum(found)
                if max(found) <= 2 * target and sum(x < target / 2 for x in found) <= 1:
                    break
            files[name] = [path]
        write_manifest(spark, out_root, files)
        commit(spark, out_root)
    after = dict(read_shop(spark, out_root).items())
    rows = [(name, table.distinct().count(), len(data_files(before[name])), len(data_files(table)))
            for name, table in after.items()]
    return spark.createDataFrame(rows, "table_name string, rows bigint, files_before bigint, files_after bigint")


def record_monthly_payments(spark: SparkSession, root: str, out_root: str) -> str:
    """Record the payment requests month by month, each on the shop that the month before left.

    Returns the folder of the last shop. A stopped run goes on after the last month recorded.
    """
    requests = read_requests(spark, root, "payment_requests")
    month = F.date_format("requested_at", "yyyy-MM")
    nonce, current = _run_nonce(spark, out_root), root
    for (name,) in sorted(requests.select(month).distinct().collect()):
        folder = f"{out_root.rstrip('/')}/{name}"
        if not is_committed(spark, folder):
            change = changes.record_payments(read_shop(spark, current), requests.filter(month == name), nonce=f"{nonce}:{name}")
            changes.save_change(spark, change, folder, base=current)
        current = folder
    return current


# --- tables that join without moving rows -------------------------------------------------

BY_ORDER = ("shop_orders", "shop_order_items", "shop_payments")


def bucket_by_order(spark: SparkSession, root: str, out_root: str, buckets: int) -> None:
    """Write orders, lines and payments in equal buckets of order_id, each sorted by it.

    Joins and totals per order then read matching buckets together, without a shuffle; see
    :func:`read_buckets`. At scale, choose as many buckets as the largest table has blocks.
    """
    for name in BY_ORDER:
        # The same hash that the tables are declared with, so each bucket is one file.
        read_table(spark, root, name).repartition(buckets, "order_id").write.bucketBy(buckets, "order_id").sortBy(
            "order_id").option("path", table_path(out_root, name)).saveAsTable(f"written_{uuid.uuid4().hex}")
    commit(spark, out_root)


def read_buckets(spark: SparkSession, root: str, buckets: int) -> dict[str, DataFrame]:
    """The tables that :func:`bucket_by_order` wrote to ``root`` with this number of buckets."""
    found = {}
    for name in BY_ORDER:
        table = f"{name}_{uuid.uuid4().hex}"
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SHOP_TABLES[name].schema)
        spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet CLUSTERED BY (order_id) SORTED BY (order_id) "
                  f"INTO {int(buckets)} BUCKETS LOCATION :path", args={"path": table_path(root, name)})
        found[name] = spark.table(table)
    return found

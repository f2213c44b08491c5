"""What other systems take over from the shop: lines to load, and changes to follow."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.operators.narrowing import hashes_of, split
from ledgerline.plans import maintenance
from ledgerline.plans.parsing import with_specs_fields
from ledgerline.sources.schema import SHOP_TABLES
from ledgerline.sources.snapshots import commit, is_committed
from ledgerline.sources.tables import data_files, read_files, read_table, table_path

# --- lines for a relational database ------------------------------------------------------

#: How characters that end a field or a line are written inside text, the backslash first.
ESCAPES = {"\\": "\\\\", "\t": "\\t", "\n": "\\n", "\r": "\\r"}

BAD_SPECS = "json:specs"


def _field(field: T.StructField) -> Column:
    c = F.col(field.name)
    if isinstance(field.dataType, T.TimestampType):
        text = F.concat(F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS"), F.lit("+00"))
    elif isinstance(field.dataType, T.BooleanType):
        text = F.when(c, "t").when(~c, "f")
    elif isinstance(field.dataType, T.StringType):
        text = reduce(lambda t, e: F.replace(t, F.lit(e[0]), F.lit(e[1])), ESCAPES.items(), c)
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit("\\N"))


def load_lines(rows: DataFrame, name: str) -> DataFrame:
    """One text line per row of a shop table, as PostgreSQL's ``COPY ... FROM`` reads it.

    Columns stand in their declared order between tabs. Times are UTC.
    """
    spec = SHOP_TABLES[name]
    return rows.select(F.lit(name.removeprefix("shop_")).alias("table_name"), F.col(spec.key).alias("row_key"),
                       F.concat_ws("\t", *[_field(f) for f in spec.schema]).alias("line"))


def export_database_load(spark: SparkSession, root: str, out_root: str) -> DataFrame:
    """Write the clean shop as text files that its database loads without breaking a declared rule.

    ``out_root`` gets one folder of text files per table, named like the database's table. Load parents
    first: customers, products, orders, order_items, payments. ``rejected`` holds all rows left out
    with the first rule they break; order lines whose specs aren't one JSON object are among them,
    because the database keeps specs as JSON. A stopped export is simply run again.
    """
    clean = f"{out_root.rstrip('/')}/clean"
    maintenance.load_shop_tables(spark, root, clean)
    tables = {name: read_table(spark, clean, name) for name in maintenance.LOAD_ORDER}
    lines = with_specs_fields(tables["shop_order_items"])
    bad = ~F.coalesce("specs_valid", F.lit(True))
    tables["shop_order_items"] = lines.filter(~bad)
    exported = {name: load_lines(rows, name) for name, rows in tables.items()}
    if not is_committed(spark, out_root):
        spec = SHOP_TABLES["shop_order_items"]
        refused = lines.filter(bad).select(
            F.lit(spec.name).alias("table_name"), F.lit(BAD_SPECS).alias("rule"), F.col(spec.key).alias("row_key"),
            F.to_json(F.struct(*spec.columns)).alias("row"))
        spark.read.parquet(table_path(clean, "quarantine")).unionByName(refused).write.mode("overwrite").parquet(
            table_path(out_root, "rejected"))
        for name, rows in exported.items():
            rows.select("line").write.mode("overwrite").text(f"{out_root.rstrip('/')}/{name.removeprefix('shop_')}")
        commit(spark, out_root)
    return reduce(DataFrame.unionByName, exported.values())


# --- changes between two states of the shop -----------------------------------------------


def changed_rows(spark: SparkSession, old_root: str, new_root: str, name: str) -> DataFrame:
    """The rows of a shop table that differ between two folders, one per key.

    ``change`` is 'inserted', 'updated' or 'deleted', ``changed_columns`` names what an update changed,
    and ``row`` is the whole new row. Files that both folders list hold nothing new and aren't read, so
    the work follows the change rather than the table. Equal rows count once; should different rows
    share a key, the greatest of them stands for it. Of the rows in the other files, only a digest is
    compared first, and whole rows are moved only where it differs.
    """
    spec = SHOP_TABLES[name]
    old, new = (set(data_files(read_table(spark, root, name))) for root in (old_root, new_root))

    def stored(files: set[str]) -> DataFrame:
        return read_files(spark, name, sorted(files)) if files else spark.createDataFrame([], spec.schema)

    def digests(files: set[str], is_new: bool) -> DataFrame:
        # Hashes pass over NULLs, so where they stand is hashed too. Two hashes make 96 bits.
        whole = [*spec.columns, *[F.col(c).isNull() for c in spec.columns]]
        return stored(files).select(F.xxhash64(spec.key).alias("_key"), F.xxhash64(*whole).alias("_long"),
                                    F.hash(*whole).alias("_short"), F.lit(is_new).alias("_new"))

    one_sided = digests(old - new, False).unionByName(digests(new - old, True)).groupBy("_key", "_long", "_short").agg(
        F.min("_new").alias("_all_new"), F.max("_new").alias("_any_new")).filter("_all_new = _any_new")
    hashes = hashes_of(one_sided, "_key")

    def side(files: set[str], is_new: bool) -> DataFrame:
        rows, _ = split(stored(files), spec.key, hashes)
        return rows.select(F.col(spec.key).alias("row_key"), F.lit(is_new).alias("is_new"), F.struct(*spec.columns).alias("row"))

    both = side(old - new, False).unionByName(side(new - old, True)).groupBy("row_key").agg(
        F.max(F.when(~F.col("is_new"), F.col("row"))).alias("before"),
        F.max(F.when(F.col("is_new"), F.col("row"))).alias("row"))
    differing = F.array_compact(F.array(*[
        F.when(~F.col(f"before.{c}").eqNullSafe(F.col(f"row.{c}")), F.lit(c)) for c in spec.columns]))
    change = F.when(F.col("before").isNull(), "inserted").when(F.col("row").isNull(), "deleted").otherwise("updated")
    return both.filter(~F.col("before").eqNullSafe(F.col("row"))).select(
        F.lit(name).alias("table_name"), "row_key", change.alias("change"),
        F.when(change == "updated", differing).alias("changed_columns"), "row")


def follow(table: DataFrame, feed: DataFrame) -> DataFrame:
    """A copy of a shop table after the changes in its ``feed``. The first column is the key."""
    key = table.columns[0]
    kept = table.join(feed.select(F.col("row_key").alias(key)), key, "left_anti")
    return kept.unionByName(feed.filter("change != 'deleted'").select("row.*"))


def shop_change_feed(spark: SparkSession, root: str, out_root: str) -> DataFrame:
    """Apply the day's request batches and list every row that they changed.

    ``out_root`` gets one feed per shop table with the whole new rows, for :func:`follow` or another
    system to apply, and the batches' own results in ``batches``. A row that ends as it began isn't listed.
    """
    batches = f"{out_root.rstrip('/')}/batches"
    maintenance.apply_change_batches(spark, root, batches)
    if not is_committed(spark, out_root):
        first, last = maintenance.batch_states(batches)
        for name in SHOP_TABLES:
            changed_rows(spark, first, last, name).write.mode("overwrite").parquet(table_path(out_root, f"{name}_feed"))
        commit(spark, out_root)
    return reduce(DataFrame.unionByName, [
        spark.read.parquet(table_path(out_root, f"{name}_feed")).drop("row") for name in SHOP_TABLES])

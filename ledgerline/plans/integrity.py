"""Table-wide checks of the rules the shop declares but Parquet does not enforce.

Each check returns one row per violation, so it can audit stored tables and screen new rows
alike. Rules come from :data:`ledgerline.sources.schema.SHOP_TABLES`; nothing is restated here.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.sources.schema import SHOP_TABLES
from ledgerline.sources.tables import Shop


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_not_null(shop: Shop) -> DataFrame:
    """(table_name, rule, row_key) for each stored row lacking a required value.

    One pass per table: the failed rules of a row are gathered into an array and exploded, so
    a table is scanned once however many columns it requires.
    """
    frames = []
    for name, df in shop.items():
        spec = SHOP_TABLES[name]
        failed = F.array_compact(
            F.array(*[F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")) for c in spec.required])
        )
        frames.append(
            df.select(F.col(spec.key).alias("row_key"), F.explode(failed).alias("rule")).select(
                F.lit(name).alias("table_name"), "rule", "row_key"
            )
        )
    return _union(frames).distinct()


def check_unique(shop: Shop) -> DataFrame:
    """(table_name, rule, value, rows) for each key or email value on two or more stored rows."""
    frames = []
    for name, df in shop.items():
        spec = SHOP_TABLES[name]
        for column in (spec.key, *spec.unique):
            frames.append(
                df.filter(F.col(column).isNotNull())
                .groupBy(F.col(column).alias("value"))
                .agg(F.count(F.lit(1)).alias("rows"))
                .filter(F.col("rows") >= 2)
                .select(
                    F.lit(name).alias("table_name"),
                    F.lit(f"unique:{column}").alias("rule"),
                    "value",
                    "rows",
                )
            )
    return _union(frames)


def check_value_ranges(shop: Shop) -> DataFrame:
    """(table_name, rule, row_key, value) for each stored row breaking a price, quantity or amount rule.

    NULL passes a range rule (the not-null check reports it). Decimals print with two places.
    """
    frames = []
    for name, df in shop.items():
        spec = SHOP_TABLES[name]
        for rule, column, predicate in spec.ranges:
            frames.append(
                df.filter(F.col(column).isNotNull() & ~F.expr(predicate)).select(
                    F.lit(name).alias("table_name"),
                    F.lit(rule).alias("rule"),
                    F.col(spec.key).alias("row_key"),
                    F.col(column).cast("string").alias("value"),
                )
            )
    return _union(frames).distinct()


def check_foreign_keys(shop: Shop) -> DataFrame:
    """(table_name, rule, row_key, missing) for each non-NULL reference with no parent row.

    Parents are compared exactly, as stored. The anti-join keeps only parent keys, so at scale
    it is a shuffle of two key columns (or a broadcast when the runtime sees a small parent).
    """
    frames = []
    for name, df in shop.items():
        spec = SHOP_TABLES[name]
        for column, parent, parent_key in spec.references:
            parents = shop.table(parent).select(F.col(parent_key).alias(column)).distinct()
            frames.append(
                df.filter(F.col(column).isNotNull())
                .join(parents, column, "left_anti")
                .select(
                    F.lit(name).alias("table_name"),
                    F.lit(f"fk:{column}->{parent}").alias("rule"),
                    F.col(spec.key).alias("row_key"),
                    F.col(column).alias("missing"),
                )
            )
    return _union(frames).distinct()


def _row_rule_violations(shop: Shop) -> DataFrame:
    """(table_name, rule, k) for the not-null and range rules, one scan per table.

    Both kinds of rule look at one row at a time, so a single projection per table gathers
    every failed rule of a row into an array that is exploded and deduplicated.
    """
    frames = []
    for name, df in shop.items():
        spec = SHOP_TABLES[name]
        failed = [F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")) for c in spec.required]
        failed += [
            F.when(F.col(column).isNotNull() & ~F.expr(predicate), F.lit(rule))
            for rule, column, predicate in spec.ranges
        ]
        frames.append(
            df.select(F.col(spec.key).alias("k"), F.explode(F.array_compact(F.array(*failed)))
                      .alias("rule"))
            .select(F.lit(name).alias("table_name"), "rule", "k")
        )
    return _union(frames).distinct()


def integrity_audit(shop: Shop) -> DataFrame:
    """Violations per (table_name, rule) across all four checks, with the least offending key.

    Counts equal the row counts of the four checks: not-null and range rules are gathered in
    one scan per table, uniqueness and references as in their checks.
    """
    keyed = _union(
        [
            _row_rule_violations(shop),
            check_unique(shop).select("table_name", "rule", F.col("value").alias("k")),
            check_foreign_keys(shop).select("table_name", "rule", F.col("row_key").alias("k")),
        ]
    )
    return keyed.groupBy("table_name", "rule").agg(
        F.count(F.lit(1)).alias("violations"), F.min("k").alias("sample_key")
    )

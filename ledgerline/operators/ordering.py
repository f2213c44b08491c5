"""Order-dependent operators written to survive skewed keys.

A plain ``Window.partitionBy(customer_id)`` puts every order of one customer in one task; with a
wholesale account holding a twentieth of all orders that task holds a twentieth of the table.
The operators here first reduce or split such groups so no task sees a whole hot key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.sources.tables import shared_dir


def newest_per_key(df: DataFrame, key: str, order_cols: list[str], keep: list[str]) -> DataFrame:
    """The row with the greatest ``order_cols`` tuple per ``key``, columns ``[key] + keep``.

    ``max`` of a struct compares field by field, so ties on the first column fall to the next
    one. It is a partial aggregate: each map task keeps one candidate per key before shuffling.
    """
    fields = order_cols + [c for c in keep if c not in order_cols]
    best = F.max(F.struct(*[F.col(c) for c in fields])).alias("best")
    return df.groupBy(key).agg(best).select(key, *[F.col(f"best.{c}").alias(c) for c in keep])


def newest_overall(df: DataFrame, order_cols: list[str]) -> DataFrame:
    """The single greatest row by ``order_cols`` (a distributed top-1, no global sort)."""
    return df.orderBy(*[F.col(c).desc() for c in order_cols]).limit(1)


def consecutive_gaps(df: DataFrame, key: str, ts: str, bucket: Column) -> DataFrame:
    """Per ``key``: number of gaps, first and last instant, and longest gap in seconds.

    Rows are sorted within (key, bucket) sub-groups, so one key's rows are spread over many
    tasks. The longest gap is the larger of the longest gap inside a bucket and the gaps across
    consecutive non-empty buckets, found in a second, much smaller window over bucket summaries.
    """
    secs = F.unix_micros(F.col(ts)) / F.lit(1_000_000.0)
    inner_w = Window.partitionBy(key, "_bucket").orderBy(ts)
    inner = (
        df.select(key, F.col(ts), bucket.alias("_bucket"))
        .withColumn("_s", secs)
        .withColumn("_gap", F.col("_s") - F.lag("_s").over(inner_w))
        .groupBy(key, "_bucket")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.min("_s").alias("_first"),
            F.max("_s").alias("_last"),
            F.max("_gap").alias("_inner_gap"),
        )
    )
    outer_w = Window.partitionBy(key).orderBy("_bucket")
    joined = inner.withColumn("_cross_gap", F.col("_first") - F.lag("_last").over(outer_w))
    return joined.groupBy(key).agg(
        (F.sum("_n") - 1).alias("gaps"),
        F.min("_first").alias("first_s"),
        F.max("_last").alias("last_s"),
        F.greatest(F.max("_inner_gap"), F.max("_cross_gap")).alias("max_gap_s"),
    )


def count_strictly_worse(df: DataFrame, specs: list[tuple[str, str, bool]],
                         buckets: int | None = None) -> DataFrame:
    """For each (value, out, descending) in ``specs``, add ``out``: how many rows of ``df``
    have a strictly smaller ``value`` (strictly greater when ``descending``).

    A global window would sort the whole table in one task. Instead, approximate quantiles
    (one pass for all specs) cut each value range into ``buckets`` ranges; per-range counts
    are summed in a tiny window over at most ``buckets`` rows, and only the distinct values
    inside one range are sorted together. The result is exact: the quantiles only choose
    where ranges split, and the range of a value never decreases as the value grows.
    """
    if buckets is None:
        # One range per shuffle partition keeps each range's sort the size of one task.
        buckets = max(64, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    probs = [i / buckets for i in range(1, buckets)]
    signed = {out: F.col(value).cast("double") * (-1.0 if desc else 1.0)
              for value, out, desc in specs}
    cut_row = df.agg(
        *[F.percentile_approx(c, probs, 10 * buckets).alias(out) for out, c in signed.items()]
    ).first()
    for value, out, desc in specs:
        cuts = sorted({float(c) for c in (cut_row[out] or []) if c is not None})
        cut_array = F.array(*[F.lit(c) for c in cuts]) if cuts else F.array().cast("array<double>")
        order = F.col(value).desc() if desc else F.col(value).asc()
        counts = (
            df.groupBy(value)
            .agg(F.count(F.lit(1)).alias("_cnt"))
            .withColumn("_range", F.size(F.filter(cut_array, lambda c: c < signed[out])))
        )
        range_totals = counts.groupBy("_range").agg(F.sum("_cnt").alias("_range_cnt"))
        before_range = range_totals.select(
            "_range",
            F.coalesce(
                F.sum("_range_cnt").over(
                    Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ).alias("_before_range"),
        )
        in_range = Window.partitionBy("_range").orderBy(order).rowsBetween(
            Window.unboundedPreceding, -1
        )
        per_value = (
            counts.withColumn("_in_range", F.coalesce(F.sum("_cnt").over(in_range), F.lit(0)))
            .join(F.broadcast(before_range), "_range")
            .select(value, (F.col("_before_range") + F.col("_in_range")).cast("bigint").alias(out))
        )
        df = df.join(per_value, value, "left")
    return df


def running(df: DataFrame, key: list[str], order: list[Column], sums: dict[str, str] | None = None,
            latest: tuple[str, ...] = (), ranges: int | None = None) -> DataFrame:
    """Running totals and last known values per ``key``, also where one key holds half of all rows.

    For each ``name: value`` in ``sums``, adds ``name``, the sum of ``value`` over the key's
    earlier rows (0 for its first). In each column of ``latest``, a NULL becomes the last value
    before it that isn't NULL, if there is one. ``order`` must leave no ties.

    Rows are dealt to tasks by ranges of (key, order), so a large key spans several of them. Each
    range is summed on its own, and what earlier ranges of the same key hold is added. Only the
    first key of a range can have begun before it, so these amounts are at most one row per range
    and go to every task. ``ranges`` is their number; by default Spark chooses it.
    """
    sums = sums or {}
    by = [*[F.col(k).asc() for k in key], *order]
    laid = df.repartitionByRange(ranges, *by) if ranges else df.repartitionByRange(*by)
    # Stored, because every later step relies on the same ranges.
    shared_dir(df.sparkSession)
    laid = laid.withColumn("_range", F.spark_partition_id()).checkpoint()

    inside = Window.partitionBy(*key, "_range").orderBy(*order)
    earlier = inside.rowsBetween(Window.unboundedPreceding, -1)
    known = inside.rowsBetween(Window.unboundedPreceding, 0)
    found = laid.withColumns(
        {name: F.coalesce(F.sum(value).over(earlier), F.lit(0)) for name, value in sums.items()}
        | {name: F.last(name, ignorenulls=True).over(known) for name in latest}
        | {"_place": F.row_number().over(inside)})
    whole = found.groupBy(*key, "_range").agg(
        F.max("_place").alias("_rows"),
        *[F.sum(value).alias(f"_sum_{name}") for name, value in sums.items()],
        *[F.max_by(name, "_place").alias(f"_last_{name}") for name in latest])
    before = Window.partitionBy(*key).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = whole.select(
        *[F.col(k).alias(f"_key_{k}") for k in key], F.col("_range").alias("_into"),
        F.sum("_rows").over(before).alias("_earlier"),
        *[F.sum(f"_sum_{name}").over(before).alias(f"_sum_{name}") for name in sums],
        *[F.last(f"_last_{name}", ignorenulls=True).over(before).alias(f"_last_{name}") for name in latest],
    ).filter("_earlier > 0")
    same = F.col("_range") == F.col("_into")
    for k in key:
        same &= F.col(k).eqNullSafe(F.col(f"_key_{k}"))
    return found.join(F.broadcast(carried), same, "left").select(
        *[F.coalesce(c, f"_last_{c}").alias(c) if c in latest else c for c in df.columns],
        *[(F.col(name) + F.coalesce(f"_sum_{name}", F.lit(0))).alias(name) for name in sums])

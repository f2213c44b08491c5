"""Column expressions shared by reports, checks and change jobs.

Everything here is a built-in Spark expression, so it runs inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.sources.schema import MONEY, MONEY_SUM

# The report instant used when a caller gives none. Reports are only reproducible against a
# fixed instant, so the clock is never read implicitly.
REPORT_INSTANT = "2026-09-15 12:00:00"

# Largest magnitude a decimal(10,2) money column can hold.
MONEY_LIMIT = "99999999.99"

# Accepted money text: optional sign, digits with an optional decimal point, optional exponent.
AMOUNT_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def instant(value: str | dt.datetime | Column) -> Column:
    """A fixed report instant as a timestamp literal, resolved once per job (never ``now()``).

    A ``datetime`` without a zone is UTC, as texts are, wherever the session's machine is.
    """
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        return F.lit(value).cast("timestamp")
    return F.lit(value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc))


def month_start(ts: str | Column) -> Column:
    """First instant of the UTC calendar month (the session runs in UTC)."""
    return F.date_trunc("month", col(ts))


def months_before(ts: Column, months: int | Column) -> Column:
    """``ts`` minus whole calendar months, keeping the time of day, clamped to month end."""
    n = months if isinstance(months, Column) else F.lit(int(months))
    return ts - F.make_ym_interval(F.lit(0), n)


def days_before(ts: Column, days: int | Column) -> Column:
    """``ts`` minus exactly ``days`` × 24 hours."""
    n = days if isinstance(days, Column) else F.lit(int(days))
    return ts - F.make_dt_interval(n)


def line_value(quantity: str | Column = "quantity", unit_price: str | Column = "unit_price") -> Column:
    """Exact value of one order line, quantity × unit price."""
    return col(quantity).cast("decimal(10,0)") * col(unit_price)


def money_sum(c: str | Column) -> Column:
    """Exact sum of a money expression, widened to decimal(38,2)."""
    return F.sum(col(c)).cast(MONEY_SUM)


def zero_money() -> Column:
    return F.lit(0).cast(MONEY_SUM)


def strip(c: str | Column) -> Column:
    """Remove leading and trailing white space, Unicode spaces included."""
    return F.regexp_replace(col(c), r"(?U)^\s+|\s+$", "")


def fold(c: str | Column) -> Column:
    """Case- and surrounding-space-insensitive key: stripped, lower-cased by Unicode rules."""
    return F.lower(strip(c))


def collapse_spaces(c: str | Column) -> Column:
    """Stripped, lower-cased, inner white-space runs collapsed to one blank."""
    return F.regexp_replace(fold(c), r"(?U)\s+", " ")


def phone_digits(c: str | Column, min_digits: int = 7) -> Column:
    """The digits of a phone number, or NULL when fewer than ``min_digits`` remain."""
    digits = F.regexp_replace(col(c), r"[^0-9]", "")
    return F.when(F.length(digits) >= min_digits, digits)


def id_match_key(c: str | Column) -> Column:
    """Order and customer ids in requests match stored ids after lower-casing only."""
    return F.lower(col(c))


def with_parsed_amount(df: DataFrame, text: str, amount: str = "amount",
                       verdict: str = "verdict") -> DataFrame:
    """Add ``amount`` (decimal(10,2)) and ``verdict`` parsed from the money text column ``text``.

    verdict is 'missing' (NULL), 'unparseable', 'overflow' (rounded magnitude above
    99999999.99), 'not_positive' (rounded value <= 0) or 'ok'. The amount is the value rounded
    half away from zero to two decimals for 'ok' and 'not_positive', NULL otherwise.

    Magnitudes far outside money range are decided from the text alone, by the power of ten of
    the first significant digit: converting a text such as '1e-99999999' to a decimal costs
    time in proportion to its exponent, so only values whose first significant digit lies
    between 1e-3 and 1e8 are converted. The steps are separate projections, so each
    intermediate is computed once; each projection adds the
    columns that depend only on earlier ones, so the plan is analysed once per level.
    """
    c = F.col
    levels = [[
        ("_amt_t", strip(text)),
        ("_amt_ok_text", c("_amt_t").rlike(AMOUNT_PATTERN)),
        ("_amt_mantissa", F.regexp_extract(c("_amt_t"), r"^[+-]?([0-9]*\.?[0-9]*)", 1)),
        ("_amt_exp_text", F.regexp_extract(c("_amt_t"), r"[eE]([+-]?[0-9]+)$", 1)),
        ("_amt_whole", F.regexp_replace(F.regexp_extract(c("_amt_mantissa"), r"^([0-9]*)", 1), "^0+", "")),
        ("_amt_fraction", F.regexp_extract(c("_amt_mantissa"), r"\.([0-9]*)$", 1)),
        ("_amt_exp_digits", F.regexp_replace(F.regexp_replace(c("_amt_exp_text"), r"^[+-]", ""), "^0+", "")),
    ], [
        ("_amt_zeros", F.length(F.regexp_extract(c("_amt_fraction"), r"^(0*)", 1))),
        ("_amt_huge", F.length(c("_amt_exp_digits")) > 9),
        ("_amt_exp_sign", F.when(c("_amt_exp_text").startswith("-"), -1).otherwise(1)),
    ], [
        ("_amt_is_zero", (F.length(c("_amt_whole")) == 0) & (c("_amt_zeros") == F.length(c("_amt_fraction")))),
        ("_amt_exponent", F.when(~c("_amt_huge"), F.coalesce(c("_amt_exp_digits").try_cast("bigint"), F.lit(0))
                             * c("_amt_exp_sign"))),
    ], [
        # Power of ten of the first significant digit (1.23e4 -> 4); NULL for huge exponents.
        ("_amt_adjusted", F.when(F.length(c("_amt_whole")) > 0, c("_amt_exponent") + F.length(c("_amt_whole")) - 1)
         .otherwise(c("_amt_exponent") - c("_amt_zeros") - 1)),
    ], [
        ("_amt_too_big", ~c("_amt_is_zero") & ((c("_amt_huge") & (c("_amt_exp_sign") > 0)) | (c("_amt_adjusted") >= 9))),
        ("_amt_tiny", ~c("_amt_is_zero") & ((c("_amt_huge") & (c("_amt_exp_sign") < 0)) | (c("_amt_adjusted") <= -4))),
    ], [
        ("_amt_rounded", F.when(~c("_amt_ok_text"), F.lit(None).cast("decimal(38,2)"))
         .when(c("_amt_is_zero") | c("_amt_tiny"), F.lit(0).cast("decimal(38,2)"))
         .when(~c("_amt_too_big"), c("_amt_t").try_cast("decimal(38,2)"))),
    ], [
        (verdict, F.when(c(text).isNull(), F.lit("missing"))
         .when(~c("_amt_ok_text"), F.lit("unparseable"))
         .when(c("_amt_too_big") | c("_amt_rounded").isNull()
               | (F.abs(c("_amt_rounded")) > F.lit(MONEY_LIMIT).cast("decimal(38,2)")), F.lit("overflow"))
         .when(c("_amt_rounded") <= 0, F.lit("not_positive"))
         .otherwise(F.lit("ok"))),
    ], [
        (amount, F.when(c(verdict).isin("ok", "not_positive"), c("_amt_rounded").cast(MONEY))),
    ]]
    out = df
    for level in levels:
        out = out.withColumns(dict(level))
    return out.drop(*[n for level in levels for n, _ in level if n.startswith("_amt_")])


def derived_uuid(nonce: str, *parts: str | Column) -> Column:
    """A random-looking version-4 UUID text derived from a run nonce and row values.

    Unlike ``uuid()``, the value is a pure function of its inputs, so a recomputed partition
    (after a lost executor, or when a plan is evaluated twice) yields the same keys and parent
    and child rows written by separate jobs still agree. A fresh ``nonce`` per run keeps keys
    fresh across runs.
    """
    h = F.sha2(F.concat_ws("\u0001", F.lit(nonce), *[col(p).cast("string") for p in parts]), 256)
    variant = F.element_at(
        F.array(*[F.lit(c) for c in "89ab"]),
        (F.conv(F.substring(h, 17, 1), 16, 10).cast("int") % 4) + 1,
    )
    return F.concat(
        F.substring(h, 1, 8),
        F.lit("-"),
        F.substring(h, 9, 4),
        F.lit("-4"),
        F.substring(h, 14, 3),
        F.lit("-"),
        variant,
        F.substring(h, 18, 3),
        F.lit("-"),
        F.substring(h, 21, 12),
    )


def whole_days_between(earlier: Column, later: Column) -> Column:
    """Whole days from ``earlier`` to ``later``, rounded down (negative when later < earlier)."""
    seconds = F.unix_micros(later) - F.unix_micros(earlier)
    return F.floor(seconds / F.lit(86_400_000_000)).cast("int")


def whole_hours_between(earlier: Column, later: Column) -> Column:
    micros = F.unix_micros(later) - F.unix_micros(earlier)
    return F.floor(micros / F.lit(3_600_000_000)).cast("bigint")

"""Reading free-form text columns into typed values: item specs JSON and money text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.columns import with_parsed_amount

_NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def allow_repeated_json_keys(spark: SparkSession) -> None:
    """Let a repeated JSON key keep its last value instead of failing the parse."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


SPEC_FIELDS = ["specs_valid", "key_count", "event_type", "finish", "width_cm"]


def with_specs_fields(df: DataFrame, specs: str = "specs") -> DataFrame:
    """Add typed top-level fields of the specs JSON text column ``specs``.

    The text is valid when it is exactly one JSON object. Only top-level keys are read; a value
    of the wrong JSON type is NULL rather than converted. The parser ignores what follows the
    first value, so the text is parsed once per row as the first element of a list that ends in
    a known text: anything after the object breaks the list or makes it longer.
    """
    allow_repeated_json_keys(df.sparkSession)
    text = F.col(specs)
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"end"]')))
    parsed = df.withColumn("_spec_list", listed).withColumn(
        "_spec_v", F.try_variant_get("_spec_list", "$[0]", "variant")
    ).withColumn(
        "_spec_object",
        F.schema_of_variant("_spec_v").startswith("OBJECT")
        & (F.size(F.try_variant_get("_spec_list", "$", "array<variant>")) == 2)
        & (F.try_variant_get("_spec_list", "$[1]", "string") == "end"),
    )
    valid = F.when(text.isNotNull(), F.coalesce(F.col("_spec_object"), F.lit(False)))
    parsed = parsed.withColumn("specs_valid", valid)
    v = F.col("_spec_v")

    def typed(key: str, pattern: str, to: str) -> F.Column:
        field = F.try_variant_get(v, f"$.{key}", "variant")
        return F.when(
            F.col("specs_valid") & F.schema_of_variant(field).rlike(pattern),
            F.try_variant_get(v, f"$.{key}", to),
        )

    return parsed.select(
        *[c for c in df.columns if c not in SPEC_FIELDS],
        "specs_valid",
        F.when(F.col("specs_valid"), F.size(F.try_variant_get(v, "$", "map<string,variant>")))
        .cast("int").alias("key_count"),
        typed("event_type", "^STRING$", "string").alias("event_type"),
        typed("finish", "^STRING$", "string").alias("finish"),
        typed("width_cm", _NUMBER_TYPES, "double").alias("width_cm"),
        "_spec_v",
    )


def parse_item_specs(order_items: DataFrame) -> DataFrame:
    """One row per order line with its specs validity, key count and typed fields."""
    lines = order_items.select("order_item_id", "specs")
    return with_specs_fields(lines).select("order_item_id", *SPEC_FIELDS)


def parse_payment_amounts(payment_requests: DataFrame) -> DataFrame:
    """One row per payment request: its amount text, the two-decimal amount and a verdict."""
    texts = payment_requests.select("seq", F.col("amount").alias("amount_text"))
    return with_parsed_amount(texts, "amount_text").select("seq", "amount_text", "amount", "verdict")

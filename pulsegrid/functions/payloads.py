"""Decoding and validation of JSON reading payloads, as column expressions.

A payload is valid when it is one JSON object in which ``deviceId`` is a
non-null string, ``timestamp`` is a JSON integer (or a string of an optional
minus sign and digits) within 64 bits, and ``cpuUsage`` is a JSON number (or
a string holding a decimal number) that is finite. Field order, white space,
escapes and extra fields do not matter.

The payload is parsed once into a VARIANT, which keeps each field's JSON type
so the checks stay in the JVM and inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Reject reasons, in the order the checks are applied.
REASON_MALFORMED = "malformed"
REASON_DEVICE = "device"
REASON_TIMESTAMP = "timestamp"
REASON_USAGE = "usage"

# A string timestamp: optional minus sign, then digits.
INTEGER_TEXT = r"^-?[0-9]+\z"
# A string usage: a decimal number, optionally signed, with optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# JSON text whose first non-blank character opens an object.
OBJECT_TEXT = r"^[ \t\r\n]*\{"

# Follows the payload in the parsed text, so that anything else after the object shows.
END_MARK = "end-of-record"

_NUMERIC_KINDS = ("BIGINT", "DOUBLE", "FLOAT")


def _field_kind(parsed: Column, field: str) -> Column:
    """JSON type of one top-level field: STRING, BIGINT, DECIMAL(p,s), DOUBLE, VOID or null."""
    return F.schema_of_variant(F.variant_get(parsed, f"$[0].{field}", "variant"))


def _field_text(parsed: Column, field: str) -> Column:
    return F.try_variant_get(parsed, f"$[0].{field}", "string")


def accept_repeated_fields(spark: SparkSession) -> None:
    """Let the parser take the last value of a repeated field instead of rejecting the payload."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def decode_payloads_frame(df: DataFrame, value_col: str = "record_value") -> DataFrame:
    """Add ``device_id``, ``event_ms``, ``cpu_usage`` and ``reason`` to ``df``.

    ``reason`` is null for a valid payload, else the first failing check:
    ``malformed``, ``device``, ``timestamp`` or ``usage``. The typed fields
    are null unless the payload is valid.

    Of a repeated field the last value counts. For that the
    session setting ``spark.sql.variant.allowDuplicateKeys`` is switched on.

    The work is staged in three projections -- parse once, read each field
    once, then derive -- because conditional expressions would otherwise
    re-evaluate the parse in every branch. The results leave through a generator,
    since a later filter on them would otherwise move below the projections and
    repeat the parse for each field that it looks at.
    """
    accept_repeated_fields(df.sparkSession)
    value = F.col(value_col)
    parsed = df.withColumn(
        "_json", F.try_parse_json(F.concat(F.lit("["), value, F.lit(f',"{END_MARK}"]')))
    ).withColumn(
        "_is_object",
        F.coalesce(
            value.rlike(OBJECT_TEXT)
            & (F.try_variant_get(F.col("_json"), "$[1]", "string") == END_MARK)
            & F.try_variant_get(F.col("_json"), "$[2]", "string").isNull(),
            F.lit(False),
        ),
    )
    j = F.col("_json")
    fields = (
        parsed.withColumn("_d_kind", _field_kind(j, "deviceId"))
        .withColumn("_d_text", _field_text(j, "deviceId"))
        .withColumn("_t_kind", _field_kind(j, "timestamp"))
        .withColumn("_t_text", _field_text(j, "timestamp"))
        .withColumn("_u_kind", _field_kind(j, "cpuUsage"))
        .withColumn("_u_text", _field_text(j, "cpuUsage"))
        .drop("_json")
    )
    t_kind, t_text = F.col("_t_kind"), F.col("_t_text")
    u_kind, u_text = F.col("_u_kind"), F.col("_u_text")
    event_ms = F.when(t_kind == F.lit("BIGINT"), t_text.try_cast("bigint")).when(
        (t_kind == F.lit("STRING")) & t_text.rlike(INTEGER_TEXT), t_text.try_cast("bigint")
    )
    usage_is_number = u_kind.isin(*_NUMERIC_KINDS) | u_kind.startswith("DECIMAL")
    usage_is_text = (u_kind == F.lit("STRING")) & u_text.rlike(DECIMAL_TEXT)
    usage = F.when(usage_is_number | usage_is_text, u_text.try_cast("double"))
    typed = fields.withColumn("_event_ms", event_ms).withColumn("_usage", usage)
    usage_ok = F.coalesce(
        F.col("_usage").isNotNull()
        & ~F.isnan("_usage")
        & (F.abs("_usage") < F.lit(float("inf"))),
        F.lit(False),
    )
    device_ok = F.coalesce(F.col("_d_kind") == F.lit("STRING"), F.lit(False))
    reason = (
        F.when(~F.col("_is_object"), F.lit(REASON_MALFORMED))
        .when(~device_ok, F.lit(REASON_DEVICE))
        .when(F.col("_event_ms").isNull(), F.lit(REASON_TIMESTAMP))
        .when(~usage_ok, F.lit(REASON_USAGE))
    )
    judged = typed.withColumn("reason", reason)
    valid = F.col("reason").isNull()
    decoded = judged.withColumns({
        "_device_id": F.when(valid, F.col("_d_text")), "_event_ms": F.when(valid, F.col("_event_ms")),
        "_cpu_usage": F.when(valid, F.col("_usage")),
    })
    fields = F.struct(
        "reason", *[F.col(f"_{name}").alias(name) for name in ("device_id", "event_ms", "cpu_usage")]
    )
    kept = [c for c in df.columns if c not in ("reason", "device_id", "event_ms", "cpu_usage")]
    return decoded.select(*kept, F.inline(F.array(fields)))

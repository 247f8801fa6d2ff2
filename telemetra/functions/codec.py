"""Payload decoding, encoding and contract checks for reading messages.

All of these are built-in JSON and variant expressions, evaluated inside the
JVM with whole-stage codegen; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetra.spec import READING_COLUMNS

# Timestamps written to JSON: ISO 8601, microseconds, explicit UTC offset.
ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"

# Event contract: field name -> JSON type class ("string" or "number").
CONTRACT_TYPES = {
    "sensor_id": "string",
    "timestamp": "string",
    "temperature": "number",
    "humidity": "number",
    "pressure": "number",
    "ph": "number",
    "location": "string",
    "status": "string",
}
# Inclusive ranges the event contract declares for three measures.
CONTRACT_RANGES = {"humidity": (0, 100), "pressure": (800, 1100), "ph": (0, 14)}
# Allowed status values, compared exactly.
CONTRACT_STATUS = ("active", "degraded", "offline")

# RFC 3339 date-time: full-date "T" full-time, fraction optional, Z or +hh:mm.
RFC3339 = (
    r"^([0-9]{4})-(0[1-9]|1[0-2])-([0-2][0-9]|3[01])[Tt]([01][0-9]|2[0-3])"
    r":([0-5][0-9]):([0-5][0-9]|60)(\.[0-9]+)?([Zz]|[+-]([01][0-9]|2[0-3]):[0-5][0-9])\z"
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def payload_text(value) -> Column:
    """The payload bytes as text (UTF-8)."""
    return _col(value).cast("string")


# Types of JSON numbers read as variants.
NUMBER = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)$"


def _guarded(text: Column) -> tuple[Column, Column]:
    """Text as the first item of a JSON array, and the number that follows it there.

    Anything after a payload's one JSON value, even the end of the array, keeps that
    number, which is a hash of the payload, from being the second and last item."""
    mark = F.xxhash64(text)
    return F.concat(F.lit("["), text, F.lit(',{"_mark":'), mark.cast("string"), F.lit("}]")), mark


def _objects(value, fields: str) -> Column:
    """An array of the payload's one JSON object, read as a struct of ``fields``;
    empty when the payload is anything else. Lambdas over the result read it again
    without another parse."""
    listed, mark = _guarded(payload_text(value))
    found = F.from_json(listed, f"array<struct<{fields}, _mark: bigint>>", {"allowSingleQuotes": "false"})
    whole = lambda x: (F.size(x) == 2) & (F.get(x, 1)["_mark"] == mark) & F.get(x, 0).isNotNull()
    return F.transform(F.filter(F.array(found), whole), lambda x: F.get(x, 0))


def _string(field: Column, numbers: bool = False) -> Column:
    """A variant's text if it is a JSON string or, with ``numbers``, a number."""
    kind = F.schema_of_variant(field)
    return F.when((kind == "STRING") | (F.lit(numbers) & kind.rlike(NUMBER)), F.try_variant_get(field, "$", "string"))


def _instant(field: Column) -> Column:
    """ISO 8601 text with a date, or a number of epoch seconds, to the microsecond."""
    text = _string(field)
    seconds = F.when(F.schema_of_variant(field).rlike(NUMBER), F.try_variant_get(field, "$", "decimal(18,6)"))
    return F.coalesce(F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}"), text.try_cast("timestamp")), seconds.cast("timestamp"))


def decode_reading(value, columns=READING_COLUMNS) -> Column:
    """Struct of the reading fields decoded from a JSON payload: all eight, or only the
    ``columns`` that a report needs.

    A field of another type or with unparseable text is NULL and the other fields are
    kept; a payload that is not one JSON object gives NULL, and so NULL fields. A JSON
    number as sensor id becomes its text, ISO timestamps are converted to UTC with
    microseconds, epoch-second numbers are accepted and ``NaN`` (bare or quoted) reads
    as NaN. Infinity is no number.
    """
    measures = ("temperature", "humidity", "pressure", "ph")

    def field(r: Column, c: str) -> Column:
        if c in measures:
            return F.when(F.abs(r[c]) != float("inf"), r[c])
        return _instant(r[c]) if c == "timestamp" else _string(r[c], numbers=c == "sensor_id")

    schema = ", ".join(f"{c}: {'double' if c in measures else 'variant'}" for c in columns)
    fields = lambda r: F.struct(*(field(r, c).alias(c) for c in columns))
    return F.get(F.transform(_objects(value, schema), fields), 0)


def is_decodable(value) -> Column:
    """TRUE when the payload is valid UTF-8 text holding one JSON object and nothing
    else.

    Bare NaN inside an object is accepted (the decoder reads it).
    """
    return F.coalesce(F.is_valid_utf8(payload_text(value)) & (F.size(_objects(value, "sensor_id: variant")) == 1), F.lit(False))


def encode_value(columns=READING_COLUMNS) -> Column:
    """JSON bytes of the given columns; NULL fields are left out."""
    return F.to_json(
        F.struct(*[F.col(c) for c in columns]), {"timestampFormat": ISO_MICROS}
    ).cast("binary")


def row_json(columns) -> Column:
    """One JSON object text of the non-null columns, NaN as "NaN"."""
    return F.to_json(F.struct(*[F.col(c) for c in columns]), {"timestampFormat": ISO_MICROS})


def with_contract_violations(df: DataFrame, value: str = "value", name: str = "violations") -> DataFrame:
    """Adds the sorted distinct violation codes of each payload against the
    event contract.

    Codes: ``required:F``, ``extra:F``, ``type:F``, ``format:timestamp``,
    ``range:F`` and ``enum:status``, following JSON Schema semantics (format
    applies to strings, ranges to numbers, the enum to any value). A payload
    that is not strict JSON text of one object has only ``invalid_json``.

    The payload is parsed once into a variant and each field's JSON type is
    taken once, in projections of their own, so the many checks below read
    columns instead of re-parsing the text.
    """
    text = payload_text(value)
    listed, mark = _guarded(F.col("_cv_text"))
    alone = (F.try_variant_get("_cv_listed", "$[1]._mark", "bigint") == mark) & F.variant_get("_cv_listed", "$[2]", "variant").isNull()
    staged = df.withColumn("_cv_text", text).withColumn("_cv_listed", F.try_parse_json(listed)).withColumn(
        "_cv_parsed", F.when(alone, F.variant_get("_cv_listed", "$[0]", "variant"))
    ).withColumn("_cv_keys", F.json_object_keys("_cv_text"))
    staged = staged.withColumn(
        "_cv_types",
        F.struct(*[F.schema_of_variant(F.variant_get("_cv_parsed", f"$.{f}", "variant")).alias(f) for f in CONTRACT_TYPES]),
    ).withColumn("_cv_object", F.coalesce(
        F.is_valid_utf8("_cv_text") & F.col("_cv_parsed").isNotNull()
        & F.schema_of_variant("_cv_parsed").startswith("OBJECT") & F.col("_cv_keys").isNotNull(),
        F.lit(False),
    ))
    keys, parsed = F.col("_cv_keys"), F.col("_cv_parsed")
    codes = []
    for field, kind in CONTRACT_TYPES.items():
        present = F.array_contains(keys, field)
        vtype = F.col(f"_cv_types.{field}")
        if kind == "string":
            ok_type = vtype == "STRING"
        else:
            ok_type = vtype.rlike(NUMBER)
        codes.append(F.when(~present, F.lit(f"required:{field}")))
        codes.append(F.when(present & ~ok_type, F.lit(f"type:{field}")))
        if field == "timestamp":
            s = F.try_variant_get(parsed, "$.timestamp", "string")
            valid_text = s.rlike(RFC3339) & F.try_to_date(F.substring(s, 1, 10), "yyyy-MM-dd").isNotNull()
            codes.append(F.when(present & ok_type & ~F.coalesce(valid_text, F.lit(False)), F.lit("format:timestamp")))
        if field in CONTRACT_RANGES:
            lo, hi = CONTRACT_RANGES[field]
            x = F.try_variant_get(parsed, f"$.{field}", "double")
            codes.append(F.when(present & ok_type & ~x.between(lo, hi), F.lit(f"range:{field}")))
        if field == "status":
            s = F.try_variant_get(parsed, "$.status", "string")
            allowed = ok_type & F.coalesce(s.isin(*CONTRACT_STATUS), F.lit(False))
            codes.append(F.when(present & ~allowed, F.lit("enum:status")))
    extras = F.transform(
        F.array_except(keys, F.array(*[F.lit(n) for n in CONTRACT_TYPES])),
        lambda k: F.concat(F.lit("extra:"), k),
    )
    found = F.array_sort(F.array_distinct(F.concat(F.array_compact(F.array(*codes)), extras)))
    verdict = F.when(F.col("_cv_object"), found).otherwise(F.array(F.lit("invalid_json"))).cast("array<string>")
    # The verdict is produced by a generator over a one-element array: a
    # filter on it then stays above the check instead of being pushed down
    # with a second copy of the whole expression inlined into it.
    keep = [F.col(c) for c in df.columns]
    return staged.select(*keep, F.inline(F.array(F.struct(verdict.alias(name)))))


def wide_fields(value) -> list:
    """``battery_mv`` when the payload holds a JSON integer, ``fw`` when it
    holds a JSON string; otherwise NULL."""
    read = F.transform(_objects(value, "battery_mv: bigint, fw: variant"), lambda r: F.struct(r["battery_mv"].alias("battery_mv"), _string(r["fw"]).alias("fw")))
    return [F.get(read, 0)["battery_mv"].alias("battery_mv"), F.get(read, 0)["fw"].alias("fw")]

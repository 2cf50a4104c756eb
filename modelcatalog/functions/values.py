"""Coercion of raw JSON field values to catalog text, flags and integers.

Record fields are parsed into ``variant`` values, which keep the JSON type,
so that the string ``"false"`` and the boolean ``false`` stay different.
The conversions follow the permissive rules of the original loader:

* text: strings unchanged, booleans ``True``/``False``, integer-valued
  numbers as plain digits, other numbers in their shortest decimal form,
  nested values as compact JSON;
* flag: truthiness, so non-empty strings (``"false"``, ``"0"``) are true and
  numbers are true unless zero;
* integer: booleans 1/0, numbers truncated toward zero, strings of optional
  blanks, optional sign and digits; anything else is not an integer.

All of it is JVM-side column expressions; nothing runs in Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FIELDS_TYPE = "map<string,variant>"
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")
_INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"


def parse_fields(record: Column) -> Column:
    """JSON object text to ``map<string,variant>``, keys in text order.

    NULL when the text is not one valid JSON object (arrays, scalars,
    truncated text and objects followed by more text included).
    """
    # The parser stops at the object's end. Nothing can follow where the only
    # closing brace ends the text; elsewhere the text must also be the one
    # element of a list and the one value of an object.
    flat = record.rlike(r"^[^}]*\}[ \t\r\n]*\z")
    listed = F.from_json(F.concat(F.lit("["), record, F.lit("]")), f"array<{FIELDS_TYPE}>", STRICT)
    held = F.from_json(F.concat(F.lit('{"r":'), record, F.lit("}")), f"map<string,{FIELDS_TYPE}>", STRICT)
    alone = (F.size(listed) == 1) & (~record.rlike(r"\}\s*\]") | held.isNotNull())
    return F.when(flat | alone, F.from_json(record, FIELDS_TYPE, STRICT))


def kind(v: Column) -> Column:
    """Upper-case JSON type of a variant: NULL (absent), VOID (JSON null),
    BOOLEAN, an integer type, DECIMAL(p,s), DOUBLE, FLOAT, STRING, OBJECT<..>
    or ARRAY<..>."""
    return F.when(v.isNotNull(), F.schema_of_variant(v))


def _is(k: Column, *names: str) -> Column:
    return k.isin(*names)


def _is_decimal(k: Column) -> Column:
    return k.startswith("DECIMAL")


def _is_float(k: Column) -> Column:
    return k.isin("DOUBLE", "FLOAT")


def _is_number(k: Column) -> Column:
    return _is(k, *_INTEGER_TYPES) | _is_decimal(k) | _is_float(k)


def _is_nested(k: Column) -> Column:
    return k.startswith("OBJECT") | k.startswith("ARRAY")


def whole_number(v: Column) -> Column:
    """A whole double as plain digits, however many."""
    return F.coalesce(v.try_cast("decimal(38,0)").cast("string"), F.format_string("%.0f", v))


def as_text(v: Column, k: Column | None = None) -> Column:
    """Catalog text of a raw value; NULL for absent or JSON null.

    ``k`` is the value's :func:`kind` when already computed."""
    k = kind(v) if k is None else k
    as_double = F.try_variant_get(v, "$", "double")
    integral_double = _is_float(k) & (as_double == F.rint(as_double))
    return (
        F.when(k.isNull() | (k == "VOID"), F.lit(None).cast("string"))
        .when(k == "STRING", v.cast("string"))
        .when(k == "BOOLEAN", F.when(v.cast("boolean"), F.lit("True")).otherwise(F.lit("False")))
        .when(integral_double, whole_number(as_double))
        .when(_is_nested(k), F.to_json(v))
        .otherwise(v.cast("string"))
    )


def as_flag(v: Column, k: Column | None = None) -> Column:
    """Truthiness of a raw value; NULL for absent or JSON null."""
    k = kind(v) if k is None else k
    return (
        F.when(k.isNull() | (k == "VOID"), F.lit(None).cast("boolean"))
        .when(k == "BOOLEAN", v.cast("boolean"))
        .when(_is_number(k), F.try_variant_get(v, "$", "double") != F.lit(0.0))
        .when(k == "STRING", F.length(v.cast("string")) > 0)
        .when(_is_nested(k), ~F.to_json(v).isin("{}", "[]"))
    )


def as_integer(v: Column, k: Column | None = None) -> Column:
    """Integer of a raw value, truncated toward zero; NULL when absent,
    JSON null, or not an integer (see :func:`integer_ok`)."""
    k = kind(v) if k is None else k
    text = v.cast("string")
    return (
        F.when(k.isNull() | (k == "VOID"), F.lit(None).cast("bigint"))
        .when(k == "BOOLEAN", F.when(v.cast("boolean"), F.lit(1)).otherwise(F.lit(0)).cast("bigint"))
        .when(_is_number(k), F.try_variant_get(v, "$", "bigint"))
        .when((k == "STRING") & text.rlike(_INTEGER_TEXT), F.trim(text).try_cast("bigint"))
    )


def integer_ok(v: Column, k: Column | None = None, as_int: Column | None = None) -> Column:
    """False when a present, non-null value cannot be read as an integer."""
    k = kind(v) if k is None else k
    as_int = as_integer(v, k) if as_int is None else as_int
    return k.isNull() | (k == "VOID") | as_int.isNotNull()


def raw_json(v: Column) -> Column:
    """The value's JSON text: strings quoted, numbers, true, false, null."""
    return F.when(v.isNotNull(), F.to_json(v))


def field_text(v: Column, k: Column | None = None) -> Column:
    """Map-of-text form of a value: strings unquoted, other values in their
    JSON spelling, nested values as compact JSON, JSON null as NULL."""
    k = kind(v) if k is None else k
    return (F.when(k.isNull() | (k == "VOID"), F.lit(None).cast("string"))
            .when(k == "STRING", v.cast("string"))
            .otherwise(F.to_json(v)))


_ISO_TIMESTAMP = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
                  r"([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?$")


def as_timestamp(v: Column, k: Column | None = None) -> Column:
    """Zone-less timestamp from ISO date or date-time text; a date alone is
    midnight. NULL for absent, JSON null, or text that is not ISO."""
    k = kind(v) if k is None else k
    text = F.when(k == "STRING", v.cast("string"))
    return F.when(text.rlike(_ISO_TIMESTAMP), text.try_cast("timestamp_ntz"))


def timestamp_ok(v: Column, k: Column | None = None, as_ts: Column | None = None) -> Column:
    """False when a present, non-null value is not ISO date or date-time text."""
    k = kind(v) if k is None else k
    as_ts = as_timestamp(v, k) if as_ts is None else as_ts
    return k.isNull() | (k == "VOID") | as_ts.isNotNull()

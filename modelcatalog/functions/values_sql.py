"""The value conversions of :mod:`modelcatalog.functions.values` as Spark SQL
expression text over column names.

Building a wide projection from SQL text costs a handful of gateway calls
per column instead of dozens, which matters for the normalisation plan with
its hundreds of expressions. The rules are the same as in ``values``.
"""

from __future__ import annotations

_NUMBER = ("({k} IN ('BIGINT', 'INT', 'SMALLINT', 'TINYINT', 'DOUBLE', 'FLOAT') "
           "OR {k} LIKE 'DECIMAL%')")
_NESTED = "({k} LIKE 'OBJECT%' OR {k} LIKE 'ARRAY%')"
_ABSENT = "({k} IS NULL OR {k} = 'VOID')"
_INTEGER_TEXT = r"^\\s*[+-]?[0-9]+\\s*$"
_ISO_TIMESTAMP = (r"^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}"
                  r"([T ][0-9]{{2}}:[0-9]{{2}}(:[0-9]{{2}}(\\.[0-9]{{1,9}})?)?)?$")


def kind(v: str) -> str:
    return f"CASE WHEN {v} IS NOT NULL THEN schema_of_variant({v}) END"


def as_text(v: str, k: str) -> str:
    d = f"try_variant_get({v}, '$', 'double')"
    return (f"CASE WHEN {_ABSENT.format(k=k)} THEN CAST(NULL AS STRING) "
            f"WHEN {k} = 'STRING' THEN CAST({v} AS STRING) "
            f"WHEN {k} = 'BOOLEAN' THEN CASE WHEN CAST({v} AS BOOLEAN) THEN 'True' ELSE 'False' END "
            f"WHEN {k} IN ('DOUBLE', 'FLOAT') AND {d} = rint({d}) "
            f"THEN coalesce(CAST(try_cast({d} AS DECIMAL(38,0)) AS STRING), format_string('%.0f', {d})) "
            f"WHEN {_NESTED.format(k=k)} THEN to_json({v}) "
            f"ELSE CAST({v} AS STRING) END")


def as_flag(v: str, k: str) -> str:
    return (f"CASE WHEN {_ABSENT.format(k=k)} THEN CAST(NULL AS BOOLEAN) "
            f"WHEN {k} = 'BOOLEAN' THEN CAST({v} AS BOOLEAN) "
            f"WHEN {_NUMBER.format(k=k)} THEN try_variant_get({v}, '$', 'double') != 0.0 "
            f"WHEN {k} = 'STRING' THEN length(CAST({v} AS STRING)) > 0 "
            f"WHEN {_NESTED.format(k=k)} THEN to_json({v}) NOT IN ('{{}}', '[]') END")


def as_integer(v: str, k: str) -> str:
    return (f"CASE WHEN {_ABSENT.format(k=k)} THEN CAST(NULL AS BIGINT) "
            f"WHEN {k} = 'BOOLEAN' THEN CASE WHEN CAST({v} AS BOOLEAN) THEN 1L ELSE 0L END "
            f"WHEN {_NUMBER.format(k=k)} THEN try_variant_get({v}, '$', 'bigint') "
            f"WHEN {k} = 'STRING' AND CAST({v} AS STRING) RLIKE '{_INTEGER_TEXT}' "
            f"THEN try_cast(trim(CAST({v} AS STRING)) AS BIGINT) END")


def as_timestamp(v: str, k: str) -> str:
    iso = _ISO_TIMESTAMP.format()
    return (f"CASE WHEN {k} = 'STRING' AND CAST({v} AS STRING) RLIKE '{iso}' "
            f"THEN try_cast(CAST({v} AS STRING) AS TIMESTAMP_NTZ) END")


def present_or_converted(k: str, converted: str) -> str:
    """True unless a present, non-null value failed to convert."""
    return f"({_ABSENT.format(k=k)} OR {converted} IS NOT NULL)"


def too_long(c: str, limit: int) -> str:
    return (f"(length({c}) > {limit} OR (length({c}) * 2 > {limit} "
            f"AND octet_length(encode({c}, 'UTF-16LE')) / 2 > {limit}))")

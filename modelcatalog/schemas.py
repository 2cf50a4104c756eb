"""The eleven catalog tables: fixed schemas, limits and write order.

One registry table (``PbixFiles``) and ten child tables keyed by ``FileId``.
Text limits are counted in UTF-16 code units, the unit of the catalog's
original relational definition, so a character outside the basic plane
counts twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
L = T.LongType()
B = T.BooleanType()
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType, bool]) -> T.StructType:
    return T.StructType([T.StructField(n, t, nullable) for n, t, nullable in fields])


REGISTRY = "PbixFiles"

CATALOG_SCHEMAS: dict[str, T.StructType] = {
    "PbixFiles": _schema(
        ("FileId", I, False), ("FileName", S, False), ("FilePath", S, False),
        ("FilePathHash", S, False), ("FileSizeBytes", L, True), ("FileHash", S, True),
        ("ScanStartedAt", TS, False), ("ScanFinishedAt", TS, True),
        ("Status", S, False), ("ErrorMessage", S, True)),
    "ModelTables": _schema(
        ("ModelTableId", L, False), ("FileId", I, False), ("TableName", S, False),
        ("IsCalculatedTable", B, False), ("TableRowCount", L, True)),
    "ModelColumns": _schema(
        ("ModelColumnId", L, False), ("FileId", I, False), ("TableName", S, False),
        ("ColumnName", S, False), ("DataType", S, True), ("IsHidden", B, True),
        ("IsKey", B, True), ("SortByColumn", S, True)),
    "DaxMeasures": _schema(
        ("MeasureId", L, False), ("FileId", I, False), ("TableName", S, True),
        ("MeasureName", S, False), ("Expression", S, True), ("FormatString", S, True),
        ("IsHidden", B, True), ("Description", S, True)),
    "DaxCalculatedTables": _schema(
        ("CalcTableId", L, False), ("FileId", I, False), ("TableName", S, False),
        ("Expression", S, True)),
    "PowerQueries": _schema(
        ("PowerQueryId", L, False), ("FileId", I, False), ("TableName", S, False),
        ("Expression", S, True)),
    "MParameters": _schema(
        ("MParameterId", L, False), ("FileId", I, False), ("ParameterName", S, False),
        ("Description", S, True), ("Expression", S, True), ("ModifiedTime", TS, True)),
    "ModelRelationships": _schema(
        ("RelationshipId", L, False), ("FileId", I, False), ("FromTable", S, True),
        ("FromColumn", S, True), ("ToTable", S, True), ("ToColumn", S, True),
        ("Cardinality", S, True), ("CrossFilterDirection", S, True), ("IsActive", B, True)),
    "ModelColumnStatistics": _schema(
        ("ColumnStatId", L, False), ("FileId", I, False), ("TableName", S, True),
        ("ColumnName", S, True), ("Cardinality", L, True), ("TotalSizeBytes", L, True),
        ("DataSizeBytes", L, True), ("DictionarySizeBytes", L, True), ("Encoding", S, True)),
    "ModelMetadata": _schema(
        ("ModelMetadataId", L, False), ("FileId", I, False), ("MetadataKey", S, False),
        ("MetadataValue", S, True)),
    "ModelRawExtracts": _schema(
        ("RawExtractId", L, False), ("FileId", I, False), ("ExtractName", S, False),
        ("ExtractJson", S, True)),
}

# Child tables in catalog order; the registry is written after them.
CHILD_TABLES = [
    "ModelTables", "ModelColumns", "DaxMeasures", "DaxCalculatedTables", "PowerQueries",
    "MParameters", "ModelRelationships", "ModelColumnStatistics", "ModelMetadata",
    "ModelRawExtracts",
]
ALL_TABLES = [REGISTRY] + CHILD_TABLES

# Text limits of each catalog column, in UTF-16 code units.
TEXT_LIMITS: dict[str, dict[str, int]] = {
    "PbixFiles": {"FileName": 255, "FilePath": 1024, "Status": 50},
    "ModelTables": {"TableName": 255},
    "ModelColumns": {"TableName": 255, "ColumnName": 255, "DataType": 100, "SortByColumn": 255},
    "DaxMeasures": {"TableName": 255, "MeasureName": 255, "FormatString": 255},
    "DaxCalculatedTables": {"TableName": 255},
    "PowerQueries": {"TableName": 255},
    "MParameters": {"ParameterName": 255},
    "ModelRelationships": {"FromTable": 255, "FromColumn": 255, "ToTable": 255,
                           "ToColumn": 255, "Cardinality": 50, "CrossFilterDirection": 50},
    "ModelColumnStatistics": {"TableName": 255, "ColumnName": 255, "Encoding": 100},
    "ModelMetadata": {"MetadataKey": 255},
    "ModelRawExtracts": {"ExtractName": 100},
}


def id_column(table: str) -> str:
    """Name of the table's own key column."""
    return CATALOG_SCHEMAS[table].fields[0].name


def required_columns(table: str) -> list[str]:
    """Columns the catalog defines as NOT NULL, apart from the keys it assigns."""
    assigned = {"FileId", id_column(table)}
    return [f.name for f in CATALOG_SCHEMAS[table].fields
            if not f.nullable and f.name not in assigned]


def conform(df: DataFrame, table: str, *also: str) -> DataFrame:
    """Select and cast ``df`` to the table's columns, in order, then those named."""
    schema = CATALOG_SCHEMAS[table]
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields], *also)


def with_catalog_schema(df: DataFrame, table: str) -> DataFrame:
    """The table's columns with its NOT NULL ones declared so, as files keep it.

    The job fails if such a column holds a NULL, which validation rules out.
    """
    def required(f: T.StructField) -> Column:
        # Never used, but a column with an alternative that can't be NULL can't be NULL either.
        other = F.lit(0).cast("timestamp").cast(f.dataType) if f.dataType == TS else F.lit(0).cast(f.dataType)
        missing = F.raise_error(F.lit(f"{table}.{f.name} is NULL")).cast(f.dataType)
        return F.coalesce(F.col(f.name), missing, other).alias(f.name)

    return conform(df, table).select([F.col(f.name) if f.nullable else required(f)
                                      for f in CATALOG_SCHEMAS[table].fields])

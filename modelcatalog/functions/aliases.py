"""Field-name aliases of the decoder's extracts and their resolution.

Decoder versions spell field names differently (``TableName``, ``Table``,
``tablename``...). Each catalog column lists its accepted names in priority
order. Resolution works on the record's entries, not their values:

* the first alias that any key matches, ignoring case, wins;
* among several keys matching that alias (differing only by case), the last
  one in the record wins;
* a present key whose value is JSON null does not fall through to the next
  alias.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted field names per extract and catalog column, in priority order,
# with the conversion each catalog column applies: text, flag, integer or
# timestamp. These are the names the catalog load has always accepted.
EXTRACT_FIELDS: dict[str, list[tuple[str, list[str], str]]] = {
    "schema": [
        ("TableName", ["TableName", "Table"], "text"),
        ("ColumnName", ["ColumnName", "Column"], "text"),
        ("DataType", ["PandasDataType", "DataType", "Type"], "text"),
        ("IsHidden", ["IsHidden", "Hidden"], "flag"),
        ("IsKey", ["IsKey", "Key"], "flag"),
        ("SortByColumn", ["SortByColumn", "SortBy"], "text"),
    ],
    "statistics": [
        ("TableName", ["TableName", "Table"], "text"),
        ("ColumnName", ["ColumnName", "Column"], "text"),
        ("Cardinality", ["Cardinality"], "integer"),
        ("TotalSizeBytes", ["TotalSize", "TotalSizeBytes"], "integer"),
        ("DataSizeBytes", ["DataSize", "DataSizeBytes"], "integer"),
        ("DictionarySizeBytes", ["DictionarySize", "DictionarySizeBytes"], "integer"),
        ("Encoding", ["Encoding"], "text"),
        ("TableRowCount", ["RowCount", "Cardinality", "Rows"], "integer"),
    ],
    "dax_measures": [
        ("TableName", ["TableName", "Table"], "text"),
        ("MeasureName", ["MeasureName", "Name"], "text"),
        ("Expression", ["Expression", "DAXExpression"], "text"),
        ("FormatString", ["FormatString", "Format"], "text"),
        ("IsHidden", ["IsHidden", "Hidden"], "flag"),
        ("Description", ["Description"], "text"),
    ],
    "dax_tables": [
        ("TableName", ["TableName", "Name"], "text"),
        ("Expression", ["Expression"], "text"),
    ],
    "power_query": [
        ("TableName", ["TableName", "Name"], "text"),
        ("Expression", ["Expression"], "text"),
    ],
    "m_parameters": [
        ("ParameterName", ["ParameterName", "Name"], "text"),
        ("Description", ["Description"], "text"),
        ("Expression", ["Expression"], "text"),
        ("ModifiedTime", ["ModifiedTime", "ModifiedDate"], "timestamp"),
    ],
    "relationships": [
        ("FromTable", ["FromTableName", "FromTable"], "text"),
        ("FromColumn", ["FromColumnName", "FromColumn"], "text"),
        ("ToTable", ["ToTableName", "ToTable"], "text"),
        ("ToColumn", ["ToColumnName", "ToColumn"], "text"),
        ("Cardinality", ["Cardinality"], "text"),
        ("CrossFilterDirection", ["CrossFilterDirection", "FilterDirection"], "text"),
        ("IsActive", ["IsActive", "Active"], "flag"),
    ],
    "metadata": [
        ("MetadataKey", ["Key", "Name", "MetadataKey"], "text"),
        ("MetadataValue", ["Value", "MetadataValue"], "text"),
    ],
}

# Tabular extracts archived as raw JSON, in archive order.
ARCHIVED_EXTRACTS = ["schema", "relationships", "dax_measures", "dax_tables",
                     "power_query", "m_parameters", "statistics"]


def reversed_lower_keys(fields: Column) -> Column:
    """The record's keys lower-cased, last key first. Built once per record;
    a position in it counts from the record's end, so the first match is the
    last key of its spelling."""
    return F.reverse(F.transform(F.map_keys(fields), lambda k: F.lower(k)))


def resolve_position(rev_keys: Column, aliases: list[str]) -> Column:
    """1-based position, in ``rev_keys``, of the winning key for ``aliases``;
    NULL when no key matches any alias."""
    hits = [F.array_position(rev_keys, F.lit(a.lower())) for a in aliases]
    picks = [F.when(h > 0, h) for h in hits]
    return picks[0] if len(picks) == 1 else F.coalesce(*picks)


def value_at(values: Column, position: Column) -> Column:
    """The value of the key at ``position`` of the reversed key list."""
    index = (F.size(values) - position + F.lit(1)).cast("int")
    return F.when(position.isNotNull(), F.element_at(values, index))

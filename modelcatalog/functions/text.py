"""Text and path expressions shared by the catalog jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utf16_length(c: Column) -> Column:
    """Length in UTF-16 code units: characters outside the basic plane count 2."""
    return (F.octet_length(F.encode(c, "UTF-16LE")) / 2).cast("int")


def file_name(path: Column) -> Column:
    """Text after the last '/'."""
    return F.substring_index(path, "/", -1)


def path_parts(path: Column) -> Column:
    """Path split on '/'; as an array it sorts component by component, each
    by code point, a list that is a prefix of another first."""
    return F.split(path, "/", -1)


def path_key(path: Column) -> Column:
    """Lower-hex SHA-256 of the path's UTF-16LE bytes: the registry's natural key."""
    return F.sha2(F.encode(path, "UTF-16LE"), 256)


def content_hash(content: Column) -> Column:
    """Lower-hex SHA-256 of the file bytes; NULL for unreadable files."""
    return F.sha2(content, 256)


def glob_regex(pattern: Column) -> Column:
    """Java regex for a file-name glob: '*' is any text, '?' one character,
    everything else literal and case-sensitive."""
    quoted = F.concat(F.lit(r"\Q"), pattern, F.lit(r"\E"))
    quoted = F.regexp_replace(quoted, r"\*", r"\\E.*\\Q")
    quoted = F.regexp_replace(quoted, r"\?", r"\\E.\\Q")
    return F.concat(F.lit("(?s)^"), quoted, F.lit("$"))


def under_root(path: Column, root: Column) -> Column:
    """True when ``path`` lies below folder ``root`` (not merely shares its prefix)."""
    return F.startswith(path, F.concat(root, F.lit("/")))


def first_line(text: Column) -> Column:
    return F.substring_index(text, "\n", 1)

"""Helpers for sanitizing string values and column names before writing."""

from pyspark.sql import Column
from pyspark.sql.functions import translate, when

# Strings treated as null in uploaded rows.
NULL_STRINGS = ("", "NULL")


def clean_text(text: Column) -> Column:
    """Remove square brackets, convert double quotes to single, and map ``NULL_STRINGS`` to null."""
    cleaned = translate(text, '"[]', "'")
    return when(~cleaned.isin(*NULL_STRINGS), cleaned)


def stored_name(name: str) -> str:
    """Normalize a column name for storage by replacing spaces with underscores."""
    return name.replace(" ", "_")


def to_stored_name(name: Column) -> Column:
    """Apply the ``stored_name`` normalization to a column of names."""
    return translate(name, " ", "_")


def quoted(name: str) -> str:
    """Quote a name as a Spark SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def string_literal(text: str) -> str:
    """Escape a string as a Spark SQL literal, for clauses that do not support bind parameters."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"

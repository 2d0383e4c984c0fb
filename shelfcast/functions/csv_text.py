"""RFC 4180 parsing as column expressions, to detect errors Spark's CSV reader cannot report."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    array_remove,
    array_size,
    concat,
    get,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

UTF8_BOM = "﻿"
DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"

# Possessive quantifiers keep matching linear and avoid stack overflows on long input.
_RECORD_PATTERN = r'(?:[^"\r\n]++|"[^"]*+"?+|\r(?!\n))++'
_FIELD_PATTERN = r'((?:[^",]++|"[^"]*+"|")*+),'


def split_records(content: Column) -> Column:
    """Split file content into records, skipping empty lines and preserving quoted line breaks."""
    without_bom = regexp_replace(content, rf"\A{UTF8_BOM}", "")
    return regexp_extract_all(without_bom, lit(_RECORD_PATTERN), 0)


def split_fields(record: Column) -> Column:
    """Split a record into fields, preserving their quotes."""
    quote_aware = regexp_extract_all(concat(record, lit(",")), lit(_FIELD_PATTERN), 1)
    return when(record.contains('"'), quote_aware).otherwise(split(record, ","))


def unquoted(field: Column) -> Column:
    inner = field.substr(lit(2), length(field) - 2)
    is_quoted = field.startswith('"') & field.endswith('"')
    return when(is_quoted, replace(inner, lit('""'), lit('"'))).otherwise(field)


def parse_header(record: Column) -> Column:
    return transform(split_fields(record), unquoted)


def get_field_by_name(name: str) -> Column:
    """Return the element of the ``fields`` column at the position of ``name`` in ``header``."""
    return get("fields", array_position("header", name).cast("int") - 1)


def header_has_once(name: str) -> Column:
    return array_size("header") - array_size(array_remove("header", name)) == 1

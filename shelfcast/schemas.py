"""Input and output schemas, and DataFrame schema validation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, raise_error, when
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    IntegralType,
    LongType,
    NullType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from shelfcast.functions.dates import ISO_DATE_FORMAT, parse_date_or_timestamp
from shelfcast.functions.text import quoted


class SchemaError(ValueError):
    """Raised when an input's columns do not match the expected schema."""


def _struct(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_TEXT = StringType()
_DAY = DateType()
_DOUBLE = DoubleType()
_LONG = LongType()

ORDERS = _struct(art=_TEXT, date=_DAY, orders=_DOUBLE, category=_TEXT)
ORDER_LINES = _struct(
    line_id=_LONG, art=_TEXT, date=_DAY, orders=_DOUBLE, category=_TEXT
)
ORDER_FEED = _struct(
    feed_id=_LONG, art=_TEXT, date=_DAY, orders=_DOUBLE, category=_TEXT
)
CATEGORY_HISTORY = _struct(period=_DAY, sales=_DOUBLE, category=_TEXT)
HOLIDAYS = _struct(date=_DAY)
FORECAST = _struct(date=_DAY, orders=_DOUBLE, art=_TEXT, category=_TEXT)
BLOCK_FORECAST = _struct(
    art=_TEXT, date=_DAY, block=IntegerType(), orders=_DOUBLE, category=_TEXT
)
ADJUSTED_FORECAST = _struct(
    date=_DAY,
    orders=_DOUBLE,
    art=_TEXT,
    category=_TEXT,
    day_of_week=IntegerType(),
    adjusted_orders=_DOUBLE,
)
PLAN_UPDATES = _struct(
    update_id=_LONG,
    art=_TEXT,
    date=_DAY,
    set_columns=ArrayType(_TEXT),
    set_values=ArrayType(_LONG),
)

# Source types that may be cast to each target type.
_COMPATIBLE_TYPES = {
    _TEXT: (StringType, IntegralType),
    _DAY: (StringType, TimestampType, TimestampNTZType),
    _DOUBLE: (StringType, NumericType),
    _LONG: (StringType, IntegralType),
    IntegerType(): (StringType, IntegralType),
}


def require_columns(df: DataFrame, names: list[str]) -> None:
    if missing := [name for name in names if df.columns.count(name) != 1]:
        raise SchemaError(
            f"columns {missing} must be present exactly once in {df.columns}"
        )


def conform_to_schema(
    df: DataFrame,
    schema: StructType,
    keep: Sequence[str] = (),
    date_formats: Sequence[str] = (ISO_DATE_FORMAT,),
) -> DataFrame:
    """Select and cast the columns of ``schema`` by name, dropping any others not in ``keep``.

    A missing column or incompatible type raises ``SchemaError`` immediately. A string that is not a
    valid date or number fails the Spark job that reads it, regardless of the session's ANSI mode.
    """
    require_columns(df, [*schema.names, *keep])
    cast_columns = [
        _cast_column(df.schema[field.name], field, date_formats) for field in schema
    ]
    return df.select(*cast_columns, *map(quoted, keep))


def _cast_column(
    source: StructField, target: StructField, date_formats: Sequence[str]
) -> Column:
    column = col(quoted(source.name))
    source_type = source.dataType.simpleString()
    target_type = target.dataType.simpleString()
    if source_type == target_type:
        return column
    if not isinstance(
        source.dataType, (NullType, *_COMPATIBLE_TYPES.get(target.dataType, ()))
    ):
        raise SchemaError(
            f"column {source.name} is {source_type}, but {target_type} is needed"
        )
    if not isinstance(source.dataType, StringType):
        return column.cast(target.dataType).alias(source.name)
    is_date = target.dataType == _DAY
    parsed = (
        parse_date_or_timestamp(column, date_formats)
        if is_date
        else column.try_cast(target.dataType)
    )
    parse_error = raise_error(
        concat(lit(f"unreadable value in column {source.name}: "), column)
    )
    return when(column != "", coalesce(parsed, parse_error)).alias(source.name)

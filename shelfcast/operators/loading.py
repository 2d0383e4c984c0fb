"""Prepare incoming rows for a target table: clean values, align schemas and validate keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    expr,
    lit,
    max_by,
    raise_error,
    struct,
    when,
)
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    NullType,
    StringType,
    StructField,
    StructType,
)

from shelfcast.functions.numeric import nan_to_null
from shelfcast.functions.text import clean_text, quoted, stored_name
from shelfcast.operators.lookup import Lookup
from shelfcast.schemas import SchemaError


class KeyViolation(ValueError):
    """Raised when rows violate a table's primary key. ``conflicts`` holds the offending keys."""

    def __init__(self, table: str, conflicts: DataFrame):
        super().__init__(
            f"the rows offered to {table} have null, repeated or already stored keys"
        )
        self.conflicts = conflicts


def prepare_incoming_rows(
    df: DataFrame,
    target_schema: StructType,
    by_position: bool = False,
    clean: bool = True,
) -> DataFrame:
    """Align ``df`` to ``target_schema``, optionally cleaning its values first."""
    if by_position:
        df = rename_by_position(df, target_schema.names)
    return align_by_name(clean_values(df) if clean else df, target_schema)


def clean_values(df: DataFrame) -> DataFrame:
    """Apply ``clean_text`` to every string column and replace NaN with null."""

    def clean_column(field: StructField) -> Column:
        column = col(quoted(field.name))
        if isinstance(field.dataType, StringType):
            column = clean_text(column)
        elif isinstance(field.dataType, (DoubleType, FloatType)):
            column = nan_to_null(column)
        return column.alias(field.name)

    return df.select(*map(clean_column, df.schema))


def align_by_name(df: DataFrame, target_schema: StructType) -> DataFrame:
    """Align columns to ``target_schema`` by their stored names, filling missing columns with null."""
    names = [
        name if name in target_schema.names else stored_name(name)
        for name in df.columns
    ]
    invalid_names = sorted(
        {
            name
            for name in names
            if name not in target_schema.names or names.count(name) > 1
        }
    )
    if invalid_names:
        raise SchemaError(
            f"columns {invalid_names} are repeated or not among {target_schema.names}"
        )
    df = df.toDF(*names)
    return df.select(
        *[
            (
                _cast_losslessly(df.schema[field.name], field)
                if field.name in names
                else lit(None).cast(field.dataType).alias(field.name)
            )
            for field in target_schema
        ]
    )


def rename_by_position(df: DataFrame, names: Sequence[str]) -> DataFrame:
    if len(names) != len(df.columns):
        raise SchemaError(
            f"{len(df.columns)} columns {df.columns} cannot become {list(names)}"
        )
    return df.toDF(*names)


def _cast_losslessly(source: StructField, target: StructField) -> Column:
    """Cast a column to the target type, failing the job on an invalid or lossy cast."""
    column = col(quoted(source.name))
    if source.dataType.simpleString() == target.dataType.simpleString():
        return column
    if source.dataType == NullType():
        return column.cast(target.dataType).alias(target.name)
    error_prefix = lit(
        f"column {target.name} ({target.dataType.simpleString()}) cannot hold "
    )
    cast_error = raise_error(concat(error_prefix, column.cast("string")))
    converted = column.try_cast(target.dataType)
    # Skip the round-trip check for strings (one value has many formats) and floats (approximate).
    if source.dataType != StringType() and target.dataType not in (
        StringType(),
        FloatType(),
    ):
        converted = when(converted.try_cast(source.dataType) == column, converted)
    return when(column.isNotNull(), coalesce(converted, cast_error)).alias(target.name)


def has_non_null_key(key: Sequence[str]) -> Column:
    return expr(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in key))


def latest_per_key(df: DataFrame, key: Sequence[str], order_col: str) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``order_col`` and dropping that column."""
    value_cols = [quoted(name) for name in df.columns if name not in (*key, order_col)]
    latest_df = df.groupBy(*key).agg(
        max_by(struct(*value_cols), order_col).alias("latest")
    )
    return latest_df.select(*key, "latest.*")


def validate_key(
    df: DataFrame, key: Sequence[str], table: str, target_df: DataFrame | None = None
) -> None:
    """Raise ``KeyViolation`` if a key contains a null, is duplicated or exists in ``target_df``."""
    conflicts = _find_key_conflicts(
        df, df.limit(0) if target_df is None else target_df, key
    )
    if not conflicts.isEmpty():
        raise KeyViolation(table, conflicts.select(*key))


def find_key_violations(
    df: DataFrame, target_df: DataFrame, key: Sequence[str], order_col: str
) -> DataFrame:
    """Return the ``order_col``, key and ``reason`` of each row that violates the primary key.

    The reason is the first that applies of ``null_key``, ``stored_key`` and ``repeated_key``. Among
    duplicates of a new key, the first row by ``order_col`` is considered valid.
    """
    conflicts = _find_key_conflicts(
        df.filter(has_non_null_key(key)),
        target_df,
        key,
        F.min(order_col).alias("first"),
    )
    reason = (
        when(~has_non_null_key(key), "null_key")
        .when(col("is_stored"), "stored_key")
        .when(col(order_col) > col("first"), "repeated_key")
    )
    joined_df = Lookup.computed(conflicts, key).attach(df.select(order_col, *key))
    return joined_df.select(order_col, *key, reason.alias("reason")).filter(
        "reason IS NOT NULL"
    )


def _find_key_conflicts(
    df: DataFrame, target_df: DataFrame, key: Sequence[str], *aggregates: Column
) -> DataFrame:
    key_counts = df.groupBy(*key).agg(count("*").alias("offered"), *aggregates)
    existing_keys = target_df.select(*key, lit(True).alias("is_stored"))
    joined_df = key_counts.join(existing_keys, list(key), "left")
    return joined_df.filter(
        ~has_non_null_key(key) | col("is_stored") | (col("offered") > 1)
    )


def update_rows(
    target_df: DataFrame, source_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return ``target_df`` with matching rows updated from the non-null values of ``source_df``."""
    return _merge_rows(
        target_df, source_df, key, "left", lambda value: value.isNotNull()
    )


def upsert_rows(
    target_df: DataFrame, source_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return ``target_df`` with ``source_df`` upserted. Source nulls overwrite existing values."""
    return _merge_rows(
        target_df, source_df, key, "full", lambda _: col("_new").isNotNull()
    )


def _merge_rows(
    target_df: DataFrame,
    source_df: DataFrame,
    key: Sequence[str],
    how: str,
    should_update: Callable[[Column], Column],
) -> DataFrame:
    new_values = {
        name: col("_new")[name] for name in source_df.columns if name not in key
    }
    updates = {
        name: when(should_update(value), value).otherwise(col(quoted(name)))
        for name, value in new_values.items()
    }
    packed_df = source_df.select(*key, struct(*map(quoted, new_values)).alias("_new"))
    merged_df = target_df.join(packed_df, list(key), how).withColumns(updates)
    return merged_df.select(*map(quoted, target_df.columns))


def find_changed_rows(
    source_df: DataFrame, target_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows of ``source_df`` that are new or changed relative to ``target_df``."""
    join_conditions = [
        f"fresh.{quoted(name)} {'=' if name in key else '<=>'} stored.{quoted(name)}"
        for name in source_df.columns
    ]
    return source_df.alias("fresh").join(
        target_df.alias("stored"), expr(" AND ".join(join_conditions)), "anti"
    )

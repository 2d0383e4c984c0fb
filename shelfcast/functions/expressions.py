"""Helpers for adding multiple SQL expressions to a DataFrame in a single projection."""

from collections.abc import Mapping

from pyspark.sql import DataFrame


def alias_expressions(expressions: Mapping[str, str]) -> list[str]:
    return [f"{sql} AS {name}" for name, sql in expressions.items()]


def with_expressions(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Append a column for each named SQL expression."""
    return df.selectExpr("*", *alias_expressions(expressions))

"""Spark catalog tables with primary key validation, updates and upserts on top of plain files.

Concurrent writes to the same table are not supported.
"""

import json
from collections.abc import Iterable, Mapping, Sequence
from typing import Any, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import DataType, StructType

from shelfcast.functions.text import quoted, stored_name, string_literal
from shelfcast.operators import loading
from shelfcast.schemas import require_columns
from shelfcast.sources.paths import StoragePath
from shelfcast.workspace import checkpoint_df, create_scratch_folder, unique_name

_KEY_PROPERTY = "shelfcast.key"
_VERSIONS_DIR = "/_versions/"

Columns = Mapping[str, str] | StructType


class TableNotFoundError(LookupError):
    """Raised when dropping a table that does not exist."""


class CatalogTable:
    """A Spark catalog table whose primary key is stored in its table properties."""

    def __init__(self, spark: SparkSession, schema: str, name: str):
        self.spark = spark
        self.identifier = f"{quoted(schema)}.{quoted(name)}"

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.identifier)

    def read(self) -> DataFrame:
        return self.spark.table(self.identifier)

    def columns(self) -> list[str]:
        """Return the column names in schema order."""
        return self.read().columns

    def key(self) -> list[str]:
        """Return the primary key columns, or an empty list if the table has no key."""
        return json.loads(self.properties().get(_KEY_PROPERTY, "[]"))

    def properties(self) -> dict[str, str]:
        return self._details().get("table_properties", {})

    def truncate(self) -> None:
        """Remove all rows and keep the table definition."""
        self.spark.sql(f"TRUNCATE TABLE {self.identifier}")

    def drop(self) -> None:
        """Drop the table and its data. Raise ``TableNotFoundError`` if it does not exist."""
        if not self.exists():
            raise TableNotFoundError(self.identifier)
        self.spark.sql(f"DROP TABLE {self.identifier}")

    def declare(
        self,
        columns: Columns,
        key: Sequence[str],
        storage_ddl: str,
        properties: Mapping[str, str],
    ) -> None:
        """Create the table if it does not exist, using the SQL clauses in ``storage_ddl``."""
        types = _parse_column_types(columns)
        if missing_keys := set(key) - set(types):
            raise ValueError(
                f"key columns {sorted(missing_keys)} are not among {list(types)}"
            )
        columns_ddl = ", ".join(
            f"{quoted(name)} {types[name].simpleString()}" for name in types
        )
        all_props = {**properties, _KEY_PROPERTY: json.dumps(list(key))}
        props_ddl = ", ".join(
            " = ".join(map(string_literal, entry)) for entry in all_props.items()
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.identifier} ({columns_ddl}) {storage_ddl}"
            f" TBLPROPERTIES ({props_ddl})"
        )

    def _details(self) -> dict[str, Any]:
        return json.loads(
            self.spark.sql(f"DESCRIBE EXTENDED {self.identifier} AS JSON").first()[0]
        )

    def required_key(self) -> list[str]:
        if key := self.key():
            return key
        raise ValueError(f"{self.identifier} has no key to match rows by")

    def _check_key(self, df: DataFrame, existing_df: DataFrame | None = None) -> None:
        if key := self.key():
            loading.validate_key(df, key, self.identifier, existing_df)

    def checked(self, updates_df: DataFrame) -> DataFrame:
        """Cast updates to the table's types, checkpoint them and validate key uniqueness."""
        columns = dict.fromkeys(
            [*self.required_key(), *map(stored_name, updates_df.columns)]
        )
        aligned_df = loading.align_by_name(updates_df, self.read().schema)
        updates_df = checkpoint_df(aligned_df.select(*map(quoted, columns)))
        self._check_key(updates_df)
        return updates_df

    def insert(self, df: DataFrame) -> None:
        """Insert rows, matching columns by position, without cleaning or validation."""
        # A streaming micro-batch belongs to a separate session with its own catalog cache.
        df.sparkSession.catalog.refreshTable(self.identifier)
        df.write.insertInto(self.identifier)
        self.spark.catalog.refreshTable(self.identifier)


def _parse_column_types(columns: Columns) -> dict[str, DataType]:
    if isinstance(columns, StructType):
        return {stored_name(field.name): field.dataType for field in columns}
    return {
        stored_name(name): DataType.fromDDL(type_ddl)
        for name, type_ddl in columns.items()
    }


class Table(CatalogTable):
    """A table with atomic writes.

    Every write other than an append creates a new version directory under the table root and then
    switches the table location to it. The previous version is deleted only if this instance wrote
    it; versions from earlier runs are retained until the table is dropped.

    Unless ``clean`` is false, incoming values go through ``loading.clean_values``.
    """

    def __init__(self, spark: SparkSession, schema: str, name: str):
        super().__init__(spark, schema, name)
        self._own_version: StoragePath | None = None

    def create(self, columns: Columns, key: Sequence[str] = ()) -> Self:
        """Create the table if it does not exist. An existing table is left unchanged."""
        self.declare(columns, key, "USING parquet", {})
        return self

    def append(self, df: DataFrame, clean: bool = True) -> None:
        """Append rows, matching columns by name. A primary key violation rejects all rows."""
        existing_df = self.read()
        df = loading.prepare_incoming_rows(df, existing_df.schema, clean=clean)
        self._check_key(df, existing_df)
        self.insert(df)

    def replace(self, df: DataFrame, clean: bool = True) -> None:
        """Overwrite all rows, matching columns by position."""
        df = loading.prepare_incoming_rows(
            df, self.read().schema, by_position=True, clean=clean
        )
        self._check_key(df)
        self._rewrite(df)

    def delete_where(self, condition: Column) -> None:
        """Delete rows where the condition is true. Rows where it is null are kept."""
        self._rewrite(self.read().filter(~condition.eqNullSafe(True)))

    def update_where(
        self, condition: Column, assignments: Mapping[str, Column]
    ) -> None:
        """Update rows where the condition is true. All expressions use the pre-update values."""
        existing_df = self.read()
        require_columns(existing_df, list(assignments))
        updates = {
            name: when(condition, value).otherwise(col(quoted(name)))
            for name, value in assignments.items()
        }
        updated_df = loading.align_by_name(
            existing_df.withColumns(updates), existing_df.schema
        )
        if set(assignments) & set(self.key()):
            self._check_key(updated_df)
        self._rewrite(updated_df)

    def update_by_key(self, updates_df: DataFrame) -> None:
        """Apply the non-null values in ``updates_df`` by primary key, ignoring unmatched keys."""
        self._rewrite(
            loading.update_rows(self.read(), self.checked(updates_df), self.key())
        )

    def upsert(self, df: DataFrame) -> None:
        """Upsert by primary key. Supplied columns overwrite existing values, even with nulls."""
        self._rewrite(loading.upsert_rows(self.read(), self.checked(df), self.key()))

    def drop(self) -> None:
        if self.exists():
            # Reset the location to the table root so that earlier versions are deleted too.
            self._point_at(self._root())
        super().drop()
        self._own_version = None

    def _root(self) -> str:
        details = self._details()
        if details["provider"] != "parquet" or details.get("partition_columns"):
            raise ValueError(f"{self.identifier} is not an unpartitioned Parquet table")
        return details["location"].rsplit(_VERSIONS_DIR, 1)[0]

    def _point_at(self, location: str) -> None:
        self.spark.sql(
            f"ALTER TABLE {self.identifier} SET LOCATION {string_literal(location)}"
        )

    def _rewrite(self, df: DataFrame) -> None:
        version = StoragePath(
            self.spark, f"{self._root()}{_VERSIONS_DIR}{unique_name('version')}"
        )
        version.make_folder()
        try:
            df.write.mode("append").parquet(str(version))
        except Exception:
            version.remove_own_folder()
            raise
        self._point_at(str(version))
        previous_version, self._own_version = self._own_version, version
        if previous_version:
            previous_version.remove_own_folder()


def create_schema(spark: SparkSession, name: str, location: str | None = None) -> str:
    """Create a schema if it does not exist, and return its name."""
    location_clause = f" LOCATION {string_literal(location)}" if location else ""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {quoted(name)}{location_clause}")
    return name


def create_scratch_schema(spark: SparkSession, prefix: str) -> str:
    """Create a new schema whose data is deleted on application exit, and return its name."""
    return create_schema(
        spark, unique_name(prefix), create_scratch_folder(spark, prefix)
    )


def copy_as_table(
    df: DataFrame, schema: str, name: str, key: Sequence[str] = ()
) -> Table:
    """Overwrite a table with ``df`` without cleaning, creating it from ``df.schema`` if needed."""
    table = Table(df.sparkSession, schema, name).create(df.schema, key)
    table.replace(df, clean=False)
    return table


def list_tables(
    spark: SparkSession, schemas: Iterable[str], prefix: str = ""
) -> list[tuple[str, str]]:
    """Return ``(schema, name)`` for each table whose name starts with the literal ``prefix``."""
    return [
        (schema, table.tableName)
        for schema in schemas
        for table in spark.sql(f"SHOW TABLES IN {quoted(schema)}").collect()
        if not table.isTemporary and table.tableName.startswith(prefix)
    ]


def run_query(
    spark: SparkSession,
    sql: str,
    params: Mapping[str, Any] | None = None,
    column_names: Sequence[str] | None = None,
) -> DataFrame:
    """Run SQL with bound ``:name`` parameters, optionally renaming result columns by position."""
    df = spark.sql(sql, args=dict(params or {}))
    return df if column_names is None else loading.rename_by_position(df, column_names)

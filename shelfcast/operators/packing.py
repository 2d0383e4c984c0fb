"""Packing of numeric features into a single array column.

Spark copies an array through a join, sort or shuffle several times faster than the equivalent
separate columns. Features therefore stay packed until the last step converts them to columns or a
vector.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import ArrayType, DataType, DoubleType, StructType

from shelfcast.functions.batches import as_lists, as_matrix, chunk_by_row_count
from shelfcast.functions.text import quoted

PACKED_COLUMN = "_packed"
WANTED_COLUMN = "_wanted"

# Approximate number of rows that a task sorts by date at a time.
_ROWS_BY_DATE = 30_000

Batches = Iterator[pa.RecordBatch]
# Non-empty record batches, each paired with a matrix of shape (features, rows).
Derived = Iterator[tuple[pa.RecordBatch, np.ndarray]]


class Packed(NamedTuple):
    """A DataFrame whose ``PACKED_COLUMN`` holds the features ``names``, in that order."""

    rows: DataFrame
    names: list[str]

    @classmethod
    def of(
        cls, df: DataFrame, names: Sequence[str], limit: float | None = None
    ) -> Self:
        """Pack the named columns; see ``to_double_array`` for ``limit``."""
        return cls(
            df.withColumn(PACKED_COLUMN, to_double_array(names, limit)).drop(*names),
            list(names),
        )

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> "Packed":
        """Apply a transformation that leaves the packed column unchanged."""
        return Packed(func(self.rows), self.names)

    def unpacked(self) -> DataFrame:
        """Expand the packed column into one column per feature, after the other columns."""
        columns = [f"{self.element(name)} AS {quoted(name)}" for name in self.names]
        return self.rows.selectExpr(f"* EXCEPT ({PACKED_COLUMN})", *columns)

    def element(self, name: str) -> str:
        """Return the SQL expression that extracts one feature."""
        return f"get({PACKED_COLUMN}, {self.names.index(name)})"


class Derivation(NamedTuple):
    """Lazily derived features that a task can consume without passing them back to Spark.

    Within a task, ``derive`` maps batches of ``source`` to rows of ``schema`` with the features
    ``names``. If ``source`` has ``WANTED_COLUMN``, only rows where it is true are emitted.
    ``dates`` is a superset of their dates that is cheaper to compute.
    """

    source: DataFrame
    derive: Callable[[Batches], Derived]
    schema: StructType
    names: list[str]
    dates: DataFrame

    @classmethod
    def of(cls, features: Packed) -> Self:
        """Wrap features that Spark has already computed."""
        df = features.rows

        def derive(batches: Batches) -> Derived:
            for batch in filter(
                len, (batch.filter(batch[WANTED_COLUMN]) for batch in batches)
            ):
                yield batch.drop_columns([PACKED_COLUMN, WANTED_COLUMN]), as_matrix(
                    batch[PACKED_COLUMN]
                ).T

        source = df.withColumn(WANTED_COLUMN, lit(True))
        return cls(
            source,
            derive,
            df.drop(PACKED_COLUMN).schema,
            features.names,
            df.select("date"),
        )

    def by_date(self) -> "Derivation":
        """Sort each chunk of rows by date, without a shuffle.

        Most features are determined by the date, and runs of equal values compress well on disk.
        """
        derive_unsorted = self.derive

        def derive(batches: Batches) -> Derived:
            for chunk in chunk_by_row_count(derive_unsorted(batches), _ROWS_BY_DATE):
                chunk_batches, matrices = zip(*chunk)
                batch = pa.concat_batches(chunk_batches)
                features = np.hstack(matrices)
                for indices in np.array_split(
                    pc.sort_indices(batch["date"]).to_numpy(), len(chunk)
                ):
                    yield batch.take(indices), features[:, indices]

        return self._replace(derive=derive)

    def with_column(
        self,
        name: str,
        data_type: DataType,
        compute: Callable[[pa.RecordBatch, np.ndarray], pa.Array],
    ) -> DataFrame:
        """Return the rows with an extra column computed from each batch and its features."""
        derive = self.derive

        def add_column(batches: Batches) -> Batches:
            for batch, features in derive(batches):
                yield batch.append_column(name, compute(batch, features))

        schema = StructType(list(self.schema.toNullable())).add(name, data_type)
        return self.source.mapInArrow(add_column, schema)

    def packed(self) -> Packed:
        df = self.with_column(
            PACKED_COLUMN,
            ArrayType(DoubleType()),
            lambda _, features: as_lists(features.T),
        )
        return Packed(df, self.names)


def clip_and_fill(values: np.ndarray, limit: float | None) -> np.ndarray:
    """Apply ``limit`` as ``to_double_array`` does, treating NaN as a missing value."""
    return values if limit is None else np.fmin(np.fmax(values, -limit), limit)


def to_double_array(names: Sequence[str], limit: float | None = None) -> Column:
    """Combine the named columns into an array of doubles.

    If ``limit`` is set, values are clipped to ``[-limit, limit]`` and nulls become ``-limit``.
    """
    elements = [f"double({quoted(name)})" for name in names]
    if limit is not None:
        elements = [
            f"least(greatest({value}, {-limit}D), {limit}D)" for value in elements
        ]
    return expr(f"array({', '.join(elements)})")

"""Join a lookup table with one row per key onto a large fact table with skewed keys."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import (
    BooleanType,
    DateType,
    IntegralType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from shelfcast.functions.text import quoted
from shelfcast.session import task_count
from shelfcast.workspace import checkpoint_df

BROADCAST_LIMIT_BYTES = 64 * 2**20


@dataclass(frozen=True)
class Lookup:
    """A lookup table with one row per join key, and its estimated size.

    A lookup within ``BROADCAST_LIMIT_BYTES`` is broadcast to avoid shuffling the fact table.
    A larger one uses a sort-merge join in which skewed keys are salted. Null keys never match
    unless ``match_nulls`` is set.
    """

    rows: DataFrame
    keys: Sequence[str]
    size_bytes: int
    match_nulls: bool = False

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], match_nulls: bool = False
    ) -> "Lookup":
        """Create a lookup, scanning ``df`` to estimate its size. It should be cheap to re-read."""
        return cls(df, keys, _size_in_bytes(df), match_nulls)

    @classmethod
    def computed(
        cls, df: DataFrame, keys: Sequence[str], match_nulls: bool = False
    ) -> "Lookup":
        """Checkpoint ``df`` to avoid recomputation, then create a lookup from it."""
        return cls.of(checkpoint_df(df), keys, match_nulls)

    @property
    def is_small(self) -> bool:
        """Whether the lookup is small enough to broadcast."""
        return self.size_bytes <= BROADCAST_LIMIT_BYTES

    def attach(self, facts: DataFrame, how: str = "left") -> DataFrame:
        """Join onto ``facts``; ``how`` is ``left``, ``inner``, ``semi`` or ``anti``."""
        if self.is_small:
            return self._join(facts, broadcast(self.rows), self.keys, how)

        skewed_keys = broadcast(self._frequent_keys(facts))
        if skewed_keys.isEmpty():
            return self._join(facts, self.rows.hint("merge"), self.keys, how)

        salt_count = coalesce("_shares", lit(1))
        salt = pmod(_deterministic_row_hash(facts), salt_count)
        salted_facts = self._join(facts, skewed_keys, self.keys, "left").withColumn(
            "_salt", salt
        )
        replicated_lookup = self._join(
            self.rows, skewed_keys, self.keys, "left"
        ).withColumn("_salt", explode(sequence(lit(0), salt_count - 1)))
        joined_df = self._join(
            salted_facts, replicated_lookup.hint("merge"), [*self.keys, "_salt"], how
        )
        return joined_df.drop("_shares", "_salt")

    def _frequent_keys(self, facts: DataFrame) -> DataFrame:
        """Return the skewed keys with the number of salt buckets for each.

        A skewed key has more rows than the average task, so there are fewer such keys than tasks.
        """
        key_counts = checkpoint_df(
            facts.groupBy(*self.keys).agg(count("*").alias("_rows"))
        )
        total_rows = key_counts.agg(F.sum("_rows")).first()[0] or 1
        salt_count = ceil(col("_rows") / (total_rows / task_count(facts.sparkSession)))
        return key_counts.select(*self.keys, salt_count.alias("_shares")).filter(
            "_shares > 1"
        )

    def _join(
        self, left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
    ) -> DataFrame:
        key_aliases = {key: f"_lookup_{key}" for key in keys}
        condition = [
            self._equal(col(key), col(alias)) for key, alias in key_aliases.items()
        ]
        return left.join(right.withColumnsRenamed(key_aliases), condition, how).drop(
            *key_aliases.values()
        )

    def _equal(self, left: Column, right: Column) -> Column:
        return left.eqNullSafe(right) if self.match_nulls else left == right


def _deterministic_row_hash(df: DataFrame) -> Column:
    """Hash each row's content so that it goes to the same partition when a task is retried.

    Floating-point columns are excluded because a recomputed sum may round differently.
    """
    exact_types = (StringType, IntegralType, DateType, TimestampType, TimestampNTZType)
    columns = [
        quoted(field.name)
        for field in df.schema
        if isinstance(field.dataType, exact_types)
    ]
    return xxhash64(lit(0), *columns)


def _size_in_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size as a fixed slot per value plus any variable-length data."""
    size_exprs = [str(16 + 8 * len(df.columns))]
    for field in df.schema:
        if not isinstance(field.dataType, (NumericType, BooleanType, DateType)):
            size_exprs.append(
                f"coalesce(octet_length(string({quoted(field.name)})), 0L)"
            )
    return df.selectExpr(f"sum({' + '.join(size_exprs)})").first()[0] or 0

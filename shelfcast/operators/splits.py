"""Time-based train/validation/test splits and expanding-window cross-validation folds."""

import datetime
from bisect import bisect_right
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, date_sub, datediff, lit, nullif, when

from shelfcast.operators.numbering import number_rows

VALIDATION_DAYS = 31
LONG_VALIDATION_DAYS = 75
NUM_FOLDS = 3

_TIME_ORDER = ("date", "art")


def split_label(last_date: Column, validation_days: int = VALIDATION_DAYS) -> Column:
    """Label rows ``test`` after ``last_date``, ``validation`` in the days up to it, else ``train``."""
    age_days = datediff(last_date, "date")
    return (
        when(age_days < 0, "test")
        .when(age_days < validation_days, "validation")
        .otherwise("train")
    )


def in_training_period(
    last_date: Column, validation_days: int = VALIDATION_DAYS
) -> Column:
    return col("date") <= date_sub(last_date, validation_days)


@dataclass(frozen=True)
class FoldSizes:
    """Sizes of expanding-window folds with equal, consecutive test sets at the end of the data."""

    rows: int
    count: int = NUM_FOLDS

    @property
    def test_rows(self) -> int:
        return self.rows // (self.count + 1)

    def train_rows(self, fold: int) -> int:
        return self.rows - (self.count - fold) * self.test_rows

    @property
    def first_positions(self) -> list[int]:
        """The start position of each test set; empty if there are too few rows to test on."""
        return (
            [self.train_rows(fold) for fold in range(self.count)]
            if self.test_rows
            else []
        )


@dataclass(frozen=True)
class Folds:
    """Folds defined by the date and product at which each test set starts."""

    sizes: FoldSizes
    starts: list[tuple[datetime.date, str]]

    @property
    def test_fold(self) -> Column:
        """The row's test fold index, or null. This is a plain expression and needs no shuffle."""
        date, art = col("date"), col("art")
        return _fold_index(
            [(date > d) | ((date == d) & (art >= a)) for d, a in self.starts]
        )

    def training(self, df: DataFrame, fold: int) -> DataFrame:
        return df.filter(coalesce(self.test_fold, lit(-1)) < fold)

    def testing(self, df: DataFrame, fold: int) -> DataFrame:
        return df.filter(self.test_fold == fold)


def find_fold_boundaries(df: DataFrame, num_folds: int = NUM_FOLDS) -> Folds:
    """Find the fold boundaries. ``df`` must be unique by date and product, and cheap to rescan.

    Daily row counts identify the days on which folds start, so only those days need sorting.
    """
    daily_counts = dict(sorted(df.groupBy("date").count().collect()))
    days = list(daily_counts)
    day_offsets = [0, *accumulate(daily_counts.values())]
    sizes = FoldSizes(day_offsets[-1], num_folds)
    if not sizes.test_rows:
        return Folds(sizes, [])

    day_indices = [
        bisect_right(day_offsets, position) - 1 for position in sizes.first_positions
    ]
    boundary_days = {days[index] for index in day_indices}
    start_positions = [
        position
        - day_offsets[index]
        + sum(daily_counts[day] for day in boundary_days if day < days[index])
        for position, index in zip(sizes.first_positions, day_indices)
    ]
    boundary_df = df.filter(col("date").isin(*boundary_days)).select(*_TIME_ORDER)
    starts = (
        number_rows(boundary_df, _TIME_ORDER)
        .rows.filter(col("position").isin(start_positions))
        .collect()
    )
    return Folds(sizes, sorted((start.date, start.art) for start in starts))


def assign_folds(df: DataFrame, num_folds: int = NUM_FOLDS) -> DataFrame:
    """Add each row's ``position``, ordered by date and product, and its ``test_fold`` index."""
    numbered = number_rows(df, _TIME_ORDER)
    start_positions = FoldSizes(numbered.row_count, num_folds).first_positions
    test_fold = _fold_index([col("position") >= start for start in start_positions])
    return numbered.rows.withColumn("test_fold", test_fold)


def _fold_index(start_conditions: list[Column]) -> Column:
    return nullif(
        reduce(add, [cond.cast("int") for cond in start_conditions], lit(-1)), lit(-1)
    )

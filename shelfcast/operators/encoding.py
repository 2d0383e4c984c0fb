"""Target encoding (Micci-Barreca, 2001): encode products and categories by their mean demand."""

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, exp, lit, try_divide, when

from shelfcast.operators.lookup import Lookup
from shelfcast.operators.splits import Folds
from shelfcast.workspace import checkpoint_df

# Smoothing per encoded column. Higher values make a level's weight grow more slowly with row count.
SMOOTHING = {"art": 500.0, "category": 12.0}
# Row count at which a level's mean and the overall mean are weighted equally.
SMOOTHING_MIDPOINT_ROWS = 20

ENCODED_NAMES = [f"{feature}_encoded" for feature in SMOOTHING]


def smoothed_mean(
    feature: str, row_count: Column, total: Column, prior: Column
) -> Column:
    """Shrink a level's mean towards ``prior``, more so for rare levels. Empty levels get ``prior``."""
    weight = 1 / (1 + exp((SMOOTHING_MIDPOINT_ROWS - row_count) / SMOOTHING[feature]))
    return coalesce(weight * try_divide(total, row_count) + (1 - weight) * prior, prior)


def level_totals(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute the encoding's sufficient statistics per key: ``row_count`` and ``total`` demand."""
    return df.groupBy(*keys).agg(
        count("*").alias("row_count"), F.sum("orders").alias("total")
    )


def roll_up_level_totals(totals: DataFrame, *keys: Column | str) -> DataFrame:
    """Roll up ``level_totals`` to a coarser grain."""
    return totals.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in ("row_count", "total")]
    )


def overall_mean(totals: DataFrame) -> DataFrame:
    return totals.agg(try_divide(F.sum("total"), F.sum("row_count")))


class TargetEncodings:
    """Fitted encodings, stored in ``levels`` as ``feature, level, row_count, prior, encoded``.

    A null category is treated as a separate level. Unseen values are encoded as the prior.
    """

    def __init__(self, levels: DataFrame, prior: float | None):
        self.levels = levels
        self.prior = prior

    @classmethod
    def fit(cls, train_df: DataFrame) -> "TargetEncodings":
        unpivoted_df = level_totals(train_df, *SMOOTHING).unpivot(
            ["row_count", "total"], list(SMOOTHING), "feature", "level"
        )
        totals = checkpoint_df(roll_up_level_totals(unpivoted_df, "feature", "level"))
        prior = overall_mean(totals.filter("feature = 'art'")).first()[0]
        stat_cols = col("row_count"), col("total"), col("prior")
        encoded = [
            when(totals.feature == name, smoothed_mean(name, *stat_cols))
            for name in SMOOTHING
        ]
        levels = totals.withColumn("prior", lit(prior).cast("double"))
        return cls(
            levels.withColumn("encoded", coalesce(*encoded)).drop("total"), prior
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TargetEncodings":
        levels = spark.read.parquet(path)
        first_row = levels.select("prior").first()
        return cls(levels, first_row.prior if first_row else None)

    def save(self, path: str) -> None:
        self.levels.write.mode("overwrite").parquet(path)

    def apply(self, df: DataFrame) -> DataFrame:
        """Add ``art_encoded`` and ``category_encoded``."""
        prior = lit(self.prior).cast("double")
        for lookup in self._lookups.values():
            df = lookup.attach(df)
        return df.withColumns({name: coalesce(name, prior) for name in self._lookups})

    @cached_property
    def _lookups(self) -> dict[str, Lookup]:
        lookups = {}
        for feature in SMOOTHING:
            feature_levels = self.levels.filter(col("feature") == feature).select(
                "level", "encoded"
            )
            name = f"{feature}_encoded"
            is_nullable = feature == "category"
            lookups[name] = Lookup.of(
                feature_levels.toDF(feature, name), [feature], match_nulls=is_nullable
            )
        return lookups


def encode_out_of_fold(df: DataFrame, folds: Folds) -> DataFrame:
    """Return the test rows with their ``fold``, encoded using only that fold's training rows.

    A single pass aggregates each level per time period. Each fold's encodings are then computed
    from the running totals of the preceding periods.
    """
    df = df.withColumn("fold", folds.test_fold)
    totals = checkpoint_df(level_totals(df, *SMOOTHING, "fold"))
    prior = try_divide("total", "row_count").alias("prior")
    priors = Lookup.computed(
        _totals_before_fold(totals).select("fold", prior), ["fold"]
    )
    test_df = df.filter("fold IS NOT NULL")
    for feature in SMOOTHING:
        encoded = smoothed_mean(feature, col("row_count"), col("total"), col("prior"))
        levels = priors.attach(_totals_before_fold(totals, feature), "inner")
        levels = levels.select(feature, "fold", encoded.alias(f"{feature}_encoded"))
        test_df = Lookup.computed(levels, [feature, "fold"], match_nulls=True).attach(
            test_df
        )
    return test_df


def _totals_before_fold(totals: DataFrame, *keys: str) -> DataFrame:
    """Return the running totals over all preceding folds.

    Each window partition has one row per fold; the training-only period (null fold) sorts first.
    """
    window = (
        Window.partitionBy(*keys)
        .orderBy("fold")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_totals = {name: F.sum(name).over(window) for name in ("row_count", "total")}
    return roll_up_level_totals(totals, *keys, "fold").withColumns(running_totals)

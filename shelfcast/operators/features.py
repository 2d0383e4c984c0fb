"""The feature table: calendar, harmonic, lag, exponential and rolling features per product-day."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_contains, col, collect_set, dayofyear, expr, get

from shelfcast import schemas
from shelfcast.functions import dates
from shelfcast.functions.expressions import with_expressions
from shelfcast.functions.text import quoted
from shelfcast.operators.demand import HORIZON_DAYS
from shelfcast.operators.ewm import add_exponential_means
from shelfcast.operators.feature_arrays import series_derivation
from shelfcast.operators.feature_spec import DEFAULT_FEATURES, FeatureSpec
from shelfcast.operators.packing import PACKED_COLUMN, Packed
from shelfcast.operators.rolling import add_lags, add_rolling_statistics

CALENDAR_NAMES = [*dates.calendar_parts(), "is_holiday"]


def add_calendar(df: DataFrame, holidays: DataFrame | None = None) -> DataFrame:
    """Add the ``CALENDAR_NAMES`` columns, using the fixed holidays if ``holidays`` is not given."""
    if holidays is None:
        is_holiday = dates.is_public_holiday("date")
    else:
        # The set of distinct dates is small, and unlike a join, a subquery avoids copying wide rows.
        holiday_dates = schemas.conform_to_schema(holidays, schemas.HOLIDAYS).agg(
            collect_set("date")
        )
        is_holiday = array_contains(holiday_dates.scalar(), col("date"))
    calendar_df = with_expressions(df, dates.calendar_parts())
    return calendar_df.withColumn("is_holiday", is_holiday.cast("int"))


def add_harmonics(df: DataFrame) -> DataFrame:
    """Add the ``dates.HARMONIC_NAMES`` columns."""
    return Packed(
        df.withColumn(PACKED_COLUMN, harmonic_array(df)), dates.HARMONIC_NAMES
    ).unpacked()


def harmonic_array(df: DataFrame) -> Column:
    """Look up each row's ``dates.HARMONIC_NAMES`` values in an array precomputed by day of year."""
    harmonics_by_day = expr(
        f"transform(sequence(1, 366), day -> {dates.harmonics('day')})"
    )
    harmonics_subquery = (
        df.sparkSession.range(1, numPartitions=1).select(harmonics_by_day).scalar()
    )
    return get(harmonics_subquery, dayofyear("date") - 1)


def add_date_features(df: DataFrame, holidays: DataFrame | None = None) -> DataFrame:
    """Add calendar and harmonic features. They widen the rows, so add them after any shuffle."""
    return add_harmonics(add_calendar(df, holidays))


def demand_features(
    series: DataFrame, spec: FeatureSpec = DEFAULT_FEATURES
) -> DataFrame:
    """Compute ``spec.names`` as window expressions, for callers that select only a few features."""
    df = add_exponential_means(add_lags(series, spec), spec.ewm_decays, HORIZON_DAYS)
    return add_rolling_statistics(df, spec).selectExpr(
        *schemas.ORDERS.names, *spec.names
    )


def build_feature_table(
    series: DataFrame,
    holidays: DataFrame | None = None,
    spec: FeatureSpec = DEFAULT_FEATURES,
) -> DataFrame:
    """Derive every feature (191 by default) from series of ``art, date, orders, category``."""
    demand = series.select(*schemas.ORDERS.names)
    return expand_features(series_derivation(demand, spec).by_date().packed(), holidays)


def expand_features(features: Packed, holidays: DataFrame | None = None) -> DataFrame:
    """Unpack the feature array and add the date features in a single projection.

    Spark splits the generated code for a projection this wide into small methods. One with somewhat
    under a hundred columns would generate a single method too large for the JVM to compile.
    """
    df = add_calendar(features.rows, holidays)
    return df.withColumn("_waves", harmonic_array(df)).selectExpr(
        *[quoted(name) for name in features.rows.columns if name != PACKED_COLUMN],
        *[f"{features.element(name)} AS {quoted(name)}" for name in features.names],
        *CALENDAR_NAMES,
        *[
            f"get(_waves, {index}) AS {name}"
            for index, name in enumerate(dates.HARMONIC_NAMES)
        ],
    )

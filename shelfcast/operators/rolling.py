"""Lags and rolling statistics of each product's demand.

Every statistic is derived from a few aggregates of its window frame: sums, central moments, min and
max, the product and the sorted values. Spark recomputes a sliding frame for every row, so partial
aggregates are computed once over a short segment, and each long frame combines lagged segments.
Nothing is subtracted from a running total, so an outlier has no effect once it leaves the frame.

The expressions are SQL strings, which are much faster to build than equivalent ``Column`` trees.
Select the columns you need afterwards: Catalyst prunes the rest.
"""

from collections.abc import Callable
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, covar_pop, expr, product, var_pop

from shelfcast.functions.expressions import with_expressions
from shelfcast.functions.frames import QUANTILES
from shelfcast.operators.demand import product_date_window
from shelfcast.operators.feature_spec import DEFAULT_FEATURES, FeatureSpec

SERIES_WINDOW = "PARTITION BY art ORDER BY date"

_SEGMENT_ROWS = 30


class _PartialAggregate(NamedTuple):
    """A per-segment aggregate and the function that combines the results of adjacent segments."""

    aggregate: Column
    combine: Callable[[list[str]], str] = " + ".join


def _make_sql_combiner(function: str) -> Callable[[list[str]], str]:
    return lambda parts: (
        f"{function}({', '.join(parts)})" if len(parts) > 1 else parts[0]
    )


def _lag_sql(column: str, offset: int) -> str:
    return f"lag({column}, {offset}) OVER ({SERIES_WINDOW})" if offset else column


def add_lags(series: DataFrame, spec: FeatureSpec = DEFAULT_FEATURES) -> DataFrame:
    """Add ``lag_<k>``: the product's orders k rows earlier."""
    return with_expressions(
        series, {f"lag_{k}": _lag_sql("orders", k) for k in spec.lags}
    )


def add_rolling_statistics(
    series: DataFrame, spec: FeatureSpec = DEFAULT_FEATURES
) -> DataFrame:
    """Add the ``spec.rolling_names`` columns to the output of ``add_lags``.

    A statistic is null unless every value in its frame is present.
    """
    df = _add_frame_statistics(_add_frame_aggregates(series, spec), spec)
    lagged_variances = {
        f"_earlier_variance_{k}_{n}": _lag_sql(f"variance_{n}", k)
        for k in spec.lags
        for n in spec.frames
    }
    df = _add_autocorrelations(with_expressions(df, lagged_variances), spec)
    return df.selectExpr(*series.columns, *spec.rolling_names)


def _add_frame_aggregates(series: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Add ``_<aggregate>_<n>`` for every frame length n."""
    partial_aggs = {
        "count": _PartialAggregate(count("orders")),
        "sum": _PartialAggregate(F.sum("orders")),
        "moment": _PartialAggregate(expr("sum(orders * _row)")),
        "min": _PartialAggregate(F.min("orders"), _make_sql_combiner("least")),
        "max": _PartialAggregate(F.max("orders"), _make_sql_combiner("greatest")),
        "product": _PartialAggregate(product("orders"), " * ".join),
        "values": _PartialAggregate(
            collect_list("orders"), _make_sql_combiner("concat")
        ),
    }
    lengths, frame_exprs = set(), {}
    for n in spec.frames:
        segments = {
            offset: min(_SEGMENT_ROWS, n - offset)
            for offset in range(0, n, _SEGMENT_ROWS)
        }
        lengths.update(segments.values())
        frame_exprs[f"_first_row_{n}"] = f"_row - {spec.gap + n - 1}"
        for name, partial_agg in partial_aggs.items():
            parts = [
                _lag_sql(f"_piece_{name}_{length}", offset)
                for offset, length in segments.items()
            ]
            frame_exprs[f"_{name}_{n}"] = partial_agg.combine(parts)
        frame_exprs |= {
            f"_comoment_{k}_{n}": _comoment_sql(segments, k) for k in (0, *spec.lags)
        }
    aggregates = {
        **{name: partial_agg.aggregate for name, partial_agg in partial_aggs.items()},
        "covariance_0": var_pop("orders"),
        **{f"covariance_{k}": covar_pop("orders", f"lag_{k}") for k in spec.lags},
    }
    segment_cols = {}
    for length in sorted(lengths):
        window = product_date_window().rowsBetween(1 - spec.gap - length, -spec.gap)
        for name, aggregate in aggregates.items():
            segment_cols[f"_piece_{name}_{length}"] = aggregate.over(window)
    numbered = with_expressions(
        series, {"_row": f"row_number() OVER ({SERIES_WINDOW})"}
    )
    return with_expressions(numbered.withColumns(segment_cols), frame_exprs).drop(
        *segment_cols
    )


def _comoment_sql(segments: dict[int, int], lag: int) -> str:
    """Build SQL for the co-moment of a frame's values and the values ``lag`` rows earlier.

    Adding within-segment and between-segment terms (Chan, Golub and LeVeque 1979) avoids
    catastrophic cancellation. ``segments`` maps each segment's offset to its length.
    """

    def mean_sql(offset: int, shift: int) -> str:
        return f"{_lag_sql(f'_piece_sum_{segments[offset]}', offset + shift)} / {segments[offset]}"

    terms = [
        f"{size} * {_lag_sql(f'_piece_covariance_{lag}_{size}', offset)}"
        for offset, size in segments.items()
    ]
    for a, b in combinations(segments, 2):
        delta_product = " * ".join(
            f"({mean_sql(a, shift)} - {mean_sql(b, shift)})" for shift in (0, lag)
        )
        terms.append(
            f"{segments[a] * segments[b] / sum(segments.values())}D * {delta_product}"
        )
    return " + ".join(terms)


def _quantile_sql(sorted_values: str, n: int, probability: float) -> str:
    lower_index, fraction = divmod(probability * (n - 1), 1)
    low = f"{sorted_values}[{int(lower_index)}]"
    high = f"{sorted_values}[{int(lower_index) + 1}]"
    return f"{low} + ({high} - {low}) * {fraction}D" if fraction else low


def _add_frame_statistics(aggregates: DataFrame, spec: FeatureSpec) -> DataFrame:
    base_exprs, derived_exprs = {}, {}
    for n in spec.frames:
        complete_frame_exprs = {
            f"sum_{n}": f"_sum_{n}",
            f"min_{n}": f"_min_{n}",
            f"max_{n}": f"_max_{n}",
            f"variance_{n}": f"if(_min_{n} = _max_{n}, 0D, _comoment_0_{n} / {n - 1})",
            # NaN arises only when an overflow is multiplied by zero; adding 0 turns -0 into 0.
            f"cumprod_{n}": f"nanvl(_product_{n}, 0D) + 0D",
            f"_sorted_{n}": f"sort_array(_values_{n})",
            # The sum of each value times its offset from the middle of the frame.
            f"_tilt_{n}": f"_moment_{n} - (_first_row_{n} + {(n - 1) / 2}D) * _sum_{n}",
        }
        for name, sql in complete_frame_exprs.items():
            base_exprs[name] = f"if(_count_{n} = {n}, {sql}, NULL)"
        derived_exprs |= {
            f"cumsum_{n}": f"sum_{n}",
            f"mean_{n}": f"sum_{n} / {n}",
            f"ma_{n}": f"sum_{n} / {n}",
            # Weights rise linearly from 1 to 2: 1.5 + (offset from the middle) / (n - 1).
            f"weighted_ma_{n}": f"sum_{n} / {n} + _tilt_{n} / {1.5 * n * (n - 1)}D",
            f"trend_{n}": f"if(min_{n} = max_{n}, 0D, _tilt_{n} / {n * (n * n - 1) / 12}D)",
            f"range_{n}": f"max_{n} - min_{n}",
            f"std_{n}": f"sqrt(variance_{n})",
            f"cv_{n}": f"try_divide(sqrt(variance_{n}), sum_{n} / {n})",
        }
        for name, probability in QUANTILES.items():
            derived_exprs[f"{name}_{n}"] = _quantile_sql(f"_sorted_{n}", n, probability)
    return with_expressions(with_expressions(aggregates, base_exprs), derived_exprs)


def _add_autocorrelations(statistics: DataFrame, spec: FeatureSpec) -> DataFrame:
    columns = {}
    for k in spec.lags:
        for n in spec.frames:
            std_product = f"sqrt(variance_{n} * _earlier_variance_{k}_{n})"
            covariance = f"_comoment_{k}_{n} / {n - 1}"
            # Clamp to [-1, 1], as rounding can push a perfect correlation just out of range.
            correlation = f"least(greatest({covariance} / {std_product}, -1D), 1D)"
            columns[f"cov_orders_lag{k}_{n}"] = (
                f"CASE WHEN {std_product} > 0 THEN {covariance} WHEN {std_product} = 0 THEN 0D END"
            )
            columns[f"corr_orders_lag{k}_{n}"] = (
                f"if({std_product} > 0, {correlation}, NULL)"
            )
    return with_expressions(statistics, columns)

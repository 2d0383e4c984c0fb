"""DuckDB SQL equivalents of ``features``, computing each statistic directly over its window."""

from shelfcast.queries.demand_sql import CLEANING_CTES

_FRAME_LENGTHS = (31, 60, 90)
_SERIES_WINDOW = "PARTITION BY art ORDER BY date"


def _expand_frame_templates(**templates: str) -> dict[str, str]:
    """Expand SQL templates for each frame length ``{n}``, where ``f{n}`` is the named window."""
    return {
        f"{name}_{n}": f"if(count(orders) OVER f{n} = {n}, {sql.format(n=n)}, NULL)"
        for name, sql in templates.items()
        for n in _FRAME_LENGTHS
    }


def _harmonic_expressions() -> dict[str, str]:
    columns = {}
    for period in (365, 180, 90, 60, 28, 14):
        for order in (1, 2, 3):
            for func in ("sin", "cos"):
                name = f"{func}_{period}_{order}"
                angle = f"2 * pi() * {order}"
                columns[name] = f"{func}({angle} * dayofyear(date) / {period})"
                columns[f"{name}_shift"] = (
                    f"{func}({angle} * (dayofyear(date) + 28) / {period})"
                )
                columns[f"log_{name}"] = f"ln(1 + abs({columns[name]}))"
    return columns


def _autocorrelation_expressions() -> dict[str, str]:
    columns = {}
    for k in _FRAME_LENGTHS:
        for n in _FRAME_LENGTHS:
            is_complete = f"count(orders + back_{k}) OVER f{n} = {n}"
            has_variance = " AND ".join(
                f"min({col}) OVER f{n} < max({col}) OVER f{n}"
                for col in ("orders", f"back_{k}")
            )
            agg_suffix = f"(orders, back_{k}) OVER f{n}"
            columns[f"corr_orders_lag{k}_{n}"] = (
                f"if({is_complete} AND {has_variance}, corr{agg_suffix}, NULL)"
            )
            columns[f"cov_orders_lag{k}_{n}"] = (
                f"if({is_complete}, covar_samp{agg_suffix}, NULL)"
            )
    return columns


def _exponential_mean_sql(alpha: str) -> str:
    values = f"list(orders) OVER ({_SERIES_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND 31 PRECEDING)"
    weight = f"pow(1 - {alpha}, place - 31 - j)"
    return (
        f"list_sum(list_transform({values}, lambda y, j: y * {weight}))"
        f" / list_sum(list_transform(range(1, place - 30), lambda j: {weight}))"
    )


_CALENDAR = {
    "day_of_week": "(isodow(date) - 1)::INT",
    "month": "month(date)::INT",
    "year": "year(date)::INT",
    "quarter": "quarter(date)::INT",
    "day_of_month": "day(date)::INT",
    "day_of_year": "dayofyear(date)::INT",
    "week_of_year": "week(date)::INT",
    "is_weekend": "(isodow(date) >= 6)::INT",
    "week_of_month": "(day(date) // 7 + 1)::INT",
    "is_holiday": "(date IN (SELECT date FROM holiday_dates))::INT",
}
_LAGS = {f"lag_{k}": f"back_{k}" for k in _FRAME_LENGTHS}
_EXPONENTIAL_MEANS = {
    "ewm_alpha_0_01_shift_31": _exponential_mean_sql("0.01"),
    "ewm_span_5_shift_31": _exponential_mean_sql("1 / 3"),
    "ewm_halflife_1_shift_31": _exponential_mean_sql("1 / 2"),
    "ewm_com_0_5_shift_31": _exponential_mean_sql("2 / 3"),
}
_AVERAGES = _expand_frame_templates(
    weighted_ma=(
        "list_sum(list_transform(list(orders) OVER f{n},"
        " lambda y, j: y * (1 + (j - 1) / ({n} - 1)))) / (1.5 * {n})"
    ),
    ma="avg(orders) OVER f{n}",
    mean="avg(orders) OVER f{n}",
    sum="sum(orders) OVER f{n}",
    cumsum="sum(orders) OVER f{n}",
)
_EXTREMES = _expand_frame_templates(
    max="max(orders) OVER f{n}",
    min="min(orders) OVER f{n}",
    range="max(orders) OVER f{n} - min(orders) OVER f{n}",
)
_DISPERSION = _expand_frame_templates(
    std="list_stddev_samp(list(orders) OVER f{n})",
    variance="list_var_samp(list(orders) OVER f{n})",
    cv="list_stddev_samp(list(orders) OVER f{n}) / nullif(avg(orders) OVER f{n}, 0)",
)
_QUANTILES = _expand_frame_templates(
    quantile_25="quantile_cont(orders, 0.25) OVER f{n}",
    median="quantile_cont(orders, 0.5) OVER f{n}",
    quantile_75="quantile_cont(orders, 0.75) OVER f{n}",
)
_PRODUCTS = _expand_frame_templates(
    cumprod="if(bool_or(orders = 0) OVER f{n}, 0, product(orders) OVER f{n})"
)
_TRENDS = _expand_frame_templates(trend="regr_slope(orders, place) OVER f{n}")

ALL_FEATURES = {
    **_LAGS,
    **_EXPONENTIAL_MEANS,
    **_AVERAGES,
    **_EXTREMES,
    **_DISPERSION,
    **_QUANTILES,
    **_PRODUCTS,
    **_TRENDS,
    **_autocorrelation_expressions(),
    **_CALENDAR,
    **_harmonic_expressions(),
}


def build_feature_query(
    features: dict[str, str], base_columns: str = "art, date"
) -> str:
    """Build a query that computes the given features over the ``series`` table."""
    lags = ", ".join(
        f"lag(orders, {k}) OVER ({_SERIES_WINDOW}) AS back_{k}" for k in _FRAME_LENGTHS
    )
    windows = [
        f"f{n} AS ({_SERIES_WINDOW} ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING)"
        for n in _FRAME_LENGTHS
    ]
    columns = [f'{sql} AS "{name}"' for name, sql in features.items()]
    return f"""
    SELECT {base_columns}, {", ".join(columns)}
    FROM (SELECT *, row_number() OVER ({_SERIES_WINDOW}) AS place, {lags} FROM series)
    WINDOW {", ".join(windows)}"""


FEATURE_TABLE = f"WITH {CLEANING_CTES} {build_feature_query(ALL_FEATURES, 'art, date, orders, category')}"
CALENDAR_FEATURES = f"WITH {CLEANING_CTES} {build_feature_query(_CALENDAR)}"
HARMONIC_FEATURES = (
    f"WITH {CLEANING_CTES} {build_feature_query(_harmonic_expressions())}"
)
LAG_FEATURES = f"WITH {CLEANING_CTES} {build_feature_query(_LAGS, 'art, date, orders')}"
EXPONENTIAL_MEANS = f"WITH {CLEANING_CTES} {build_feature_query(_EXPONENTIAL_MEANS)}"
MOVING_AVERAGES = f"WITH {CLEANING_CTES} {build_feature_query(_AVERAGES)}"
ROLLING_EXTREMES = f"WITH {CLEANING_CTES} {build_feature_query(_EXTREMES)}"
ROLLING_DISPERSION = f"WITH {CLEANING_CTES} {build_feature_query(_DISPERSION)}"
ROLLING_QUANTILES = f"WITH {CLEANING_CTES} {build_feature_query(_QUANTILES)}"
ROLLING_PRODUCTS = f"WITH {CLEANING_CTES} {build_feature_query(_PRODUCTS)}"
ROLLING_TRENDS = f"WITH {CLEANING_CTES} {build_feature_query(_TRENDS)}"
ROLLING_AUTOCORRELATIONS = (
    f"WITH {CLEANING_CTES} {build_feature_query(_autocorrelation_expressions())}"
)

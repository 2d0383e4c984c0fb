"""Exponentially weighted means over each product's full history, at a fixed cost per row.

The weighted sum at row i is ``decay^i`` times the running sum of ``value / decay^row``. That
running sum would overflow on a long series, so it is reset for every block of rows, and the
decayed totals of the completed blocks are carried forward.
"""

from collections.abc import Mapping
from math import log10

from pyspark.sql import DataFrame

from shelfcast.functions.expressions import alias_expressions, with_expressions
from shelfcast.operators.rolling import SERIES_WINDOW

# Within a block, values are scaled up by at most this many orders of magnitude.
_MAX_SCALE_DIGITS = 150

_WITHIN_BLOCK_WINDOW = "PARTITION BY art, _block ORDER BY date ROWS UNBOUNDED PRECEDING"
_PRECEDING_ROWS_WINDOW = "PARTITION BY art ORDER BY _block, date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def add_exponential_means(
    series: DataFrame, decays: Mapping[str, float], shift: int
) -> DataFrame:
    """Add an exponentially weighted mean of orders, lagged ``shift`` rows, per name in ``decays``.

    The value ``shift + j`` rows back has weight ``decay^j``. Nulls have zero weight, and the mean
    is null until the first non-null value.
    """
    if not all(0 < decay < 1 for decay in decays.values()):
        raise ValueError(f"decays must lie strictly between 0 and 1: {dict(decays)}")
    block_size = max(1, int(_MAX_SCALE_DIGITS / -log10(min(decays.values()))))

    sum_terms, mean_exprs = {}, {}
    for name, decay in decays.items():
        weight = f"pow({decay}D, -_offset)"
        sum_terms[f"_sum_{name}"] = f"_shifted * {weight}"
        sum_terms[f"_weight_{name}"] = f"if(_shifted IS NULL, 0D, {weight})"
        value_sum, weight_sum = (
            f"{sum_col} + aggregate(_finished, 0D,"
            f" (carry, block) -> (carry + block.{sum_col}) * {decay**block_size}D)"
            for sum_col in (f"_sum_{name}", f"_weight_{name}")
        )
        mean_exprs[name] = f"try_divide({value_sum}, {weight_sum})"

    block_totals = (
        f"if(_offset = {block_size - 1}, struct({', '.join(sum_terms)}), NULL)"
    )
    steps = [
        {
            "_index": f"row_number() OVER ({SERIES_WINDOW}) - 1",
            "_shifted": f"lag(orders, {shift}) OVER ({SERIES_WINDOW})",
        },
        {"_block": f"_index div {block_size}", "_offset": f"_index % {block_size}"},
        {
            sum_col: f"sum(coalesce({term}, 0D)) OVER ({_WITHIN_BLOCK_WINDOW})"
            for sum_col, term in sum_terms.items()
        },
        {"_finished": f"collect_list({block_totals}) OVER ({_PRECEDING_ROWS_WINDOW})"},
    ]
    df = series
    for step in steps:
        df = with_expressions(df, step)
    return df.selectExpr(*series.columns, *alias_expressions(mean_exprs))

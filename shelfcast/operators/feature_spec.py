"""Specification of the features derived from a product's demand history."""

from dataclasses import dataclass

from shelfcast.operators.demand import HORIZON_DAYS

# Statistics of each rolling frame. ``ma`` is an alias of ``mean`` and ``cumsum`` of ``sum``, as
# consumers of the feature table use both names; ``cumprod`` is the product over the frame.
FRAME_STATISTICS = (
    "weighted_ma",
    "ma",
    "mean",
    "sum",
    "cumsum",
    "max",
    "min",
    "range",
    "std",
    "variance",
    "cv",
    "quantile_25",
    "median",
    "quantile_75",
    "cumprod",
    "trend",
)

# Smoothing factors of the exponential means, each named after its usual parameterisation.
EWM_ALPHAS = {
    "alpha_0_01": 0.01,
    "span_5": 1 / 3,
    "halflife_1": 1 / 2,
    "com_0_5": 2 / 3,
}


@dataclass(frozen=True)
class FeatureSpec:
    """Window frame sizes and lags, measured in rows per product rather than calendar days.

    A frame ends ``gap`` rows before the current row. With the default of 1, only the first
    forecast day has rolling features; with ``gap=31`` every forecast day has them.
    """

    frames: tuple[int, ...] = (31, 60, 90)
    lags: tuple[int, ...] = (31, 60, 90)
    gap: int = 1

    def __post_init__(self):
        if min(self.frames) < 2 or min(self.lags) < 1 or self.gap < 1:
            raise ValueError("frames need at least 2 rows; lags and the gap at least 1")

    @property
    def memory(self) -> int:
        """The lookback, in rows, required by the lag and rolling features."""
        return max(HORIZON_DAYS, self.gap - 1 + max(self.frames) + max(self.lags))

    @property
    def lag_names(self) -> list[str]:
        return [f"lag_{lag}" for lag in self.lags]

    @property
    def ewm_decays(self) -> dict[str, float]:
        """The per-row decay factor of each exponential mean, keyed by feature name."""
        return {
            f"ewm_{name}_shift_{HORIZON_DAYS}": 1 - alpha
            for name, alpha in EWM_ALPHAS.items()
        }

    def frame_names(self, *statistics: str) -> list[str]:
        return [
            f"{statistic}_{frame}" for statistic in statistics for frame in self.frames
        ]

    @property
    def autocorrelation_names(self) -> list[str]:
        return [
            f"{statistic}_orders_lag{lag}_{frame}"
            for lag in self.lags
            for frame in self.frames
            for statistic in ("corr", "cov")
        ]

    @property
    def rolling_names(self) -> list[str]:
        return [*self.frame_names(*FRAME_STATISTICS), *self.autocorrelation_names]

    @property
    def names(self) -> list[str]:
        return [*self.lag_names, *self.ewm_decays, *self.rolling_names]


DEFAULT_FEATURES = FeatureSpec()

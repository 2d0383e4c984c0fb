"""Compute all of a product's demand history features at once, packed into one array per row.

``rolling`` and ``ewm`` define the same features as window expressions, which Catalyst prunes to
the selected columns. Models and feature tables always need every feature, so here each task builds
feature arrays from its sorted Arrow batches. This is about as fast as reading precomputed features,
so only the demand itself has to be stored.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from shelfcast import schemas
from shelfcast.functions import frames
from shelfcast.functions.batches import as_matrix, rebatch_by_series
from shelfcast.operators.demand import HORIZON_DAYS, by_product
from shelfcast.operators.feature_spec import DEFAULT_FEATURES, FeatureSpec
from shelfcast.operators.packing import (
    WANTED_COLUMN,
    Batches,
    Derivation,
    Derived,
    Packed,
    clip_and_fill,
)

# Each state row expands to HORIZON_DAYS rows, so this many yield an output batch of typical size.
_STATES_PER_BATCH = 128


def series_features(
    series: DataFrame,
    spec: FeatureSpec = DEFAULT_FEATURES,
    wanted: Column | None = None,
    limit: float | None = None,
    feature_names: Sequence[str] | None = None,
) -> Packed:
    """Add ``spec.names``, or the subset ``feature_names``, to series with one row per product-day.

    Only rows matching ``wanted`` are returned; the others are used as history. For ``limit``, see
    ``packing.to_double_array``.
    """
    return series_derivation(series, spec, wanted, limit, feature_names).packed()


def series_derivation(
    series: DataFrame,
    spec: FeatureSpec = DEFAULT_FEATURES,
    wanted: Column | None = None,
    limit: float | None = None,
    feature_names: Sequence[str] | None = None,
    partitioner: Callable[[DataFrame], DataFrame] = by_product,
) -> Derivation:
    """Return ``series_features`` as a ``Derivation``, for use within the task that computes them.

    ``partitioner`` repartitions the rows and must keep each product in a single partition.
    """
    columns, feature_names = series.columns, list(feature_names or spec.names)

    def derive_features(batches: Batches) -> Derived:
        for batch, sizes in rebatch_by_series(batches, "art"):
            output_mask = batch[WANTED_COLUMN].to_numpy(zero_copy_only=False)
            series_mask = np.logical_or.reduceat(output_mask, np.cumsum(sizes) - sizes)
            if not series_mask.any():
                continue
            output_batch = batch.select(columns).filter(output_mask)
            history_mask = np.repeat(series_mask, sizes)
            orders = batch["orders"].to_numpy(zero_copy_only=False)[history_mask]
            output_mask, sizes = output_mask[history_mask], sizes[series_mask]
            lagged_orders = frames.lag_values(orders, sizes, HORIZON_DAYS)
            means = {
                name: frames.exponential_mean(lagged_orders, sizes, decay)[output_mask]
                for name, decay in spec.ewm_decays.items()
            }
            yield output_batch, _build_feature_matrix(
                means | _compute_window_features(orders, sizes, output_mask, spec),
                feature_names,
                limit,
            )

    is_output_row = lit(True) if wanted is None else wanted.eqNullSafe(True)
    sorted_df = (
        partitioner(series)
        .sortWithinPartitions("art", "date")
        .withColumn(WANTED_COLUMN, is_output_row)
    )
    return Derivation(
        sorted_df, derive_features, series.schema, feature_names, series.select("date")
    )


def next_block_features(
    state: DataFrame,
    spec: FeatureSpec,
    extra_cols: Sequence[str] = (),
    limit: float | None = None,
) -> Packed:
    """Return the forecast block after a ``product_state``, with features matching a full rebuild."""
    return next_block_derivation(state, spec, extra_cols, limit).packed()


def next_block_derivation(
    state: DataFrame,
    spec: FeatureSpec,
    extra_cols: Sequence[str] = (),
    limit: float | None = None,
) -> Derivation:
    """Return ``next_block_features`` as a ``Derivation``, for use within the task that computes them."""
    passthrough_cols = ["art", "category", *extra_cols]
    output_cols = [*schemas.ORDERS.names, *extra_cols]

    def build_next_block(states: pa.RecordBatch) -> tuple[pa.RecordBatch, np.ndarray]:
        recent_orders = as_matrix(states["recent"])
        orders = np.pad(
            recent_orders, ((0, 0), (0, HORIZON_DAYS)), constant_values=np.nan
        ).ravel()
        sizes = np.full(len(states), spec.memory + HORIZON_DAYS)
        state_indices, day_offsets = np.divmod(
            np.arange(len(states) * HORIZON_DAYS, dtype=np.int32), HORIZON_DAYS
        )
        output_indices = state_indices * sizes[0] + spec.memory + day_offsets
        features = _exponential_means_from_state(
            states, spec
        ) | _compute_window_features(orders, sizes, output_indices, spec)
        dates = (
            states["last_date"].cast(pa.int32()).to_numpy()[state_indices]
            + day_offsets
            + 1
        )
        output_batch = states.select(passthrough_cols).take(state_indices)
        output_batch = output_batch.append_column(
            "date", pa.array(dates).cast(pa.date32())
        )
        output_batch = output_batch.append_column(
            "orders", pa.nulls(len(output_batch), pa.float64())
        )
        return output_batch.select(output_cols), _build_feature_matrix(
            features, spec.names, limit
        )

    def derive_features(batches: Batches) -> Derived:
        for batch in batches:
            for start in range(0, len(batch), _STATES_PER_BATCH):
                yield build_next_block(batch.slice(start, _STATES_PER_BATCH))

    source_df = state.selectExpr(
        *passthrough_cols,
        "last_date",
        "concat(earlier, latest) AS recent",
        "decayed",
        "row_count",
    )
    schema = StructType([*schemas.ORDERS, *(state.schema[name] for name in extra_cols)])
    block_dates_expr = (
        f"explode(sequence(last_date + 1, last_date + {HORIZON_DAYS})) AS date"
    )
    dates = state.select("last_date").distinct().selectExpr(block_dates_expr)
    return Derivation(source_df, derive_features, schema, spec.names, dates)


def _exponential_means_from_state(
    states: pa.RecordBatch, spec: FeatureSpec
) -> dict[str, np.ndarray]:
    """Compute the next block's exponential means, resuming from the decayed sums in ``states``."""
    latest_orders = np.nan_to_num(as_matrix(states["recent"])[:, -HORIZON_DAYS:])
    sizes = np.full(len(states), HORIZON_DAYS + 1)
    row_counts = np.maximum(
        states["row_count"].to_numpy()[:, None] + np.arange(1 - HORIZON_DAYS, 1), 0
    )
    means = {}
    for initial_sums, (name, decay) in zip(
        as_matrix(states["decayed"]).T, spec.ewm_decays.items()
    ):
        sums = frames.decayed_sums(
            np.column_stack([initial_sums, latest_orders]).ravel(), sizes, decay
        )
        weights = np.where(
            row_counts > 0, (1 - decay**row_counts) / (1 - decay), np.nan
        )
        means[name] = (sums.reshape(len(states), -1)[:, 1:] / weights).ravel()
    return means


def _compute_window_features(
    orders: np.ndarray, sizes: np.ndarray, selection: np.ndarray, spec: FeatureSpec
) -> dict[str, np.ndarray]:
    """Compute lag and rolling features for the rows in ``selection``, a mask or index array."""
    features = {
        name: frames.lag_values(orders, sizes, lag)[selection]
        for name, lag in zip(spec.lag_names, spec.lags)
    }
    for frame_size in spec.frames:
        features |= frames.frame_statistics(
            orders, sizes, selection, frame_size, spec.gap, spec.lags
        )
    return features


def _build_feature_matrix(
    features: dict[str, np.ndarray], feature_names: Sequence[str], limit: float | None
) -> np.ndarray:
    return clip_and_fill(np.array([features[name] for name in feature_names]), limit)

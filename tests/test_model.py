from math import inf, isfinite

import numpy as np
import pytest
from shelfcast.operators import demand
from shelfcast.operators.features import demand_features
from shelfcast.queries import forecasting
from shelfcast.queries.demand import future_horizon, prepare_daily_demand
from shelfcast.workspace import RunFolder


def test_predict_next_block_raises_on_empty_demand(spark, empty_dir):
    with pytest.raises(ValueError, match="no demand"):
        forecasting.predict_next_block(spark, empty_dir)

import pytest

from shelfcast import schemas
from shelfcast.operators import splits
from shelfcast.operators.encoding import TargetEncodings
from tests.support import assert_same_rows, column, day, create_series_df


def test_target_encodings_match_expected_values(spark):
    rows = [
        ("a", day(0), 2.0, None),
        ("a", day(1), 4.0, None),
        ("b", day(0), 12.0, "b"),
    ]
    encodings = TargetEncodings.fit(spark.createDataFrame(rows, schemas.ORDERS))
    input_df = spark.createDataFrame(
        [("a", None), ("b", "b"), ("c", "a")], ["art", "category"]
    )
    encoded_df = encodings.apply(input_df)
    assert column(encoded_df, "art_encoded", "art") == pytest.approx(
        [4.526997, 8.943007, 6]
    )
    assert column(encoded_df, "category_encoded", "art") == pytest.approx(
        [5.452723, 7.021944, 6]
    )


def test_ten_rows_yield_three_test_folds_of_two_rows(spark):
    folds_df = splits.assign_folds(create_series_df(spark, a=[1] * 10))
    assert column(folds_df, "test_fold") == [None] * 4 + [0, 0, 1, 1, 2, 2]


@pytest.mark.parametrize(
    ("products", "days"), [(3, 1), (23, 1), (11, 2), (7, 9), (1, 13)]
)
def test_fold_boundaries_match_global_sort(spark, products, days):
    df = create_series_df(
        spark, **{f"p{index}": [1] * days for index in range(products)}
    )
    folds = splits.find_fold_boundaries(df)
    actual_df = df.withColumn("test_fold", folds.test_fold)
    assert_same_rows(actual_df, splits.assign_folds(df).drop("position"))
    assert folds.training(df, 1).count() == folds.sizes.train_rows(1)
    assert folds.testing(df, 1).count() == folds.sizes.test_rows

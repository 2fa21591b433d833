"""Tests for filtering a materialised feature table to its complete rows."""

from spotwatt.operators.catalog import apply_column_specs
from spotwatt.operators.feature_table import get_base_column_spec
from spotwatt.operators.selection import build_model_input
from spotwatt.runtime import materialise
from spotwatt.settings import PRICE, ZONE, Splits
from tests.support import INF, NAN, physical_plan, make_hourly_series, collect_tuples


def test_filter_pushdown_on_materialised_table_returns_same_rows(
    spark, session_setting
):
    session_setting("spark.sql.maxMetadataStringLength", "1000")
    prices_df = make_hourly_series(spark, A=[-1.0, 2.0, 3.0, 4.0, None, NAN])
    joined_df = prices_df.join(
        make_hourly_series(spark, "wind", A=[-1.0, INF, NAN, None, 5.0, 6.0]),
        [ZONE, "ts"],
    )
    features_df = materialise(
        apply_column_specs(
            joined_df, [get_base_column_spec(name, PRICE) for name in joined_df.columns]
        ),
        "features",
    )
    filtered_df = build_model_input(features_df, ["wind"], Splits(), is_stored=True)
    assert collect_tuples(filtered_df) == collect_tuples(
        build_model_input(features_df, ["wind"], Splits())
    ) and collect_tuples(filtered_df, PRICE) == [(-1.0,), (2.0,)]
    assert "IsNotNull(wind)" in physical_plan(filtered_df)

"""Scalability checks on physical plans: shuffle counts, join strategies, filter pushdown and skew handling."""

import re

import pytest
from pyspark.sql import functions as F

from spotwatt.operators.frames import join_dimension
from spotwatt.operators.series import Series
from spotwatt.plans import (
    evaluation,
    extracts,
    features,
    forecasts,
    ingest,
    runs,
    weather,
)
from spotwatt.runtime import ROWS_PER_TASK
from spotwatt.settings import ZONE


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("query", "most_shuffles"),
    [
        (extracts.csv_series_contract, 0),
        (features.leak_free_features, 2),
        (features.multi_step_targets, 2),
        (ingest.fill_gaps_interpolate, 2),
        (ingest.missing_runs, 2),
        (evaluation.residual_band, 2),
        (evaluation.residuals_by_direction, 2),
        (evaluation.residuals_by_quantile, 3),
    ],
)
def test_window_functions_share_shuffles(
    spark, sample_data, plan_of, query, most_shuffles
):
    assert (
        plan_of(query(spark, sample_data)).count("Exchange hashpartitioning")
        <= most_shuffles
    )


@pytest.mark.parametrize(
    "query",
    [
        extracts.currency_backfill,
        features.holiday_proximity,
        features.load_known_at_prediction_time,
        features.long_weekends,
        forecasts.baseline_seasonal_naive,
        forecasts.fit_ridge_per_zone,
        forecasts.recursive_day_ahead_forecast,
        forecasts.rolling_origin_backtest,
        ingest.align_series,
        runs.champion_registry,
        runs.experiment_leaderboard,
        weather.scan_covered_weather,
        weather.weather_merge_diagnostics,
    ],
)
def test_plan_requires_no_broadcast_cross_join_single_partition_or_python_udf(
    spark, sample_data, plan_of, session_setting, query
):
    session_setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert not re.findall(
        "Broadcast|Cartesian|SinglePartition|Python|Pandas",
        plan_of(query(spark, sample_data)),
    )


def test_sample_week_filter_is_pushed_down(
    spark, sample_data, plan_of, session_setting
):
    session_setting("spark.sql.maxMetadataStringLength", "1000")
    plan = plan_of(evaluation.sample_week_residuals(spark, sample_data))
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(ts.*LessThan\(ts", plan)


def test_join_dimension_uses_skew_join_when_broadcast_is_disabled(
    spark, plan_of, session_setting
):
    session_setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    session_setting(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "50k"
    )
    session_setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "50k")
    skewed_df = spark.range(0, 200_000, numPartitions=8).selectExpr(
        "if(id % 4 > 0, 0, id % 1000) as k", "id"
    )
    joined_df = join_dimension(
        skewed_df, skewed_df.groupBy("k").agg(F.max("id").alias("last")), ["k"], "left"
    )
    assert joined_df.toArrow().num_rows == 200_000
    assert "skew=true" in plan_of(joined_df)


def test_window_size_is_bounded_when_timestamps_cluster_within_one_second(
    spark, session_setting
):
    session_setting(ROWS_PER_TASK, "1000")
    skewed_df = spark.range(30_000).selectExpr(
        f"if(id % 3 = 0, 'hot', string(id % 100)) as {ZONE}",
        "timestamp_micros(id) as ts",
    )
    window_sizes_df = Series((ZONE,)).over_rows(
        skewed_df,
        lambda df, window: df.withColumn("seen", F.count("*").over(window)),
        before=168,
    )
    n_rows, max_window_size = window_sizes_df.agg(F.count("*"), F.max("seen")).first()
    assert n_rows == 30_000 and max_window_size <= 1000

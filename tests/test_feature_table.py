"""Tests for covariates, the feature table and its column specs, and feature selection."""

import random
from dataclasses import replace
from datetime import date

import pytest

from spotwatt.errors import DataError, SettingsError
from spotwatt.operators import catalog, covariates, selection
from spotwatt.operators.feature_table import FeatureContext, build_features
from spotwatt.operators.series import Series
from spotwatt.runtime import create_local_df
from spotwatt.settings import (
    OPTIONAL_BLOCKS,
    PRICE,
    STANDARD_BLOCKS,
    ZONE,
    FeatureSettings,
    FeatureSelection,
    Splits,
)
from tests.support import (
    NAN,
    assert_same_rows,
    column,
    make_feed_row,
    make_table_df,
    hour,
    make_zone_row,
    physical_plan,
    collect_dicts,
    make_hourly_series,
    collect_tuples,
    utc,
)

ZONES = Series((ZONE,))
SMALL_FEATURE_SETTINGS = FeatureSettings(
    blocks=STANDARD_BLOCKS + OPTIONAL_BLOCKS,
    lag_periods=(2, 1, 2),
    rolling_windows=(3,),
    derivative_orders=(1,),
    smooth_windows=(2,),
    availability_lags={"load_mw": 2, "gas_mw": 1},
    weather_sites=2,
    flow_borders=1,
)


@pytest.fixture(scope="module")
def context(spark):
    weather_rows = [
        (site, hour(n), base + n, 5.0)
        for site, base in (("north", 0.0), ("south", 100.0))
        for n in range(60)
    ]
    flow_rows = [
        make_feed_row(n, hour(n), neighbour=name, flow_mw=float(n))
        for n in range(72)
        for name in ("B", "elsewhere")
    ]
    return FeatureContext(
        zones=make_table_df(
            spark,
            "market_zones",
            [make_zone_row(sites=["south", "north", "ignored"], neighbours=["B"])],
        ),
        holiday_rules=make_table_df(
            spark, "holiday_rules", [{"country": "AA", "rule_month": 1, "rule_day": 1}]
        ),
        weather=create_local_df(
            spark,
            "site string, ts timestamp, wind_speed_100m double, cloud_cover double",
            weather_rows,
        ),
        flow_feed=make_table_df(spark, "flow_feed", flow_rows),
    )


@pytest.fixture(scope="module")
def clean(spark):
    prices_df = make_hourly_series(spark, A=[float(n * n) for n in range(72)])
    return prices_df.selectExpr(
        "*",
        f"{PRICE} + 1 as load_mw",
        f"sqrt({PRICE}) as wind_mw",
        "false as is_imputed",
    )


@pytest.fixture(scope="module")
def table(clean, context):
    return build_features(clean, context, SMALL_FEATURE_SETTINGS)


def test_every_block_adds_its_columns_in_order(table):
    expected = {
        **{ZONE: "A", "ts": hour(4), PRICE: 16.0, "is_imputed": False, "wind_mw": 4.0},
        **{
            "hour": 4,
            "day_of_week": 0,
            "month": 1,
            "week_of_year": 1,
            "is_holiday": True,
            "is_workday": False,
        },
        **{
            "days_to_next_holiday": 0,
            "days_since_last_holiday": 0,
            "is_long_weekend": True,
        },
        **{"load_mw_lag2h": 5.0, "flow1_lag1h": 3.0},
        **{"site1__wind_speed_100m": 104.0, "site1__cloud_cover": 5.0},
        **{"site2__wind_speed_100m": 4.0, "site2__cloud_cover": 5.0},
        **{
            "site1__wind_speed_100m_diff_1_w3": 1.0,
            "site2__wind_speed_100m_diff_1_w3": 1.0,
        },
        **{"lag_1h": 9.0, "lag_2h": 4.0},
        **{
            "rolling_mean_3h": pytest.approx(29 / 3),
            "rolling_std_3h": pytest.approx((109 / 3) ** 0.5),
        },
        f"{PRICE}_diff_1_w2": 6.0,
    }
    assert list(collect_dicts(table, "ts")[4].items()) == list(expected.items())
    specs = {spec.name: spec for spec in catalog.get_column_specs(table)}
    assert (
        specs["load_mw_lag2h"].derived_from,
        specs["load_mw_lag2h"].availability_lag_hours,
    ) == ("load_mw", 2)
    assert (specs["wind_mw"].group, specs["is_imputed"].role, specs[PRICE].role) == (
        "external",
        "meta",
        "target",
    )


def test_blocks_can_be_disabled(clean):
    lags_only_df = build_features(
        clean, FeatureContext(), replace(SMALL_FEATURE_SETTINGS, blocks=("lag",))
    )
    assert catalog.get_feature_names(lags_only_df) == ["wind_mw", "lag_1h", "lag_2h"]
    with pytest.raises(SettingsError, match="need weather and zones"):
        build_features(
            clean,
            FeatureContext(),
            replace(SMALL_FEATURE_SETTINGS, blocks=("weather",)),
        )


def test_local_calendar_ends_holiday_at_local_midnight(clean, context):
    features_df = build_features(
        clean,
        context,
        replace(
            SMALL_FEATURE_SETTINGS,
            blocks=("calendar", "long_weekend"),
            local_calendar=True,
        ),
    )
    around_midnight = collect_tuples(
        features_df, "ts", "hour", "is_holiday", "is_long_weekend"
    )[22:24]
    assert around_midnight == [(hour(22), 23, True, True), (hour(23), 0, False, False)]


def test_lagging_leaky_features_matches_excluding_current_target(clean, context, table):
    lagged_df = selection.lag_leaky_features(table)
    assert_same_rows(
        lagged_df.toArrow(),
        build_features(
            clean, context, replace(SMALL_FEATURE_SETTINGS, include_current=False)
        ).toArrow(),
    )
    assert selection.lag_leaky_features(lagged_df) is lagged_df


def test_leak_free_features_ignore_current_and_future_prices(spark):
    settings = replace(
        SMALL_FEATURE_SETTINGS,
        blocks=("lag", "rolling", "derivative"),
        include_current=False,
    )
    prices_df = make_hourly_series(
        spark, A=[1.0, 2.0, 4.0, 8.0, 16.0, 32.0], B=[1.0, 2.0, 4.0, 8.0, -500.0, 32.0]
    )
    rows = collect_dicts(
        build_features(prices_df, FeatureContext(), settings).drop(PRICE), "ts", ZONE
    )
    assert [
        {**row_a, ZONE: "B"} == row_b for row_a, row_b in zip(rows[::2], rows[1::2])
    ] == [True] * 5 + [False]


@pytest.mark.parametrize(
    ("chosen", "features"),
    [
        (FeatureSelection(columns=("lag_2h", "hour")), ["hour", "lag_2h"]),
        (
            FeatureSelection(groups=("lags",), columns=("lag_1h",)),
            ["lag_1h", "lag_2h", "rolling_mean_3h", "rolling_std_3h"],
        ),
        (
            FeatureSelection(groups=("derivatives", "flow")),
            ["flow1_lag1h", f"{PRICE}_diff_1_w2"],
        ),
        (
            FeatureSelection(weather_variables=("cloud_cover",)),
            ["site1__cloud_cover", "site2__cloud_cover"],
        ),
        (
            FeatureSelection(weather_sites=(2,)),
            ["site2__wind_speed_100m", "site2__cloud_cover"],
        ),
        (
            FeatureSelection(weather_variables=("cloud_cover",), weather_sites=(2,)),
            ["site2__cloud_cover"],
        ),
    ],
)
def test_selections_resolve_in_table_order(table, chosen, features):
    assert selection.resolve_selection(table, chosen) == features


@pytest.mark.parametrize(
    "chosen",
    [
        FeatureSelection(groups=("moon",)),
        FeatureSelection(columns=(PRICE,)),
        FeatureSelection(weather_sites=(3,)),
        FeatureSelection(groups=()),
    ],
)
def test_rejects_unknown_and_empty_selections(table, chosen):
    with pytest.raises(SettingsError):
        selection.resolve_selection(table, chosen)


def test_model_input_drops_rows_only_for_nulls_in_selected_columns(table):
    model_input_df = selection.build_model_input(
        table, ["lag_2h"], Splits(date(2024, 1, 2), date(2024, 1, 3))
    )
    assert collect_tuples(model_input_df.groupBy("split").count()) == [
        ("test", 24),
        ("train", 22),
        ("val", 24),
    ]


def test_column_specs_must_match_dataframe_columns(clean):
    with pytest.raises(
        DataError, match=r"undeclared columns: \['ts'\]; absent columns: \['ghost'\]"
    ):
        catalog.apply_column_specs(
            clean.select(ZONE, "ts"),
            [catalog.ColumnSpec(ZONE, "base"), catalog.ColumnSpec("ghost", "lag")],
        )


def test_publication_lags_replace_covariates_and_skip_missing_columns(spark):
    load_df = make_hourly_series(spark, "load_mw", A=[1.0, None, 3.0, 4.0])
    lagged_df = covariates.apply_publication_lags(
        load_df, ZONES, {"load_mw": 1, "wind_mw": 1}
    )
    assert lagged_df.columns == [ZONE, "ts", "load_mw_lag1h"]
    assert column(lagged_df, "load_mw_lag1h") == [None, 1.0, None, 3.0]
    with pytest.raises(SettingsError, match="at least 1"):
        covariates.apply_publication_lags(load_df, ZONES, {"load_mw": 0})


def test_load_as_of_join_matches_brute_force(spark, either_way):
    rng = random.Random(4)
    load_rows = []
    for record_id in range(60):
        offset = rng.randint(0, 60) / 2
        value = rng.choice([NAN, float(record_id), float(record_id)])
        load_rows.append(
            make_feed_row(
                record_id,
                hour(offset),
                landed_at=hour(offset + rng.choice([-3, 0.5, 1, 9])),
                load_mw=value,
            )
        )
    joined_df = covariates.add_load_as_of(
        make_hourly_series(spark, A=[1.0] * 45),
        make_table_df(spark, "load_feed", load_rows),
    )

    def compute_expected(as_of_hour):
        available_rows = [
            row
            for row in load_rows
            if row["ts"] <= hour(as_of_hour - 1)
            and row["landed_at"] <= hour(as_of_hour)
        ]
        candidates = [
            (row["ts"], row["load_mw"])
            for row in available_rows
            if row["load_mw"] == row["record_id"]
        ]
        return hour(as_of_hour), *max(candidates, default=(None, None))

    assert collect_tuples(joined_df, "ts", "load_ts", "load_mw") == [
        compute_expected(as_of_hour) for as_of_hour in range(45)
    ]


def test_validate_weather_rejects_duplicate_keys_and_logs_missing_sites(
    context, caplog
):
    covariates.validate_weather(context.weather, context.zones)
    assert "site=ignored" in caplog.text
    with pytest.raises(DataError, match="repeated keys"):
        covariates.validate_weather(
            context.weather.union(context.weather.limit(1)), context.zones
        )


def test_weather_diagnostics_flag_constant_wind_generation(clean, context):
    def collect_diagnostics(market_df):
        return collect_tuples(
            covariates.weather_merge_diagnostics(
                market_df, context.zones, context.weather, 3
            )
        )

    assert collect_diagnostics(clean) == [
        ("A", 72, 12, 12, 72, pytest.approx(1), False)
    ]
    assert collect_diagnostics(clean.selectExpr(ZONE, "ts", "0.1d as wind_mw")) == [
        ("A", 72, 12, 12, 72, None, True)
    ]


def test_no_shuffle_or_sort_after_window_functions(clean, context, session_setting):
    session_setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    post_window_plan = physical_plan(
        build_features(clean, context, SMALL_FEATURE_SETTINGS)
    ).split("Window [")[0]
    assert "Join" in post_window_plan
    assert "Exchange" not in post_window_plan and "Sort [" not in post_window_plan


@pytest.mark.parametrize("in_place", [False, True])
def test_weather_join_matches_irregular_timestamps_exactly(spark, in_place):
    rng = random.Random(5)
    timestamps = [hour(n / 2, utc(1970, 1, 1)) for n in range(-400, 400)]
    rain_by_key = {
        (site, ts): rng.choice([None, rng.random()])
        for site in "xy"
        for ts in rng.sample(timestamps, 500)
    }
    sites_by_zone = {
        "A": ["x", "y", "x", "y"],
        "B": [None, "y"],
        "C": None,
        "D": ["absent"],
    }
    input_rows = [
        (zone, ts)
        for zone in (*sites_by_zone, "unlisted")
        for ts in sorted(rng.choices(timestamps, k=80))
    ]
    joined_df = covariates.add_weather(
        create_local_df(spark, f"{ZONE} string, ts timestamp", input_rows),
        make_table_df(
            spark,
            "market_zones",
            [make_zone_row(zone, sites=sites) for zone, sites in sites_by_zone.items()],
        ),
        create_local_df(
            spark,
            "site string, ts timestamp, rain double",
            [(*key, rain) for key, rain in rain_by_key.items()],
        ),
        3,
        in_place,
    )

    def compute_expected(zone, ts):
        sites = [*(sites_by_zone.get(zone) or []), None, None, None][:3]
        return zone, ts, *(rain_by_key.get((site, ts)) for site in sites)

    assert collect_tuples(joined_df) == [compute_expected(*row) for row in input_rows]

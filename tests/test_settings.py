from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from spotwatt.errors import SettingsError
from spotwatt.settings import FeatureSelection, Settings, digest


def test_from_mapping_overrides_only_specified_keys():
    settings = Settings.from_mapping(
        {"splits": {"val_end": date(2024, 3, 1)}, "selection": {"groups": ["lags"]}}
    )
    assert settings.splits.val_end == date(2024, 3, 1)
    assert settings.selection == FeatureSelection(groups=("lags",))
    assert settings.features == Settings().features


def test_example_file_matches_defaults():
    assert (
        Settings.from_file(str(Path(__file__).parents[1] / "settings.example.toml"))
        == Settings()
    )


@pytest.mark.parametrize(
    ("values", "complaint"),
    [
        ({"ingets": {}}, "unknown key in settings: ingets"),
        ({"ingest": {"max_gaps": 2}}, "unknown key in settings.ingest"),
        ({"ingest": {"max_gap_periods": "2"}}, "max_gap_periods can't be '2'"),
        ({"ingest": {"max_gap_periods": -1}}, "at least 0"),
        ({"ingest": {"resolution": "monthly"}}, "unknown resolution"),
        ({"ingest": {"fill_method": "spline"}}, "unknown fill method"),
        ({"ingest": {"zones": [" "]}}, "blank"),
        ({"ingest": {"generation_sources": ["tidal"]}}, "unknown generation source"),
        (
            {"ingest": {"generation_sources": ["nuclear"]}},
            "give nuclear_mw an availability lag",
        ),
        ({"splits": {"train_end": date(2024, 6, 30)}}, "must come before"),
        ({"features": {"blocks": ["moon"]}}, "unknown feature block"),
        (
            {"features": {"availability_lags": {"load_mw": 0}}},
            "publication lag must be at least 1",
        ),
        ({"features": {"availability_lags": {"lode_mw": 1}}}, "unknown covariate"),
        ({"features": {"lag_periods": [1, 0]}}, "lag period"),
        (
            {
                "features": {"blocks": ["weather_derivative"]},
                "ingest": {"weather_variables": ["cloud_cover"]},
            },
            "derive",
        ),
        ({"evaluation": {"metrics": ["mae", "mape"]}}, "unknown metric: mape"),
        ({"evaluation": {"metrics": ["rmse"]}}, "unknown primary metric"),
        ({"tracking": {"tags": {"params_hash": "x"}}}, "reserved"),
        ({"serving": {"ranges": {"hour": [23, 0]}}}, "low, high"),
        ({"serving": {"watermark_minutes": -1}}, "at least 0"),
        ({"model": {"min_gain": 1.0}}, "min_gain must lie"),
        ({"tracking": {"alias": " "}}, "blank"),
        ({"storage": {"dataset_buckets": 0}}, "at least 1"),
    ],
)
def test_rejects_invalid_settings(values, complaint):
    with pytest.raises(SettingsError, match=complaint):
        Settings.from_mapping(values)


def test_digest_changes_when_a_setting_changes():
    settings = Settings()
    assert digest(settings) == digest(Settings())
    assert digest(settings) != digest(
        replace(settings, selection=FeatureSelection(groups=("lag",)))
    )


def test_settings_round_trip_through_toml():
    edge_cases = {
        "ingest": {"landed_before": date(2024, 7, 15), "zones": []},
        "selection": {"groups": [], "weather_sites": [2]},
        "model": {
            "params": {"stepSize": 1e-05, "fitIntercept": False},
            "base_feature": "lag_1h",
        },
        "rivals": [{"kind": "ridge", "params": {"regParam": 3}}],
        "tracking": {"tags": {"a.b": 'said "so"\n\\ \x7f \U0001f600'}},
    }
    for settings in (Settings(), Settings.from_mapping(edge_cases)):
        reloaded = Settings.from_toml(settings.to_toml())
        assert reloaded == settings and digest(reloaded) == digest(settings)

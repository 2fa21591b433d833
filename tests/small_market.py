"""A minimal synthetic market dataset that every job can run on, with matching settings."""

import math
import random

from tests.support import (
    make_feed_row,
    hour,
    make_zone_row,
    make_model_run,
    make_weather_payload,
    make_generation_row,
)

SETTINGS_FILE = """
ingest.generation_sources = ["wind"]
splits = { train_end = 2024-01-09, val_end = 2024-01-11 }
features = { lag_periods = [1, 24], rolling_windows = [3] }
selection = { columns = ["hour", "lag_1h", "rolling_mean_3h"] }
model = { params = { maxIter = 2, maxDepth = 4, stepSize = 1.0 }, block_trees = 1 }
evaluation = { metrics = ["mae", "rmse", "rmae", "mase"], naive_period = 12, sample_week = 2024-01-12 }
tracking.tags = { series = "T" }
"""
HOURS = range(24 * 12)


def make_small_market():
    """Build 12 days of data. Zones A and B are valid; M has mixed sources, N has no load, Z is not in market_zones."""
    rng = random.Random(16)
    prices = [
        make_feed_row(
            n,
            hour(n),
            zone,
            price_eur_mwh=50 + 20 * math.sin(n * math.pi / 12) + rng.random(),
        )
        for zone in "ABMNZ"
        for n in HOURS
        if n not in (30, 31, 50, 51, 52)
    ]
    return {
        "market_zones": [make_zone_row(zone, sites=["north"]) for zone in "ABMN"],
        "price_feed": [
            *prices,
            make_feed_row(-1, hour(0), "M", data_source="synthetic"),
        ],
        "load_feed": [
            make_feed_row(n, hour(n), zone, load_mw=1000.0 + n)
            for zone in "ABMZ"
            for n in HOURS
        ],
        "generation_feed": [
            make_generation_row(hour(n), "Wind", n / 7, unit, zone)
            for zone in "ABMN"
            for n in HOURS
            for unit in (1, 9, 17)
        ],
        "weather_payloads": [
            make_weather_payload(1, HOURS),
            make_weather_payload(2, [0, 0]),
        ],
        "holiday_rules": [{"country": "AA", "rule_month": 1, "rule_day": 1}],
        "model_runs": [
            make_model_run("linear", weights={"lag_24h": 1.0}),
            make_model_run("old", zone="N", weights={"gone": 1.0}),
        ],
    }

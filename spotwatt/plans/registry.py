"""Queries that train and register models, then read back reproduced runs, challengers and experiments."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spotwatt.jobs import ingest_market
from spotwatt.operators import feeds
from spotwatt.operators.feature_table import FeatureContext, build_features
from spotwatt.operators.frames import union_by_name
from spotwatt.operators.runs import build_experiment_summary
from spotwatt.operators.series import Series
from spotwatt.plans import inputs
from spotwatt.plans.inputs import DEFAULTS
from spotwatt.runtime import run_concurrently
from spotwatt.settings import (
    LOAD,
    PRICE,
    ZONE,
    FeatureSettings,
    ForecastSettings,
    IngestSettings,
    ModelSettings,
    FeatureSelection,
    ServingSettings,
    Settings,
    Splits,
    TrackingSettings,
)
from spotwatt.sources.tables import Tables
from spotwatt.storage.workspace import Workspace

# Maps each experiment name to its source feed and target column.
TRIALS = {"price_trial": ("price_feed", PRICE), "load_trial": ("load_feed", LOAD)}

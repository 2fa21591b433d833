"""Tests for Spark ML regressors and sequence networks."""

from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F

from spotwatt.errors import EmptyDataError, SettingsError
from spotwatt.models import boosting, estimators
from spotwatt.runtime import (
    ROWS_PER_TASK,
    checkpointed,
    create_local_df,
    get_shared_folder,
)
from spotwatt.settings import PRICE, ZONE, ModelSettings
from tests.support import hour, collect_tuples

FEATURES = ["signal", "noise", "flag"]
ANY_GAIN = ModelSettings(patience=2, min_gain=0.0)


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(11)
    values = [
        (
            "A",
            hour(n),
            10 * signal + error,
            ("train", "val", "test")[n // 200],
            signal,
            noise,
            n % 2 == 0,
        )
        for n, (signal, noise, error) in enumerate(
            rng.normal(0, [1, 1, 8], (600, 3)).tolist()
        )
    ]
    schema = f"{ZONE} string, ts timestamp, {PRICE} double, split string, signal double, noise double, flag boolean"
    return create_local_df(spark, schema, values)


def val_predictions(model, df):
    return collect_tuples(model.predict(df.filter("split = 'val'")), "ts", "prediction")


def test_model_ignores_test_rows_and_partitioning_and_round_trips(rows, tmp_path):
    settings = ModelSettings(params={"maxIter": 3, "maxDepth": 3})
    model = estimators.fit_regressor(rows, FEATURES, settings)
    modified_df = rows.withColumn(
        PRICE, F.expr(f"if(split = 'test', 999, {PRICE})")
    ).repartition(5)
    estimators.fit_regressor(modified_df, FEATURES, settings).save(
        str(tmp_path / "model")
    )
    reloaded = estimators.Regressor.load(str(tmp_path / "model"))
    assert reloaded.inputs == FEATURES
    assert val_predictions(reloaded, rows) == val_predictions(model, rows)
    importances = model.importances()
    assert max(importances, key=importances.get) == "signal" and sum(
        importances.values()
    ) == pytest.approx(1)


def test_boosting_stops_early_and_keeps_the_best_model(rows):
    settings = ModelSettings(
        params={"maxDepth": 1, "stepSize": 0.2}, patience=2, min_gain=0.0, block_trees=4
    )
    model, curve = estimators.boost_with_early_stopping(rows, FEATURES, settings)
    assert len(curve.train_mae) == len(curve.val_mae) == curve.best + 2
    assert curve.train_mae[-1] < curve.train_mae[0]
    mae = (
        model.predict(rows.filter("split = 'val'"))
        .agg(F.expr(f"avg(abs({PRICE} - prediction))"))
        .first()[0]
    )
    assert mae == pytest.approx(min(curve.val_mae)) == curve.val_mae[curve.best - 1]


def test_boosting_fits_each_tree_once_and_preserves_params(
    spark, rows, monkeypatch, tmp_path
):
    tree_counts = []
    original_fit = RandomForestRegressor._fit_java

    def fit_spy(forest, train_df):
        tree_counts.append(forest.getNumTrees())
        return original_fit(forest, train_df)

    monkeypatch.setattr(RandomForestRegressor, "_fit_java", fit_spy)
    checkpoint_dir = Path(urlparse(get_shared_folder(spark)).path)
    initial_checkpoints = set(checkpoint_dir.glob("rdd-*"))
    model = estimators.fit_regressor(
        rows, FEATURES, ModelSettings(params={"maxIter": 7}, block_trees=3)
    )
    assert (
        tree_counts == [3, 3, 1]
        and set(checkpoint_dir.glob("rdd-*")) == initial_checkpoints
    )
    model.save(str(tmp_path / "model"))
    gbt_model = estimators.Regressor.load(str(tmp_path / "model")).pipeline.stages[-1]
    assert (
        gbt_model.getMaxDepth(),
        gbt_model.getStepSize(),
        gbt_model.getSubsamplingRate(),
    ) == (6, 0.05, 0.8)
    assert gbt_model.treeWeights == [1, *[0.05] * 7]


def test_fit_is_independent_of_core_count(rows, session_setting, monkeypatch):
    session_setting(ROWS_PER_TASK, "70")
    predictions = []
    for cores in (1, 64):
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        model = estimators.fit_regressor(
            rows, FEATURES, ModelSettings(params={"maxIter": 2, "lossType": "absolute"})
        )
        predictions.append(val_predictions(model, rows))
    assert predictions[0] == predictions[1]


def test_patience_counts_from_earliest_best_iteration():
    assert boosting.find_stopping_point([5, 4, 4, 6, 1], ANY_GAIN) == 2 + 2
    assert boosting.find_stopping_point([5, 4, 4, 3, 9], ANY_GAIN) is None
    assert boosting.find_stopping_point([5, 4, 4, 3, 9, 3], ANY_GAIN) == 4 + 2


def test_improvements_below_min_gain_do_not_reset_patience(rows):
    plateau_mae = [100, 90, 80, 79.9, 79.8, 79.7]
    assert boosting.find_stopping_point(plateau_mae, ANY_GAIN) is None
    assert (
        boosting.find_stopping_point(
            plateau_mae, ModelSettings(patience=2, min_gain=0.005)
        )
        == 5
    )
    _, curve = estimators.boost_with_early_stopping(
        rows, FEATURES, ModelSettings(patience=3, min_gain=0.5)
    )
    assert len(curve.val_mae) == curve.best == 4


@pytest.mark.parametrize("kind", ["boosted_trees", "mean"])
def test_saved_model_adds_base_feature_to_predictions_at_any_price_level(
    rows, tmp_path, kind
):
    def shift_prices(offset_sql):
        return rows.selectExpr(
            f"* except ({PRICE})",
            f"{offset_sql} as latest",
            f"{PRICE} + {offset_sql} as {PRICE}",
        )

    settings = ModelSettings(
        kind, {"maxIter": 5} if kind == "boosted_trees" else {}, base_feature="latest"
    )
    model = estimators.fit_regressor(
        shift_prices("1000d * int(flag)"), [*FEATURES, "latest"], settings
    )
    model.save(str(tmp_path / "model"))
    predictions_df = estimators.Regressor.load(str(tmp_path / "model")).predict(
        shift_prices("50000d")
    )
    assert predictions_df.agg(F.expr(f"avg(abs({PRICE} - prediction))")).first()[0] < 11
    with pytest.raises(SettingsError, match="unknown base feature"):
        estimators.fit_regressor(rows, FEATURES, settings)


def test_boosting_respects_checkpoint_interval(rows, monkeypatch):
    checkpoint_calls = []
    monkeypatch.setattr(
        boosting,
        "checkpointed",
        lambda df: checkpoint_calls.append(1) or checkpointed(df),
    )
    settings = ModelSettings(params={"maxIter": 10, "maxDepth": 2}, block_trees=2)
    _, baseline_curve = estimators.boost_with_early_stopping(rows, FEATURES, settings)
    assert len(checkpoint_calls) == 1
    monkeypatch.setattr(boosting, "CHECKPOINT_TREES", 4)
    _, curve = estimators.boost_with_early_stopping(rows, FEATURES, settings)
    assert len(checkpoint_calls) == 1 + 3 and curve.val_mae == pytest.approx(
        baseline_curve.val_mae
    )


def test_spark_estimator_can_be_specified_by_class_path(rows):
    model = estimators.fit_regressor(
        rows, FEATURES, ModelSettings("pyspark.ml.regression.LinearRegression")
    )
    assert model.pipeline.stages[-1].coefficients[0] == pytest.approx(10, abs=2)
    assert model.importances() is None


@pytest.mark.parametrize(
    "settings",
    [
        ModelSettings("oracle"),
        ModelSettings("no.such.Model"),
        ModelSettings("os.system"),
        ModelSettings(params={"x": 1}),
        ModelSettings(params={"maxIter": 1_501}),
        ModelSettings(params={"stepSize": 0.5}, block_trees=3),
    ],
)
def test_rejects_invalid_models_and_params(spark, settings):
    with pytest.raises(SettingsError):
        estimators.make_estimator(settings)


def test_fit_requires_training_rows(rows):
    with pytest.raises(EmptyDataError):
        estimators.fit_regressor(
            rows.filter("split = 'val'"), FEATURES, ModelSettings("mean")
        )

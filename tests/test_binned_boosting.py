"""Test gradient boosting on large datasets, where features are binned only once."""

from contextlib import closing
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import functions as F

from spotwatt.models import boosting, estimators
from spotwatt.models.binned import BinnedTrees
from spotwatt.runtime import ROWS_PER_TASK, create_local_df, get_shared_folder
from spotwatt.settings import PRICE, ZONE, ModelSettings
from tests.support import column, hour

FEATURES = ["signal", "steps", "noise", "flag"]
LOW_CARDINALITY_FEATURES = FEATURES[1:]


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(5)
    signal, error = rng.normal(size=(2, 1_500))
    steps, noise, flag = rng.integers([[20], [9], [2]], size=(3, 1_500))
    price = 8 * signal + steps * (1 + 2 * flag) + 4 * error
    samples = zip(
        *(values.tolist() for values in (price, signal, steps, noise, flag == 1)),
        strict=True,
    )
    records = [
        ("A", hour(n), ("train", "train", "val", "test")[n // 375], *row)
        for n, row in enumerate(samples)
    ]
    feature_schema = "signal double, steps int, noise int, flag boolean"
    return create_local_df(
        spark,
        f"{ZONE} string, ts timestamp, split string, {PRICE} double, {feature_schema}",
        records,
    )


@pytest.fixture
def count_as_many(session_setting, monkeypatch):
    """Return a function that forces the large-dataset path on small inputs and fails the test if Spark ML rebins them."""

    def force_binned_training(rows_per_task=600):
        session_setting(ROWS_PER_TASK, str(rows_per_task))
        monkeypatch.setattr(
            RandomForestRegressor,
            "_fit_java",
            lambda *_: pytest.fail("the rows were binned again"),
        )

    return force_binned_training


@pytest.mark.parametrize(
    "more",
    [{"minInfoGain": 4.0}, {"lossType": "absolute", "minWeightFractionPerNode": 0.1}],
)
def test_trees_match_spark_ml_without_subsampling(rows, count_as_many, more):
    no_sampling_params = {
        "subsamplingRate": 1.0,
        "featureSubsetStrategy": "all",
        "minInstancesPerNode": 20,
    }
    settings = ModelSettings(
        params={"maxIter": 3, "maxDepth": 4, "stepSize": 0.3}
        | no_sampling_params
        | more,
        block_trees=2,
    )
    expected_model, expected_curve = estimators.boost_with_early_stopping(
        rows, LOW_CARDINALITY_FEATURES, settings
    )
    count_as_many()
    model, curve = estimators.boost_with_early_stopping(
        rows, LOW_CARDINALITY_FEATURES, settings
    )
    assert column(model.predict(rows), "prediction") == pytest.approx(
        column(expected_model.predict(rows), "prediction")
    )
    assert model.importances() == pytest.approx(expected_model.importances())
    assert [*curve.train_mae, *curve.val_mae] == pytest.approx(
        [*expected_curve.train_mae, *expected_curve.val_mae]
    )


def test_fit_ignores_test_split_and_partitioning_and_saves_best_iteration(
    rows, count_as_many, tmp_path
):
    settings = ModelSettings(
        params={"maxDepth": 4, "stepSize": 0.3}, patience=2, min_gain=0.0, block_trees=3
    )
    count_as_many()
    model, curve = estimators.boost_with_early_stopping(rows, FEATURES, settings)
    count_as_many(rows_per_task=400)
    modified_df = rows.withColumn(
        PRICE, F.expr(f"if(split = 'test', 999, {PRICE})")
    ).repartition(5)
    estimators.fit_regressor(modified_df, FEATURES, settings).save(
        str(tmp_path / "model")
    )
    predictions_df = estimators.Regressor.load(str(tmp_path / "model")).predict(rows)
    assert column(predictions_df, "prediction") == column(
        model.predict(rows), "prediction"
    )
    mae = (
        predictions_df.filter("split = 'val'")
        .agg(F.expr(f"avg(abs({PRICE} - prediction))"))
        .first()[0]
    )
    assert (
        len(curve.val_mae) == curve.best + 2
        and mae == pytest.approx(min(curve.val_mae))
        and mae < 5
    )


def test_fit_cleans_up_checkpoints_and_cached_rdds(
    spark, rows, count_as_many, monkeypatch
):
    def list_persisted_resources():
        shared_dir = Path(urlparse(get_shared_folder(spark)).path)
        return {
            *shared_dir.glob("rdd-*"),
            *shared_dir.glob("*-trees-*"),
            *spark.sparkContext._jsc.getPersistentRDDs(),
        }

    count_as_many()
    monkeypatch.setattr(boosting, "CHECKPOINT_TREES", 2)
    resources_before = list_persisted_resources()
    estimators.fit_regressor(
        rows,
        FEATURES,
        ModelSettings(params={"maxIter": 5, "maxDepth": 1}, block_trees=2),
    )
    assert list_persisted_resources() <= resources_before


def random_examples(spark, n_rows, n_features):
    feature_exprs = [f"rand({n}) as feature{n}" for n in range(n_features)]
    return spark.range(n_rows).selectExpr(
        "randn(7) as label",
        "id % 4 > 0 as is_train",
        "xxhash64(id) key",
        *feature_exprs,
    )


def test_subsequent_checkpoints_store_only_residuals_and_survive_cache_eviction(spark):
    shared_dir = Path(urlparse(get_shared_folder(spark)).path)
    sc = spark.sparkContext
    n_rows = 5_000
    existing_rdd_ids = set(sc._jsc.getPersistentRDDs())
    with closing(
        BinnedTrees(random_examples(spark, n_rows, 30), GBTRegressor(maxDepth=2), 2)
    ) as trees:
        initial_files = set(shared_dir.rglob("rdd-*/part-*"))
        for n_trees in (2, 2, 1):
            trees.grow(n_trees)
        errors = trees.errors()
        assert (
            8 * n_rows
            < sum(
                file.stat().st_size
                for file in set(shared_dir.rglob("rdd-*/part-*")) - initial_files
            )
            < 9 * n_rows
        )
        for rdd_id, rdd in sc._jsc.getPersistentRDDs().items():
            if rdd_id not in existing_rdd_ids:
                rdd.unpersist(True)
        assert trees.errors() == errors


def test_narrow_input_uses_few_partitions_and_partition_count_does_not_affect_errors(
    spark, session_setting
):
    def fit_trees(rows_per_task):
        session_setting(ROWS_PER_TASK, str(rows_per_task))
        with closing(
            BinnedTrees(
                random_examples(spark, 4_000, 6), GBTRegressor(maxDepth=3, seed=1), 50
            )
        ) as trees:
            trees.grow(2)
            return trees._packs.getNumPartitions(), trees.errors()

    (n_coarse_partitions, coarse_errors), (n_fine_partitions, fine_errors) = fit_trees(
        1_000
    ), fit_trees(100)
    assert (
        n_coarse_partitions == 1
        and n_fine_partitions >= 5
        and coarse_errors == fine_errors
    )


def test_fit_scans_input_once_each_for_counting_sampling_and_binning(
    spark, rows, count_as_many
):
    n_rows_read = spark.sparkContext.accumulator(0)
    instrumented_df = spark.createDataFrame(
        rows.rdd.map(lambda row: n_rows_read.add(1) or row), rows.schema
    )
    count_as_many()
    estimators.fit_regressor(
        instrumented_df, FEATURES, ModelSettings(params={"maxIter": 1, "maxDepth": 1})
    )
    assert n_rows_read.value == 3 * rows.count()

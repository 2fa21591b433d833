"""Tests for model registry versions, aliases and experiments."""

import pytest

from spotwatt.errors import DataError, SettingsError
from spotwatt.runtime import create_local_df
from spotwatt.settings import ZONE, ModelSettings, TrackingSettings
from tests.support import make_table_df, make_model_run, collect_tuples


def make_run_ids_df(spark, *run_ids):
    return create_local_df(spark, "run_id string", [(run_id,) for run_id in run_ids])


def test_versions_increment_per_model_name_and_zone_and_add_is_idempotent(
    spark, workspace, either_way
):
    registry = workspace.registry
    initial_runs = [
        make_model_run(f"a{n:02}", n // 2, promoted=n == 8) for n in range(12)
    ]
    registry.add(
        make_table_df(
            spark, "model_runs", [*initial_runs[::-1], make_model_run("b", zone="B")]
        )
    )
    registry.add(
        make_table_df(
            spark, "model_runs", [initial_runs[3], make_model_run("older", -5)]
        )
    )
    registry.add(
        make_table_df(
            spark, "model_runs", [initial_runs[0], make_model_run("apart", 50)]
        ),
        TrackingSettings("trial", "other"),
    )
    assert collect_tuples(registry.runs(), "run_id", "experiment", "version") == [
        *((f"a{n:02}", "main", n + 1) for n in range(12)),
        ("apart", "trial", 1),
        ("b", "main", 1),
        ("older", "main", 13),
    ]
    assert collect_tuples(
        registry.aliases(), "model_name", ZONE, "alias", "version"
    ) == [
        ("forecast", "A", "champion", 9),
        ("forecast", "B", "champion", 1),
        ("other", "A", "champion", 1),
    ]


def test_alias_rollback_requires_one_saved_model_per_zone(spark, workspace):
    runs_with_model = [
        make_model_run(name, n, weights={"hour": 1.0})
        for n, name in enumerate(["old", "new"])
    ]
    registry = workspace.registry
    runs = [*runs_with_model, make_model_run("lost", -1)]
    registry.add(make_table_df(spark, "model_runs", runs))
    for invalid_run_ids, error in (
        (["ghost"], SettingsError),
        (["lost"], DataError),
        (["old", "new"], DataError),
    ):
        with pytest.raises(error):
            registry.set_alias("champion", make_run_ids_df(spark, *invalid_run_ids))
    registry.set_alias("champion", make_run_ids_df(spark, "old"))
    registry.add(make_table_df(spark, "model_runs", runs))
    assert collect_tuples(registry.aliases(), "alias", "run_id", "version") == [
        ("champion", "old", 2)
    ]

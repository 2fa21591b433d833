"""Tests for the CLI commands, run in pipeline order against a shared workspace."""

import pytest

from spotwatt import cli
from spotwatt.jobs import forecast_ahead
from spotwatt.operators.runs import logged_value
from spotwatt.settings import ZONE, Settings
from spotwatt.storage.workspace import Workspace
from spotwatt.streaming.serving import RequestScoring
from tests.small_market import HOURS, SETTINGS_FILE
from tests.support import (
    make_feed_row,
    hour,
    write_table_file,
    make_request,
    collect_tuples,
)


def read_report(spark, path):
    return spark.read.option("header", True).csv(path)


@pytest.fixture(scope="module")
def workspace(spark, tmp_path_factory):
    return Workspace(spark, str(tmp_path_factory.mktemp("workspace")))


@pytest.fixture(scope="module")
def command(tables, workspace, settings_path):
    common_args = [
        "--data",
        tables.folder,
        "--workspace",
        workspace.root,
        "--settings",
        settings_path,
    ]
    assert cli.main(["train", *common_args]) == 1
    for name in ("ingest", "featurise", "import-runs", "train"):
        assert cli.main([name, *common_args]) == 0
    return lambda name, *arguments: cli.main([name, *common_args, *arguments])


@pytest.fixture
def settings_with(tmp_path):
    """Return a function that writes a settings file with extra lines and returns its --settings option."""

    def write_settings(extra_lines):
        (tmp_path / "more.toml").write_text(SETTINGS_FILE + extra_lines)
        return f"--settings={tmp_path / 'more.toml'}"

    return write_settings


def test_report_filters_by_tag_unless_run_id_is_given(command, capsys):
    assert command("report", "--series", "T") == 0
    assert capsys.readouterr().out.count("seasonal_naive") == 2
    assert command("report", "--series", "T", "--run-id", "linear") == 0
    output = capsys.readouterr().out
    assert "linear" in output and "seasonal_naive" not in output


def test_serve_uses_trained_champion_model(workspace, command, tmp_path):
    requests = [
        make_request(1, {"hour": 6, "lag_1h": 69.5, "rolling_mean_3h": 67}),
        make_request(2, {"hour": 6}),
    ]
    write_table_file(tmp_path / "0.parquet", "scoring_requests", requests)
    assert command("serve", "--requests", str(tmp_path)) == 0
    service = RequestScoring(workspace, Settings())
    assert collect_tuples(service.read(), "request_id", "prediction") == [
        (1, pytest.approx(70, abs=3))
    ]
    assert collect_tuples(
        service.quarantine.read(), "request_id", "reason", "body"
    ) == [(2, "columns", requests[1]["body"])]


@pytest.mark.parametrize(
    ("arguments", "shown"),
    [
        (["report", "--landed"], "linear"),
        (["ingest-generation"], "wind_mw -> 288"),
        (["refresh-weather"], "replaced"),
        (["query", "source_consistency"], "mixed"),
    ],
)
def test_commands_print_expected_output(command, capsys, arguments, shown):
    assert command(*arguments) == 0
    assert shown in capsys.readouterr().out


def test_stream_reads_from_feed_directory(workspace, tmp_path, capsys):
    write_table_file(
        tmp_path / "load_feed.parquet" / "0.parquet",
        "load_feed",
        [make_feed_row(n, hour(n), load_mw=1.0) for n in (0, 5)],
    )
    assert (
        cli.main(
            [
                "stream",
                "gap_alerts",
                "--data",
                str(tmp_path),
                "--workspace",
                workspace.root,
            ]
        )
        == 0
    )
    assert str(5 * 3600) in capsys.readouterr().out


def test_train_uses_configured_strategy_and_report_shows_it(
    command, settings_with, capsys
):
    assert command("train", settings_with('forecast.strategy = "sideways"')) == 1
    assert command("train", settings_with('forecast.strategy = "direct"')) == 0
    assert "|direct           |test |24 " in capsys.readouterr().out
    assert command("report") == 0
    assert capsys.readouterr().out.count("|direct ") == 2


def test_forecast_predicts_future_hours_with_saved_strategy_models(
    spark, workspace, command, settings_with
):
    settings_arg = settings_with(
        'forecast.strategy = "shared"\ntracking.experiment = "ahead"'
    )
    assert [command("forecast"), command("forecast", settings_arg)] == [1, 1]
    assert [command("train", settings_arg), command("forecast", settings_arg)] == [0, 0]
    run_df = workspace.registry.runs().filter(
        logged_value("params", "temporal_strategy") == "shared"
    )
    ((run_id, model_type),) = collect_tuples(
        run_df.select("run_id", logged_value("params", "model_type").alias("kind"))
    )
    forecasts_df = spark.read.parquet(
        workspace.output(forecast_ahead.OUTPUT).current().path("rows")
    )
    expected = [
        (zone, hour(HOURS[-1]), hour(HOURS[-1] + step), run_id)
        for zone in "AB"
        for step in range(1, 25)
    ]
    assert (
        model_type == "boosted_trees"
        and collect_tuples(forecasts_df, ZONE, "origin_ts", "ts", "run_id") == expected
    )
    assert forecasts_df.filter("prediction between 20 and 80").count() == len(expected)

"""Tests for the watermarked scoring stream, which uses Spark's state store and file sink."""

from pathlib import Path

import pytest

from spotwatt import cli
from spotwatt.errors import SettingsError
from spotwatt.models.estimators import fit_regressor
from spotwatt.settings import ModelSettings, Settings
from spotwatt.streaming.base import read_stream
from spotwatt.streaming.watermarked import WatermarkedScoring
from tests.support import (
    make_table_df,
    hour,
    write_table_file,
    make_model_run,
    make_request,
    make_hourly_series,
    collect_tuples,
)

TWO_HOUR_WATERMARK = "serving.watermark_minutes = 120"


def make_request_at(request_id, received_hour, *records):
    return make_request(request_id, *(records or [{"hour": 3}])) | {
        "received_at": hour(received_hour)
    }


def test_restarted_stream_deduplicates_reports_late_requests_and_evicts_state(
    spark, workspace, tmp_path, caplog
):
    settings = Settings.from_toml(TWO_HOUR_WATERMARK)
    requests_dir = tmp_path / "requests"
    (tmp_path / "settings.toml").write_text(TWO_HOUR_WATERMARK)
    cli_args = [
        "--data",
        str(tmp_path),
        "--workspace",
        workspace.root,
        f"--settings={tmp_path / 'settings.toml'}",
    ]
    workspace.registry.add(
        make_table_df(
            spark, "model_runs", [make_model_run("linear", weights={"hour": 2.0})]
        )
    )
    assert WatermarkedScoring(workspace, settings).late().isEmpty()
    first_batch = [
        make_request_at(1, 0, {"hour": 1}, {"hour": 2}),
        make_request_at(2, 10),
        make_request_at(2, 10),
        make_request_at(3, 10, {"hour": 99}),
    ]
    write_table_file(requests_dir / "0.parquet", "scoring_requests", first_batch)
    assert cli.main(["serve", "--requests", str(requests_dir), *cli_args]) == 0

    # Restart the stream with a champion of a different model type, which always predicts 50.
    examples = make_hourly_series(spark, A=[50.0]).selectExpr(
        "*", "'train' as split", "1 as hour"
    )
    fit_regressor(examples, ["hour"], ModelSettings("mean")).save(
        str(tmp_path / "model")
    )
    saved_model_exprs = [
        f"'{tmp_path}' as training_path",
        f"'{tmp_path}/model' as model_path",
        "array('hour') as input_columns",
    ]
    workspace.registry.add(
        make_table_df(spark, "model_runs", [make_model_run("saved", 1)]).selectExpr(
            "*", *saved_model_exprs
        )
    )
    write_table_file(
        requests_dir / "1.parquet",
        "scoring_requests",
        [
            *first_batch,
            make_request_at(4, 7),
            make_request_at(5, 9),
            make_request_at(6, 20),
        ],
    )
    service = WatermarkedScoring(workspace, settings)
    query = service.start([read_stream(spark, "scoring_requests", str(requests_dir))])
    query.awaitTermination()

    assert collect_tuples(
        service.read(), "request_id", "row_index", "run_id", "prediction"
    ) == [
        (1, 0, "linear", 3),
        (1, 1, "linear", 5),
        (2, 0, "linear", 7),
        (5, 0, "saved", 50),
        (6, 0, "saved", 50),
    ]
    assert collect_tuples(service.refused(), "request_id", "reason", "body") == [
        (3, "range", first_batch[3]["body"])
    ]
    assert [
        (row.request_id, Path(row.file).name) for row in service.late().collect()
    ] == [(4, "1.parquet")]
    assert query.lastProgress.stateOperators[0].numRowsTotal == 1
    assert (
        cli.main(["serve", "--requests", str(requests_dir), *cli_args]) == 0
        and "request_id=4" in caplog.text
    )
    assert cli.main(["late-requests", *cli_args]) == 0 and service.read().count() == 5


def test_backfill_processes_late_requests_exactly_once(spark, workspace, tmp_path):
    settings = Settings.from_toml(TWO_HOUR_WATERMARK)
    requests_dir = tmp_path / "requests"
    (tmp_path / "settings.toml").write_text(TWO_HOUR_WATERMARK)
    cli_args = [
        "--data",
        str(tmp_path),
        "--workspace",
        workspace.root,
        f"--settings={tmp_path / 'settings.toml'}",
    ]
    workspace.registry.add(
        make_table_df(
            spark, "model_runs", [make_model_run("first", weights={"hour": 2.0})]
        )
    )
    service = WatermarkedScoring(workspace, settings)
    delayed_requests = [
        make_request_at(1, 0),
        make_request_at(3, 8),
        make_request_at(3, 8),
        make_request_at(4, 1, {"hour": 99}),
        make_request_at(5, 9),
    ]
    for batch_index, batch in enumerate(
        [[make_request_at(1, 0), make_request_at(2, 10)], delayed_requests]
    ):
        write_table_file(
            requests_dir / f"{batch_index}.parquet", "scoring_requests", batch
        )
        service.catch_up([read_stream(spark, "scoring_requests", str(requests_dir))])
    assert collect_tuples(service.late(), "request_id") == [(3,), (4,)]

    service.answer_late(spark.read.parquet(str(requests_dir)).filter("request_id <> 4"))
    assert collect_tuples(service.late(), "request_id") == [(4,)]
    workspace.registry.add(
        make_table_df(
            spark, "model_runs", [make_model_run("second", 1, weights={"hour": 9.0})]
        )
    )
    assert (
        cli.main(["late-requests", "--answer-from", str(requests_dir), *cli_args]) == 0
    )
    assert collect_tuples(
        service.outcomes(),
        "request_id",
        "was_late",
        "status",
        "n_predictions",
        "mean_prediction",
    ) == [
        (1, False, "ok", 1, 7),
        (2, False, "ok", 1, 7),
        (3, True, "ok", 1, 7),
        (4, True, "range", 0, None),
        (5, False, "ok", 1, 7),
    ]
    assert service.late().isEmpty() and service.read().count() == 4
    assert collect_tuples(service.refused(), "request_id", "body") == [
        (4, delayed_requests[3]["body"])
    ]


def test_watermark_setting_is_required(workspace):
    with pytest.raises(SettingsError, match="watermark_minutes"):
        WatermarkedScoring(workspace, Settings())

from pathlib import Path

import pytest

from spotwatt import cli
from spotwatt.jobs.retention import find_expired_folders
from spotwatt.runtime import create_local_df
from spotwatt.settings import Settings, StorageSettings
from tests.support import make_table_df, hour, make_model_run, scanned_files

SINGLE_VERSION_SETTINGS = Settings(storage=StorageSettings(retained_versions=1))


def publish_version(output, **metadata):
    with output.new_version(**metadata) as version:
        output.files.write_text(version.path("note"), "")
    return version.path("").rstrip("/")


def test_referenced_and_in_progress_versions_never_expire(spark, workspace, capsys):
    assert find_expired_folders(workspace, Settings()) == []
    ingest_paths, training_paths = (
        [publish_version(workspace.output(name)) for _ in range(4)]
        for name in ("market", "training")
    )
    publish_version(workspace.output("features_hourly"), market_version=2)
    champion_df = make_table_df(spark, "model_runs", [make_model_run("a")]).selectExpr(
        "*", f"'{training_paths[0]}' as training_path"
    )
    workspace.registry.add(champion_df)
    nested_output = workspace.output("queries/example")
    with pytest.raises(OSError), nested_output.new_version() as failed_version:
        nested_output.files.write_text(failed_version.path("note"), "")
        raise OSError("made-up loss of the cluster")
    publish_version(nested_output)
    with nested_output.new_version() as in_progress_version:
        nested_output.files.write_text(in_progress_version.path("note"), "")
        expired_folders = find_expired_folders(workspace, SINGLE_VERSION_SETTINGS)
    assert expired_folders == sorted(
        [
            ingest_paths[0],
            ingest_paths[2],
            *training_paths[1:3],
            failed_version.path("").rstrip("/"),
        ]
    )
    assert (
        cli.main(
            ["superseded", "--data", workspace.root, "--workspace", workspace.root]
        )
        == 0
    )
    assert capsys.readouterr().out.split() == [
        ingest_paths[0],
        failed_version.path("").rstrip("/"),
    ]
    assert all(Path(folder).exists() for folder in expired_folders)


def test_superseded_partition_expires_while_others_from_same_write_are_retained(
    spark, workspace
):
    def write_weather(sites):
        rows = [(site, hour(0), 1.0, False) for site in sites]
        weather_df = create_local_df(
            spark, "site string, ts timestamp, x double, synthetic boolean", rows
        )
        workspace.weather.replace(weather_df, ["x"])
        return {
            str(path.parent) for path in scanned_files(workspace.weather.read(["x"]))
        }

    (superseded_partition,) = write_weather("abcdef") - write_weather("c")
    assert find_expired_folders(workspace, SINGLE_VERSION_SETTINGS) == [
        superseded_partition
    ]

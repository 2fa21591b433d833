"""Tests for importing time series from CSV files."""

from pathlib import Path

import pytest

from spotwatt import cli
from spotwatt.errors import DataError, EmptyDataError, SettingsError, StorageError
from spotwatt.jobs import import_csv
from spotwatt.settings import PRICE, ZONE, Settings
from tests.support import hour, collect_tuples

HEADER = f"{ZONE},ts,{PRICE}"
# Deliberately malformed synthetic lines, mapped to their expected quarantine reason.
INVALID_LINES = {
    "A,2024-01-01 00:00:00,cheap": "unreadable",
    "A,2024-01-01 00:00:00": "unreadable",
    "A,2024-01-01 00:00:00,1.0,2.0": "unreadable",
    'A,"2024-01-01 00:00:00,1.0': "unreadable",
    "A,2024-02-30 00:00:00,1.0": "bad_time",
    "A,12:00,1.0": "bad_time",
    ",2024-01-01,1.0": "no_zone",
}


def write_csv_file(folder, *lines):
    (folder / "series.csv").write_text("\r\n".join(lines))
    return str(folder / "series.csv")


def test_reads_large_file_in_parallel_and_quarantines_invalid_lines(
    workspace, tmp_path, session_setting
):
    session_setting("spark.sql.files.maxPartitionBytes", "16k")
    lines = [f" a ,{hour(n):%Y-%m-%d %H:%M:%S}+00:00,{n}" for n in range(3_000)]
    for index, line in enumerate(INVALID_LINES):
        lines.insert(400 * index, line)
    version = import_csv.run(
        write_csv_file(tmp_path, HEADER, *lines), workspace, Settings()
    )
    series_df = import_csv.read_series(workspace)
    assert (
        collect_tuples(series_df) == [("A", hour(n), n) for n in range(3_000)]
        and len(series_df.inputFiles()) > 4
    )
    quarantined = collect_tuples(import_csv.read_quarantine(workspace))
    assert {line: reason for _, line, reason in quarantined} == INVALID_LINES
    assert {Path(file).name for file, *_ in quarantined} == {"series.csv"}
    assert (version.facts["n_lines"], version.facts["n_bad"]) == (3_007, 7)


@pytest.mark.parametrize(
    ("lines", "zone", "error"),
    [
        ([HEADER, "A,2024-01-01,1", "A,never,1"], None, DataError),
        ([HEADER], None, EmptyDataError),
        ([f"{ZONE},time,{PRICE}"], None, DataError),
        ([f"ts,{PRICE},load (MW)"], "A", DataError),
        ([HEADER], "A", SettingsError),
        ([f"ts,{PRICE}"], None, SettingsError),
        ([], None, StorageError),
    ],
)
def test_rejects_invalid_files_without_publishing(
    workspace, tmp_path, lines, zone, error
):
    path = write_csv_file(tmp_path, *lines) if lines else str(tmp_path / "absent")
    with pytest.raises(error):
        import_csv.run(path, workspace, Settings(), zone=zone)
    assert workspace.output(import_csv.OUTPUT).latest() is None


def test_cli_imports_and_featurises_single_zone_export(workspace, tmp_path):
    settings_toml = 'forecast.time_column = "timestamp"\n'
    settings_toml += (
        'features = { blocks = ["availability_lag", "lag"], lag_periods = [1] }'
    )
    (tmp_path / "settings.toml").write_text(settings_toml)
    options = [
        "--data",
        str(tmp_path),
        "--workspace",
        workspace.root,
        f"--settings={tmp_path / 'settings.toml'}",
    ]
    lines = [
        "2024-01-01,1.5,900,False",
        "2024-01-01T02:00+01:00,-2,NaN,True",
        "2024-01-01 02:00:00,,inf,False",
    ]
    path = write_csv_file(tmp_path, f"timestamp,{PRICE},load_mw,is_imputed", *lines)
    assert cli.main(["import-csv", path, "--zone", "pl", *options]) == 0
    assert cli.main(["featurise", "--imported", *options]) == 0
    assert collect_tuples(
        workspace.features(Settings.from_toml(settings_toml)).open()
    ) == [
        ("PL", hour(0), 1.5, False, None, None),
        ("PL", hour(1), -2, True, 900, 1.5),
        ("PL", hour(2), None, False, None, -2),
    ]

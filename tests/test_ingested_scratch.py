"""Check that intermediate series and weather files are deleted once the feature table is materialised."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from spotwatt.operators.catalog import get_feature_names
from spotwatt.plans import inputs
from spotwatt.sources.tables import Tables


@pytest.fixture
def ingested_files(monkeypatch):
    """Record the file paths of all series and weather data ingested during a test."""
    files, original_ingested = [], inputs.ingested

    def ingested_spy(*args):
        result = original_ingested(*args)
        files.extend(
            Path(urlparse(file).path)
            for file in result.clean.inputFiles() + result.weather.inputFiles()
        )
        return result

    monkeypatch.setattr(inputs, "ingested", ingested_spy)
    return files


def test_feature_table_is_readable_after_intermediate_files_are_deleted(
    spark, sample_data, workspace, ingested_files
):
    features_df = inputs.materialize_feature_table(
        Tables(spark, sample_data), workspace
    )
    assert ingested_files and not any(file.exists() for file in ingested_files)
    assert features_df.count() > 0

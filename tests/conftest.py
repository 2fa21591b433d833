import os

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from spotwatt.runtime import ROWS_PER_TASK, apply_session_defaults
from spotwatt.storage.workspace import Workspace
from tests.small_market import SETTINGS_FILE, make_small_market
from tests.support import create_input_tables


@pytest.fixture(scope="session")
def spark():
    """Create a session in a time zone far from UTC with DST, since results must not depend on the session zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.buffer.pageSize", "2m")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return apply_session_defaults(session)


@pytest.fixture(scope="session")
def sample_data():
    """Return the path to the sample tables: 15 zones covering every kind of data quality issue."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def tables(spark, tmp_path_factory):
    return create_input_tables(
        spark, tmp_path_factory.mktemp("tables"), **make_small_market()
    )


@pytest.fixture(scope="session")
def settings_path(tmp_path_factory):
    path = tmp_path_factory.mktemp("settings") / "settings.toml"
    path.write_text(SETTINGS_FILE)
    return str(path)


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(spark, str(tmp_path / "workspace"))


@pytest.fixture
def session_setting(spark):
    """Yield a function that overrides Spark session settings, and restore them after the test."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(params=["whole", "cut_up"])
def either_way(request, session_setting):
    """Run a test twice: with series that fit in one task, and with a row limit that splits them across tasks."""
    if request.param == "cut_up":
        session_setting(ROWS_PER_TASK, "7")


@pytest.fixture
def written_plans(session_setting, monkeypatch):
    """Capture the physical plan of every DataFrame written during a test."""
    session_setting("spark.sql.maxMetadataStringLength", "1000")
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan(writer, df):
        plans.append(df._jdf.queryExecution().sparkPlan().toString())
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_plan)
    return plans

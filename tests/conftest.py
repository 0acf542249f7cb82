import os

import pytest

from wickmill.session import build_session


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    # Use all cores and allow two attempts per task.
    return build_session("local[*,2]", settings)


@pytest.fixture(scope="session")
def data_root() -> str:
    data_dir = os.environ.get("TEST_DATA_DIR")
    return data_dir or pytest.fail(
        "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01"
    )


@pytest.fixture
def landing(tmp_path) -> str:
    return str(tmp_path / "landing zone")


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session settings for the duration of the test."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)

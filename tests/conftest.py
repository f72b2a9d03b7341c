import os
from contextlib import suppress
from pathlib import Path
from threading import Event, Thread

import pytest

from tests.awkward_data import write_edge_case_tables
from wardlight.plans.scratch import scratch_scope
from wardlight.session import build_session


@pytest.fixture(scope="session")
def local_dir(tmp_path_factory):
    return tmp_path_factory.mktemp("local")


@pytest.fixture(scope="session")
def spark(tmp_path_factory, local_dir):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            # On inputs this small, the JVM's optimizing compiler costs more time than it saves.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.local.dir": str(local_dir),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(autouse=True)
def scratch_is_released():
    with scratch_scope():
        yield


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session settings for the duration of one test."""
    original_settings = {}

    def set_conf(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def shuffled_bytes(configure, local_dir):
    """Disable automatic broadcast joins and yield a function that returns the bytes the test has shuffled so far."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "false",
        }
    )
    existing_files = set(local_dir.glob("blockmgr-*/*/shuffle_*.data"))
    sizes = {}
    stop_event = Event()

    def get_total_bytes():
        for path in set(local_dir.glob("blockmgr-*/*/shuffle_*.data")) - existing_files:
            with suppress(FileNotFoundError):
                sizes[path] = path.stat().st_size
        return sum(sizes.copy().values())

    def poll_shuffle_files():
        # Poll because Spark can delete the files of a completed shuffle on any JVM garbage collection.
        while not stop_event.wait(0.5):
            get_total_bytes()

    Thread(target=poll_shuffle_files, daemon=True).start()
    yield get_total_bytes
    stop_event.set()


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)

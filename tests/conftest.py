import os
from pathlib import Path

import pytest

from tests import made_up, odd_tables
from tickweir.operators.slicing import SLICE_ROWS_SETTING
from tickweir.schemas import INPUT_TABLES
from tickweir.session import build_session
from tickweir.sinks.table import Table

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Results must not depend on the session time zone, so use an unusual UTC offset.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        # Use small slices so that a symbol's rows span multiple slices even in the test tables.
        SLICE_ROWS_SETTING: "1000",
    }
    with build_session("tests", spark_conf) as session:
        session.sparkContext.setLogLevel("OFF")
        yield session


@pytest.fixture(scope="session")
def tables_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(tables_dir) -> str:
    return str(tables_dir / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(tables_dir) -> str:
    return str(tables_dir / "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("odd")
    for name in INPUT_TABLES:
        made_up.add_rows(data_dir, name, getattr(odd_tables, name)())
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for name in INPUT_TABLES:
        made_up.add_rows(data_dir, name, [])
    return str(data_dir)


@pytest.fixture
def work(tmp_path) -> str:
    return str(tmp_path)


@pytest.fixture
def fail_once(monkeypatch):
    """``fail_once(owner, name, when)`` makes a method fail on the first call matching ``when``.

    Pass ``times`` to set how many matching calls fail.
    """

    def patch(owner, name, when=lambda *args, **kwargs: True, times=1):
        original, failures = getattr(owner, name), []

        def flaky_method(*args, **kwargs):
            if len(failures) < times and when(*args, **kwargs):
                failures.append(name)
                raise OSError("outage made up for the test")
            return original(*args, **kwargs)

        monkeypatch.setattr(owner, name, flaky_method)

    return patch


@pytest.fixture
def crash_in_commit(monkeypatch):
    """``crash_in_commit(path, pattern)`` simulates a mid-commit crash on the table's next write.

    Newly written files matching ``pattern`` are deleted, leaving a partial commit.
    """

    def patch(path, pattern):
        original_write, deleted_files = Table._write, []

        def partial_write(table, *args):
            existing_files = set(Path(path).glob(pattern))
            original_write(table, *args)
            if table.path == path and not deleted_files:
                deleted_files.extend(set(Path(path).glob(pattern)) - existing_files)
                assert deleted_files
                for file in deleted_files:
                    file.unlink()
                raise RuntimeError("crash made up for the test")

        monkeypatch.setattr(Table, "_write", partial_write)

    return patch

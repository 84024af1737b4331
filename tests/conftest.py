import os
import tempfile

import pytest

from gearhouse.session import build_session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding the sf0.001, sf0.01, sf0.1 and odd extract folders."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def scratch() -> str:
    return tempfile.mkdtemp(prefix="gearhouse-tests-")


@pytest.fixture(scope="session")
def spark(scratch):
    session = build_session(
        app_name="gearhouse-tests",
        master="local[4]",
        shuffle_partitions=4,
        extra_conf={
            "spark.sql.warehouse.dir": f"{scratch}/warehouse",
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def ordered(tuples):
    """Tuples in one canonical order (NULLs first), for comparing row multisets."""
    return sorted(tuples, key=lambda t: tuple((v is not None, str(v)) for v in t))


def rows(df, *columns):
    """Collected rows as plain tuples in canonical order."""
    cols = columns or df.columns
    return ordered([tuple(r[c] for c in cols) for r in df.collect()])

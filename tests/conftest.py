import os
import tempfile
from decimal import Decimal

import pytest

from marquee.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", conf={"spark.sql.shuffle.partitions": "4"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="marquee-test-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root):
    return os.path.join(data_root, "sf0.001")


def normalize(value):
    """Comparable form of one value from Spark or DuckDB."""
    if isinstance(value, Decimal):
        return str(value.normalize()) if value == value.to_integral() else str(value)
    if isinstance(value, (bytes, bytearray)):
        return bytes(value)
    if isinstance(value, list):
        return tuple(normalize(v) for v in value)
    return value


def as_bag(rows):
    """Rows as a sorted list of tuples, for order-insensitive comparison."""
    return sorted((tuple(normalize(v) for v in r) for r in rows),
                  key=lambda t: tuple((v is None, str(v)) for v in t))

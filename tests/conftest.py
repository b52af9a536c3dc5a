"""Shared fixtures: one local Spark session per test run, and the test-data folders.

``TEST_DATA_DIR`` names the folder holding sf0.001, sf0.01 and sf0.1 (and the
``odd`` copy with nulls, repeated rows and repeated keys).
"""

import os
import sys
import tempfile
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)
os.environ["PYTHONPATH"] = ROOT + os.pathsep + os.environ.get("PYTHONPATH", "")


def data_dir(name: str) -> str:
    base = os.environ["TEST_DATA_DIR"]
    if name == "odd":
        return os.path.join(os.path.dirname(base.rstrip("/")), "odd") if not os.path.isdir(
            os.path.join(base, "odd")
        ) else os.path.join(base, "odd")
    return os.path.join(base, name)


@pytest.fixture(scope="session")
def scratch():
    return tempfile.mkdtemp(prefix="marquee-tests-")


@pytest.fixture(scope="session")
def spark(scratch):
    from marquee.session import build_session

    s = build_session(
        "local[4]",
        app_name="marquee-tests",
        conf={
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": os.path.join(scratch, "shared"),
            "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
        },
    )
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sf0001():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd():
    return data_dir("odd")

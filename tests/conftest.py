import os
import tempfile
from datetime import datetime, timezone

import pytest
from pyspark.sql import SparkSession

from loomhouse.session import SESSION_DEFAULTS


@pytest.fixture(scope="session")
def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="session")
def spark(scratch):
    assert os.environ.get("TEST_DATA_DIR"), "TEST_DATA_DIR must name the folder holding sf0.001 .. sf0.1"
    builder = (SparkSession.builder.master("local[8]").appName("loomhouse-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.driver.memory", "8g")
               .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints")))
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    session = builder.getOrCreate()
    # The reference SQL stamps loads with the start of the day.
    session.conf.set("loomhouse.run_ts", f"{datetime.now(timezone.utc):%Y-%m-%d}T00:00:00+00:00")
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()

import os
from pathlib import Path

import pytest

from spokehouse.session import build_session
from spokehouse.sources.dataset import TABLE_SCHEMAS
from tests import awkward_data
from tests.support import write_table


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # Test jobs are tiny, so the optimising JIT compiler and checksum files are not worth their overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        # Use a zone with daylight saving time: wall-clock results must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("local[*,2]", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


class Datasets(dict):
    """Dataset directories by name. Unknown names are looked up in `TEST_DATA_DIR`, skipping the test if absent."""

    def __missing__(self, name):
        samples_dir = os.environ.get("TEST_DATA_DIR")
        if not samples_dir or not Path(samples_dir, name).is_dir():
            pytest.skip(f"TEST_DATA_DIR does not name a folder with the sample {name}.")
        return str(Path(samples_dir, name))


@pytest.fixture(scope="session")
def datasets(tmp_path_factory):
    """Provide the shared samples, the synthetic `awkward` edge-case dataset and the `empty` dataset."""
    edge_case_dir = tmp_path_factory.mktemp("awkward")
    empty_dir = tmp_path_factory.mktemp("empty")
    for name, rows in awkward_data.tables().items():
        write_table(edge_case_dir / f"{name}.parquet", TABLE_SCHEMAS[name], rows)
        write_table(empty_dir / f"{name}.parquet", TABLE_SCHEMAS[name], [])
    return Datasets(awkward=str(edge_case_dir), empty=str(empty_dir))


@pytest.fixture(params=["odd", "awkward", "empty"])
def data_dir(request, datasets):
    return datasets[request.param]

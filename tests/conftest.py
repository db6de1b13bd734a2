import json
import os
import tempfile

import pytest

from ballotmap.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="ballotmap-test-")
    session = build_session(
        "local[4]", 4,
        **{"spark.checkpoint.dir": scratch + "/checkpoints", "spark.ui.showConsoleProgress": "false"},
    )
    session.sparkContext.setCheckpointDir(scratch + "/checkpoints")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


def box(x0, y0, x1, y1):
    return [[x0, y0], [x1, y0], [x1, y1], [x0, y1], [x0, y0]]


def polygon(*rings):
    return json.dumps({"type": "Polygon", "coordinates": list(rings)})


def multipolygon(*parts):
    return json.dumps({"type": "MultiPolygon", "coordinates": [list(p) for p in parts]})

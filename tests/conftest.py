import os

import pytest

from tests.compare import duck_views
from tripwire.session import local_session


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1", 2)
    return root


@pytest.fixture(scope="session")
def spark():
    s = local_session(cores=8, shuffle_partitions=8, app="tripwire-tests")
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def sf_dir(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def duck(sf_dir):
    return duck_views(sf_dir)


@pytest.fixture(scope="session")
def check(spark, data_root, duck):
    """Compare a job with its reference SQL at sf0.01, or at sf0.1 when the
    reference has no rows at the smaller scale."""
    from tests.compare import assert_same, duck_rows

    bigger = {}

    def run(job, sql, rel=1e-9):
        _, rows = duck_rows(duck, sql)
        if rows:
            return assert_same(job(spark, f"{data_root}/sf0.01"), duck, sql, rel=rel)
        if "con" not in bigger:
            bigger["con"] = duck_views(f"{data_root}/sf0.1")
        return assert_same(job(spark, f"{data_root}/sf0.1"), bigger["con"], sql, rel=rel)

    return run

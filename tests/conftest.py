import os
import tempfile

import duckdb
import pytest

from fundrecon.session import build_session

TABLES = ["fund_list", "position_file_lines", "funds_report", "equity_prices", "bond_prices",
          "prog_name", "dependency_rule", "step_runs"]


def data_dir(name: str) -> str:
    """A folder of test tables under TEST_DATA_DIR (sf0.001, sf0.01, sf0.1, odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="fundrecon-test-")
    session = build_session(master="local[4]", app_name="fundrecon-tests", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": ckpt,
                                   "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session", params=["sf0.001", "odd"])
def tables(request):
    """Folder of the given tables; odd holds nulls, repeats and repeated keys."""
    return data_dir(request.param)


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="session")
def duck_cache():
    cache = {}

    def get(folder):
        if folder not in cache:
            cache[folder] = duck_for(folder)
        return cache[folder]
    return get

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from rulebatch.catalog import get_all_queries
from rulebatch.operators import joins
from rulebatch.process_date import AS_OF_ENV_VAR
from rulebatch.session import build_session
from rulebatch.specs import sql_for
from tests.odd_extracts import generate_edge_case_tables
from tests.support import (
    AS_OF,
    assert_declared_columns,
    assert_matches_sql,
    write_extracts,
)


def is_comparison(item) -> bool:
    return item.originalname == "test_query_matches_sql"


def pytest_configure():
    os.environ[AS_OF_ENV_VAR] = AS_OF.isoformat()


def pytest_collection_modifyitems(items):
    items.sort(key=is_comparison)


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "2",
        "spark.driver.memory": "6g",
        # DST changes at midnight in this zone, which checks that results are time zone independent.
        "spark.sql.session.timeZone": "America/Santiago",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def spread_spark(spark):
    """Yield a session that treats tables as large: no broadcasts, more partitions, salted keys."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "4")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(joins, "SAMPLE_FRACTION", 1.0)
        yield session


def sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_source():
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def large_source():
    return sample_folder("sf0.1")


@pytest.fixture(scope="session")
def odd_source(tmp_path_factory):
    return write_extracts(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session", autouse=True)
def comparisons(request, tmp_path_factory):
    """Start the selected SQL comparisons and yield their futures, keyed by test name.

    Planning dominates small queries, so they run concurrently with each other and the other tests.
    """
    items = [item for item in request.session.items if is_comparison(item)]
    queries = get_all_queries()
    get_fixture = request.getfixturevalue
    empty_source = write_extracts(tmp_path_factory.mktemp("empty"))

    def compare_with_sql(session, source_dir, name):
        source_dir = source_dir or sample_folder("sf0.01")
        session._jvm.SparkSession.setActiveSession(session._jsparkSession)
        result = queries[name](session, source_dir)
        assert_declared_columns(result, name)
        assert_matches_sql(result, source_dir, sql_for(name))

    def submit_comparison(extracts, name):
        session = get_fixture("spread_spark" if extracts == "odd" else "spark")
        source_dir = {"empty": empty_source, "odd": get_fixture("odd_source")}.get(
            extracts
        )
        return pool.submit(compare_with_sql, session, source_dir, name)

    pool = ThreadPoolExecutor(3)
    yield {item.name: submit_comparison(**item.callspec.params) for item in items}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def source(tmp_path_factory):
    """Return a factory that writes extracts to a new directory. Omitted tables are empty."""
    return lambda **tables: write_extracts(tmp_path_factory.mktemp("source"), **tables)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")

import os
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

from reelspark.plans.index import all_queries
from reelspark.session import create_session
from reelspark.sources.location import Location
from reelspark.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local SparkSession. Its time zone is deliberately far from UTC, because no result may depend on it."""
    session = create_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("sql-warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """The folder that holds the sample archives."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample archives.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="module")
def run_ahead(request):
    """Run the queries of a module's selected tests in a thread pool, since a single query leaves most cores idle.

    Yields a function that takes a session, an archive directory and a test name, and returns futures by query name.
    """
    with ThreadPoolExecutor(4) as pool:

        def submit_queries(
            session, archive_dir: str, test_name: str
        ) -> dict[str, Future]:
            def run_query(name: str):
                return all_queries()[name](session, archive_dir).toArrow()

            names = [
                item.callspec.params["name"]
                for item in request.session.items
                if item.originalname == test_name
            ]
            return {name: pool.submit(run_query, name) for name in names}

        yield submit_queries
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def folder(spark, tmp_path) -> Location:
    return Location(spark, str(tmp_path))


@pytest.fixture
def warehouse(folder) -> Warehouse:
    return Warehouse(folder / "warehouse")

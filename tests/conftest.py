"""Shared fixtures for the Spark session, test datasets and cached query results."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Executor, Future, ThreadPoolExecutor
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fundlake.plans.registry import all_queries
from fundlake.runtime import build_session
from fundlake.sources.schemas import Dataset
from tests.market import to_raw_table, write_market

# Test tables are tiny, so query planning and compilation dominate the runtime.
_TEST_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.leafNodeDefaultParallelism": "2",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
}


class QueryResultCache:
    """Run each query at most once per dataset, with optional background prefetching."""

    def __init__(
        self, spark: SparkSession, data_dirs: dict[str, str], pool: Executor
    ) -> None:
        queries = all_queries()
        self._run = cache(
            lambda name, dataset: queries[name](spark, data_dirs[dataset]).toArrow()
        )
        self._pool = pool
        self._started: dict[tuple[str, str], Future] = {}

    def start(self, name: str, dataset: str) -> None:
        if (name, dataset) not in self._started:
            self._started[name, dataset] = self._pool.submit(self._run, name, dataset)

    def get(self, name: str, dataset: str = "market") -> pa.Table:
        future = self._started.get((name, dataset))
        if future and not future.cancel():
            return future.result()
        return self._run(name, dataset)


class DataDirs(dict):
    """Raw table directories by dataset name. Paths to generated datasets are resolved lazily."""

    def __missing__(self, scale_factor: str) -> str:
        return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    checkpoint_conf = {"spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared"))}
    # Retry failed tasks, as a cluster would.
    session = build_session(
        "fundlake-tests", "local[*,2]", _TEST_SETTINGS | checkpoint_conf
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory: pytest.TempPathFactory) -> dict[str, str]:
    """Return raw table directories for the synthetic ``market`` and each generated scale factor."""
    market_path = tmp_path_factory.mktemp("market")
    write_market(market_path)
    return DataDirs(market=str(market_path))


@pytest.fixture(scope="session")
def market_dir(data_dirs: dict[str, str]) -> str:
    return data_dirs["market"]


@pytest.fixture(scope="session")
def answers(
    spark: SparkSession, data_dirs: dict[str, str]
) -> Iterator[QueryResultCache]:
    with ThreadPoolExecutor(3) as pool:
        yield QueryResultCache(spark, data_dirs, pool)
        pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="session")
def answer(answers: QueryResultCache) -> Callable[..., pa.Table]:
    """Return a function that fetches a query's result for a named dataset."""
    return answers.get


@pytest.fixture(scope="session", autouse=True)
def start_answers_early(request: pytest.FixtureRequest) -> None:
    """Prefetch the queries in the selected tests' ``answers`` markers while other tests run."""
    for item in request.session.items:
        params = getattr(getattr(item, "callspec", None), "params", {})
        for mark in item.iter_markers("answers"):
            name, *dataset_args = mark.args or [params["name"]]
            dataset = (
                dataset_args[0] if dataset_args else params.get("tables", "market")
            )
            request.getfixturevalue("answers").start(name, dataset)


@pytest.fixture(scope="session")
def frame(spark: SparkSession) -> Callable[[list, str | Dataset], DataFrame]:
    """Build a DataFrame from tuples using a DDL schema or a dataset's raw schema."""

    def create_df(rows: list, schema: str | Dataset) -> DataFrame:
        if isinstance(schema, Dataset):
            return spark.createDataFrame(to_raw_table(schema, rows))
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
        records = [dict(zip(arrow_schema.names, row)) for row in rows]
        return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))

    return create_df

"""Spark session setup, shared scratch storage and other common job utilities."""

from __future__ import annotations

import logging
import sys
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from itertools import accumulate
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if, lit

from fundlake.errors import FundlakeError
from fundlake.sources import files

log = logging.getLogger(__name__)

Item = TypeVar("Item")
Result = TypeVar("Result")

# Settings for sessions created by this library.
_STARTUP_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Queries share cleaning steps, so keep their generated code cached across queries.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression dominates planning time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Settings the query plans rely on. Input readers apply any that are still unset.
_RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Cap the Arrow batches sent to Python, since a row can hold a full text or history.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    # Write year partitions concurrently so tasks need not buffer and sort all their rows.
    "spark.sql.maxConcurrentOutputFileWriters": "32",
    # Let identical stages in different queries reuse generated code.
    "spark.sql.codegen.useIdInClassName": "false",
}

_MAX_CONCURRENT_JOBS = 10

# Narrow rows take 5-15x more space in memory than in Parquet.
SMALL_SPLIT_BYTES = 32 << 20


def build_session(
    app_name: str = "fundlake",
    master: str | None = None,
    conf: Mapping[str, str] | None = None,
) -> SparkSession:
    """Start a session with the recommended settings; ``conf`` overrides them."""
    settings = {**_STARTUP_SETTINGS, **(conf or {})}
    builder = SparkSession.builder.appName(app_name).config(map=settings)
    return tune_session((builder.master(master) if master else builder).getOrCreate())


def tune_session(spark: SparkSession) -> SparkSession:
    """Apply any recommended settings not already configured on the session or cluster."""
    for key, value in _RECOMMENDED_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def with_small_splits(spark: SparkSession, paths: Iterable[str]) -> SparkSession:
    """Return a session that scans ``paths`` in small splits, for tasks that buffer their input.

    Spark buffers a task's rows when shuffling to more than 200 partitions, or when sorting them
    into more files than it keeps open. Smaller splits bound that memory use, and cloning the
    session leaves other jobs' scans unaffected. A split size already set on ``spark`` is preserved.
    """
    split_size_key = "spark.sql.files.maxPartitionBytes"
    totals = accumulate(files.size_in_bytes(spark, path) for path in paths)
    if spark.conf.get(split_size_key, None) or all(
        total <= SMALL_SPLIT_BYTES for total in totals
    ):
        return spark
    scan_session = SparkSession(
        spark.sparkContext, tune_session(spark)._jsparkSession.cloneSession()
    )
    scan_session.conf.set(split_size_key, SMALL_SPLIT_BYTES)
    return scan_session


def get_parquet_codec(spark: SparkSession) -> str:
    """Return the session's Parquet compression codec, defaulting to Zstandard."""
    return spark.conf.get("spark.sql.parquet.compression.codec", "zstd")


def get_shared_root(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    A local session without the setting gets a temporary folder. A cluster without it is refused,
    because a machine-local folder would be lost with its executor.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise FundlakeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="fundlake-")
        log.warning(
            "spark.checkpoint.dir is not set; this local session works in %s", root
        )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def scratch_dir(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared root, for runs with no explicit output path."""
    return f"{get_shared_root(spark).rstrip('/')}/fundlake/{label}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so the data survives executor loss."""
    get_shared_root(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_counting(
    rows: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Checkpoint ``rows`` and count them (or those matching ``condition``) in the same pass."""
    observation = Observation()
    count_expr = count_if(lit(True) if condition is None else condition).alias("rows")
    checkpointed = checkpoint(rows.observe(observation, count_expr))
    return checkpointed, observation.get["rows"]


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within a ``with`` block. Lost partitions are recomputed from lineage."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def repartition_for_parallelism(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Hash-partition a DataFrame that is small but expensive to process.

    AQE sizes partitions by bytes and would coalesce them into very few tasks, but it respects an
    explicit partition count. Uses ``spark.sql.shuffle.partitions`` if set, otherwise two per core.
    """
    spark = rows.sparkSession
    num_partitions = spark.conf.get("spark.sql.shuffle.partitions", None)
    return rows.repartition(
        int(num_partitions or 2 * spark.sparkContext.defaultParallelism), *keys
    )


def register_pickle_by_value(module_name: str) -> None:
    """Serialise a module's code with the tasks that use it, so executors need not install it."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark action per item concurrently, so small jobs can use idle executors.

    Results keep the order of ``items``. The first failure is raised after all actions finish.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in order."""
    return map_concurrently(spark, lambda action: action(), actions)

"""Spark session setup, configuration helpers and the shared directory for intermediate results."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from lastro import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def create_session(
    name: str = "lastro", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a UTC session. Set the master, resources and shared directory via ``spark-submit``."""
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # A micro-batch compiles more classes than the default codegen cache holds, and the next batch reuses them.
        "spark.sql.codegen.cache.maxEntries": "1000",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.appName(name)
    return builder.config(map={**defaults, **(settings or {})}).getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It may be left unset only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="lastro-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def make_timestamped_name(name: str) -> str:
    """Make ``name`` unique by appending the current UTC timestamp and a random suffix."""
    return f"{name}_{datetime.now(UTC):%Y%m%dT%H%M%SZ}_{uuid.uuid4().hex[:8]}"


def resolve_output_dir(spark: SparkSession, out_dir: str | None, name: str) -> str:
    """Return ``out_dir`` if given, otherwise a unique path for this run under the shared directory."""
    return (
        out_dir
        or f"{shared_folder(spark).rstrip('/')}/lastro/{make_timestamped_name(name)}"
    )


@contextmanager
def scratch_folder(spark: SparkSession, name: str) -> Iterator[str]:
    """Yield a temporary directory for intermediate tables under the shared directory, deleted on exit."""
    with files.temporary_folder(
        spark, f"{shared_folder(spark).rstrip('/')}/lastro", name
    ) as temp_dir:
        yield temp_dir


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, so it is computed once and survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_and_measure(df: DataFrame, metric: Column) -> tuple[DataFrame, int]:
    """Materialize ``df`` and compute the aggregate ``metric`` in the same pass. A null metric becomes 0."""
    observation = Observation()
    materialized_df = materialize(df.observe(observation, metric.alias("measure")))
    return materialized_df, observation.get["measure"] or 0


def get_conf_bytes(spark: SparkSession, key: str, default: str | None = None) -> int:
    """Read a size setting such as ``10MB`` and return it in bytes."""
    value = spark.conf.get(key, default) if default else spark.conf.get(key)
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", value.strip().lower()).groups()
    return int(number) * 1024 ** ("kmgtp".index(unit) + 1 if unit else 0)


@contextmanager
def settings_applied(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently. Wait for all to finish before raising the first failure."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]

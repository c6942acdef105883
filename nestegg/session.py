"""Spark session configuration, materialization of intermediate results, and concurrent execution."""

from __future__ import annotations

import io
import tempfile
import uuid
import zipfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from nestegg.jvm import Files, get_broadcast_threshold, estimate_input_bytes

HOT_KEY_ROWS_CONF = "spark.nestegg.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 20_000

# On-disk bytes per core. Less than the minimum does not justify a task; above the maximum, the input
# already has enough row groups to use every core.
MIN_REPARTITION_BYTES = 256 * 2**10
MAX_REPARTITION_BYTES = 32 * 2**20

# Results depend on these, so they are set on every session passed to the library. Spark's default
# timestamp encoding has no min/max statistics, which would prevent data skipping on timestamp filters.
REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# Join performance tuning only: split skewed partitions and avoid sorting small ones. Values already set
# on the session take precedence.
DEFAULT_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}

# For jobs that materialize each step, where no step needs the previous step's shuffle files.
STEPWISE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}

# Only applied to sessions that the library starts itself.
STARTUP_SETTINGS = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_intermediate_folders: ContextVar[list[str]] = ContextVar("short_lived_folders")
_applications_with_package: set[str] = set()


def start_session(
    app_name: str = "nestegg", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session for the library's jobs, applying any additional ``settings``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    return configure_session(builder.getOrCreate())


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the required settings, including the UTC session time zone, and any unset defaults."""
    set_defaults(spark, DEFAULT_SETTINGS)
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def set_defaults(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    """Apply the settings that are not already set on the session, and return their keys."""
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    return missing_keys


@contextmanager
def passing_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``set_defaults`` for the duration of the ``with`` block."""
    applied_keys = set_defaults(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the Python workers, unless it was already provided as a ``--py-files`` archive."""
    package_dir = Path(__file__).parent
    sc = spark.sparkContext
    if not package_dir.is_dir() or sc.applicationId in _applications_with_package:
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    files = Files(spark)
    archive_path = files.qualified(f"{new_scratch_path(spark, package_dir.name)}.zip")
    files.write_bytes(archive_path, buffer.getvalue())
    files.expire_at_exit(archive_path)
    sc.addPyFile(archive_path)
    _applications_with_package.add(sc.applicationId)


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count at which a key is skewed enough to split across multiple tasks."""
    return int(spark.conf.get(HOT_KEY_ROWS_CONF, str(DEFAULT_HOT_KEY_ROWS)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def is_small(df: DataFrame) -> bool:
    """Return whether the input size of ``df`` is within the broadcast threshold, so it needs no skew handling."""
    return estimate_input_bytes(df) <= get_broadcast_threshold(df.sparkSession)


def repartition_if_needed(df: DataFrame) -> DataFrame:
    """Repartition ``df`` if its input files may leave cores idle. Use before work that costs more than a shuffle."""
    input_bytes = estimate_input_bytes(df)
    cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(cores, input_bytes // MIN_REPARTITION_BYTES)
    return (
        df.repartition(num_partitions)
        if num_partitions > 1 and input_bytes < cores * MAX_REPARTITION_BYTES
        else df
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently to use otherwise idle cores, and return their results.

    All steps finish before the first failure is raised.
    """
    if len(steps) < 2:
        return [step() for step in steps]
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def get_shared_folder(spark: SparkSession) -> str:
    """``spark.checkpoint.dir``. Only a local session may leave it unset, and then gets a temporary folder."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder and not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    if not folder:
        folder = tempfile.mkdtemp(prefix="nestegg-")
        Files(spark).expire_at_exit(folder)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a Parquet scratch folder and read it back. The folder is kept until the application exits.

    This truncates the lineage in a way that survives executor loss. Unlike a checkpoint, the result has
    accurate size statistics for join planning and supports column pruning.
    """
    folder = new_scratch_path(df.sparkSession, label)
    df.write.parquet(folder)
    return _read_materialized(df, folder)


def materialize_steps(
    spark: SparkSession, label: str, job: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``job`` and clean up the intermediate results it materialized."""
    folder = new_scratch_path(spark, label)
    with short_lived_results(spark), passing_defaults(spark, STEPWISE_SETTINGS):
        df = job()
        df.write.parquet(folder)
    return _read_materialized(df, folder)


def _read_materialized(df: DataFrame, folder: str) -> DataFrame:
    spark = df.sparkSession
    Files(spark).expire_at_exit(folder)
    _intermediate_folders.get([]).append(folder)
    return spark.read.schema(df.schema).parquet(folder)


def materialize_if_large(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` for reuse, unless it is small enough that recomputing it is cheaper."""
    return df if is_small(df) else materialize(df, label)


@contextmanager
def short_lived_results(spark: SparkSession) -> Iterator[None]:
    """Clean up results materialized in the ``with`` block on exit, so long-running jobs do not fill the disk."""
    folders: list[str] = []
    token = _intermediate_folders.set(folders)
    try:
        yield
    finally:
        _intermediate_folders.reset(token)
        for folder in folders:
            Files(spark).expire_now(folder)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df``. Use instead of ``materialize`` when partitioning and row order must be preserved."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()

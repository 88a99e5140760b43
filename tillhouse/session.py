"""Spark session setup. Library functions also work with any caller-provided session."""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The raw zone has many small files; the default of 4 MB would give each task only 32 of them.
    "spark.sql.files.openCostInBytes": "512kb",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Reuse compiled code for stages that repeat within a job or across batches.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Number of active ``default_settings`` contexts using each default, keyed by session and setting.
_default_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_defaults_lock = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings.

    If ``master`` is omitted, it is taken from spark-submit.
    """
    builder = SparkSession.builder.appName("tillhouse")
    if master is not None:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def parallelism(spark: SparkSession) -> int:
    """Return the cluster's default parallelism."""
    return spark.sparkContext.defaultParallelism


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(
    spark: SparkSession, action: Callable, arguments: Iterable
) -> list:
    """Run ``action`` on each argument in a thread pool and return the results in order.

    Intended for a few jobs that would each underutilise the cluster if run alone.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), arg)
            for arg in arguments
        ]
        return [future.result() for future in futures]


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session.

    Contexts may overlap across threads: the first value applies until the last context exits.
    """
    acquired_settings = []
    with _defaults_lock:
        for name, value in settings.items():
            if spark.conf.get(name, None) is None:
                spark.conf.set(name, value)
            elif not _default_ref_counts[spark, name]:
                continue
            _default_ref_counts[spark, name] += 1
            acquired_settings.append(name)
    try:
        yield
    finally:
        with _defaults_lock:
            for name in acquired_settings:
                _default_ref_counts[spark, name] -= 1
                if not _default_ref_counts[spark, name]:
                    del _default_ref_counts[spark, name]
                    spark.conf.unset(name)

"""SparkSession setup and helpers for running independent Spark actions concurrently."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from functools import cache
from threading import Lock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_MAX_CONCURRENT_ACTIONS = 8

_DEFAULT_SPARK_CONF = {
    # AQE splits skewed join partitions at runtime; the operators are written to allow this.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # The JVM does not JIT-compile larger methods, which codegen can produce for the wide feed tables.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # One load exceeds the default cache size of 100 classes, so a stream would recompile them for every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the call site of every expression dominates planning time on the wide feed tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the job defaults. Master and sizing come from ``spark-submit`` or ``settings``."""
    return (
        SparkSession.builder.appName("feedhouse")
        .config(map={**_DEFAULT_SPARK_CONF, **(settings or {})})
        .getOrCreate()
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def with_defaults(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@contextmanager
def in_background(spark: SparkSession) -> Iterator[Callable[..., Future]]:
    """Yield ``submit(action, *args, **kwargs)``, which runs a Spark action in a background thread.

    This lets the small stages of one action use executors that another leaves idle. Exiting the context blocks
    until all actions have finished.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:

        def submit(action: Callable, *args: Any, **kwargs: Any) -> Future:
            return pool.submit(
                copy_context().run,
                inheritable_thread_target(spark)(action),
                *args,
                **kwargs,
            )

        yield submit


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently and return their results in order."""
    with in_background(spark) as submit:
        futures = [submit(action) for action in actions]
    return [future.result() for future in futures]


def once[Result](step: Callable[[], Result]) -> Callable[[], Result]:
    """Memoize ``step`` across threads: the first caller runs it, and the others wait for the cached result."""
    lock, cached_step = Lock(), cache(step)

    def wrapper() -> Result:
        with lock:
            return cached_step()

    return wrapper

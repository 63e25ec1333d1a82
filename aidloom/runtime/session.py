"""Helpers for creating a Spark session, overriding its configuration and running independent actions concurrently."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, ExitStack, contextmanager
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

CONCURRENT_ACTIONS = 8

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A refresh generates code for several hundred plans; with the default cache size, many would be compiled twice.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_conf_override_lock = threading.Lock()
_conf_override_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_conf_override_stacks: dict[tuple[SparkSession, str], ExitStack] = {}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the project defaults. Omit ``master`` when running under ``spark-submit``."""
    builder = SparkSession.builder.appName("aidloom").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override SQL settings, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def switched_on(spark: SparkSession, setting: str) -> Iterator[None]:
    """Temporarily enable a boolean SQL setting.

    The override is reference counted, so contexts may overlap across threads. The last to exit restores the setting.
    """
    override_key = spark, setting
    with _conf_override_lock:
        if not _conf_override_ref_counts[override_key]:
            _conf_override_stacks[override_key] = ExitStack()
            _conf_override_stacks[override_key].enter_context(
                session_settings(spark, {setting: "true"})
            )
        _conf_override_ref_counts[override_key] += 1
    try:
        yield
    finally:
        with _conf_override_lock:
            _conf_override_ref_counts[override_key] -= 1
            if not _conf_override_ref_counts[override_key]:
                del _conf_override_ref_counts[override_key]
                _conf_override_stacks.pop(override_key).close()


def case_sensitive(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily make column names case-sensitive, since publishers' custom fields may differ only by case."""
    return switched_on(spark, "spark.sql.caseSensitive")


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark action per item in a thread pool, so that small tables don't leave the cluster idle."""
    with ThreadPoolExecutor(CONCURRENT_ACTIONS) as pool:
        # Wrap per item so each gets its own copy of the local properties, which Spark mutates while a query runs.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run the given actions concurrently and return their results in order."""
    return map_concurrently(spark, lambda action: action(), actions)

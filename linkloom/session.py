"""Helpers for creating Spark sessions, overriding settings and running actions concurrently."""

import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import SparkConf, SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Split skewed partitions even if the next join on the same key then needs an extra shuffle.
SKEW_JOIN_SETTINGS = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Joins on skewed titles and ids are written so that adaptive execution can split them.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    **SKEW_JOIN_SETTINGS,
    # Beyond 2,000 shuffle partitions Spark averages block sizes, which would hide a hot key.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Observed counts arrive through this queue, which drops events when many tasks fill it.
    "spark.scheduler.listenerbus.eventqueue.shared.capacity": "200000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming queries count arbitrarily late rows, so their state must be stored on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Cache and share generated code so that chained jobs do not keep recompiling it.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Maps (session, config key) to the original value followed by the active overrides.
_layers: dict[tuple[SparkSession, str], list[str | None]] = {}
_layers_lock = threading.Lock()


def build_session(
    app_name: str = "linkloom", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session; ``overrides`` and ``spark-submit --conf`` take precedence over defaults."""
    override_items = list((overrides or {}).items())
    # A SparkConf only sees the submitted settings once the JVM is attached.
    SparkContext._ensure_initialized(conf=SparkConf().setAll(override_items))
    conf = SparkConf().setAppName(app_name).setAll(override_items)
    for key, value in DEFAULT_SETTINGS.items():
        conf.setIfMissing(key, value)
    return SparkSession.builder.config(conf=conf).getOrCreate()


def create_child_session(
    spark: SparkSession, values: Mapping[str, str]
) -> SparkSession:
    """Clone a session with the given settings. The clone shares the executors and cached data."""
    child = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    for key, value in values.items():
        child.conf.set(key, value)
    return child


def bind_to_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Bind a DataFrame to ``spark`` so that downstream operations use that session's settings."""
    if df.sparkSession is spark:
        return df
    dataset_class = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset")
    return DataFrame(
        dataset_class.ofRows(spark._jsparkSession, df._jdf.logicalPlan()), spark
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the session's SQL settings, restoring the previous values on exit.

    Contexts in different threads may overlap; the original value is restored when the last exits.
    """
    with _layers_lock:
        for key, value in values.items():
            _layers.setdefault((spark, key), [spark.conf.get(key, None)]).append(value)
            spark.conf.set(key, value)
    try:
        yield
    finally:
        with _layers_lock:
            for key, value in values.items():
                original, *overrides = _layers.pop((spark, key))
                overrides.remove(value)
                if overrides:
                    _layers[spark, key] = [original, *overrides]
                    spark.conf.set(key, overrides[-1])
                elif original is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, original)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    All actions finish before the first failure is raised.
    """
    first, *others = actions
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in others
        ]
        return [first(), *(future.result() for future in futures)]

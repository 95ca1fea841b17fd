"""Store intermediate results in the cluster's shared folder so they survive executor loss.

The folder is configured by ``spark.checkpoint.dir``. Each application uses its own subfolder,
and only that subfolder is ever cleaned up.
"""

import json
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr, from_json, inline, lit

from linkloom import folders
from linkloom.session import SKEW_JOIN_SETTINGS, settings

_RUN_FOLDER = f"linkloom-{uuid.uuid4().hex}"
_managed_folders: set[str] = set()
_managed_tables: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()

# Upstream shuffle files are no longer needed once a table is written.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_HUGE_ESTIMATE_PATTERN = re.compile(r"E\+\d{5}")


def get_run_folder(spark: SparkSession) -> str:
    """Return this application's subfolder of the shared folder."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or checkpoint_dir
        or _get_default_folder(spark)
    )
    if checkpoint_dir is None:
        sc.setCheckpointDir(shared_folder)
    run_folder = f"{shared_folder.rstrip('/')}/{_RUN_FOLDER}"
    _managed_folders.add(run_folder)
    return run_folder


def _get_default_folder(spark: SparkSession) -> str:
    """Return a folder on the default Hadoop file system, which all executors must share."""
    tmp_dir = spark._jsc.hadoopConfiguration().get("hadoop.tmp.dir")
    fs, hadoop_path = folders.locate(spark, f"{tmp_dir}/linkloom")
    if fs.getScheme() == "file" and not spark._jsc.isLocal():
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return fs.makeQualified(hadoop_path).toString()


def new_path(spark: SparkSession) -> str:
    """Return a unique, unused path in the shared folder."""
    return f"{get_run_folder(spark)}/{uuid.uuid4().hex}"


def clear(spark: SparkSession) -> None:
    """Delete this application's intermediate tables. Dependent DataFrames become unreadable."""
    while _managed_folders:
        folders.remove_temp_dir(spark, _managed_folders.pop())


def materialize(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to Parquet and reload it to truncate lineage and get accurate size stats."""
    path = new_path(frame.sparkSession)
    with settings(frame.sparkSession, SKEW_JOIN_SETTINGS | _SHUFFLE_CLEANUP_SETTINGS):
        frame.write.parquet(path)
    stored_df = frame.sparkSession.read.schema(frame.schema).parquet(path)
    _managed_tables[stored_df] = path
    return stored_df


def release(*frames: DataFrame) -> None:
    """Delete tables returned by :func:`materialize` that will not be read again.

    Other DataFrames are ignored, so a loop can release its initial state like any later one.
    """
    for frame in frames:
        if path := _managed_tables.pop(frame, None):
            folders.remove_temp_dir(frame.sparkSession, path)


@contextmanager
def materialized(spark: SparkSession, frame: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``frame``, read it back through ``spark``, and delete the files on exit."""
    path = new_path(spark)
    try:
        frame.write.parquet(path)
        yield spark.read.schema(frame.schema).parquet(path)
    finally:
        folders.remove_temp_dir(spark, path)


def run_with_metrics(
    frame: DataFrame, action: Callable[[DataFrame], Any], **aggregates: str
) -> tuple[Any, dict[str, Any]]:
    """Run ``action`` on ``frame`` and compute named SQL aggregates in the same pass."""
    if not aggregates:
        return action(frame), {}
    observation = Observation()
    metric_columns = [expr(f"{sql} AS {name}") for name, sql in aggregates.items()]
    return action(frame.observe(observation, *metric_columns)), observation.get


def measure(frame: DataFrame, **aggregates: str) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``frame`` and return it with the named aggregates of its rows."""
    return run_with_metrics(frame, materialize, **aggregates)


def checkpoint(frame: DataFrame, **aggregates: str) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint iteration state, preserving its partitioning, and return it with aggregates.

    A checkpoint also retains Spark's size estimate, whose digit count multiplies with every join.
    Before the estimate grows large enough to stall query planning, the state is materialized to
    reset it to the actual size.
    """
    get_run_folder(frame.sparkSession)
    checkpointed_df, metrics = run_with_metrics(
        frame, lambda df: df.checkpoint(), **aggregates
    )
    size_estimate = checkpointed_df._jdf.queryExecution().analyzed().stats().toString()
    return (
        materialize(checkpointed_df)
        if _HUGE_ESTIMATE_PATTERN.search(size_estimate)
        else checkpointed_df
    ), metrics


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` within a ``with`` block to avoid recomputing it for multiple outputs."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few rows, such as model weights, without a Python worker."""
    rows_array = from_json(lit(json.dumps(list(rows))), f"array<struct<{schema}>>")
    return spark.range(0, 1, 1, 1).select(inline(rows_array))

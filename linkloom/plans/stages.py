"""Persist pipeline stages to disk so that a restarted run can skip completed ones."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from linkloom import folders
from linkloom.scratch import run_with_metrics, create_small_dataframe
from linkloom.sinks import outputs
from linkloom.sources.validation import filter_valid

REPORT_SCHEMA = "stage string, n_rows bigint, reused boolean"

_log = logging.getLogger(__name__)


class StageCache:
    """Cache of named tables in a work folder. Completed stages are reused; others are built.

    A work folder is only valid for one set of inputs. The cache does not check that a reused
    stage was built from the same files, so new inputs need a new folder.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._report: list[dict] = []

    def path(self, name: str) -> str:
        """Return the storage path of a stage."""
        return f"{self._folder}/{name}"

    def table(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Return a stage's stored rows, calling ``build`` only on a cache miss."""
        if self._is_complete(name):
            return self._reuse(name)
        return self._write(name, build(), outputs.write_table, "count(*)")

    def parsed(self, name: str, records: DataFrame) -> DataFrame:
        """Cache parser output as a stage, quarantining invalid rows and returning valid ones."""
        if self._is_complete(name):
            return filter_valid(self._reuse(name))
        valid_count_expr = "count_if(status = 'ok')"
        return filter_valid(
            self._write(name, records, outputs.write_parsed_table, valid_count_expr)
        )

    def files(
        self, name: str, job: Callable[[str], int], read: Callable[[str], DataFrame]
    ) -> DataFrame:
        """Cache and return a stage stored in a custom format.

        ``job`` writes the files and returns the row count; ``read`` loads them.
        """
        path = self.path(name)
        reused = self._is_complete(name)
        self._record(name, read(path).count() if reused else job(path), reused)
        return read(path)

    def report(self) -> DataFrame:
        """Return each ``stage`` recorded so far with its ``n_rows`` and ``reused`` flag."""
        return create_small_dataframe(self._spark, self._report, REPORT_SCHEMA)

    def _is_complete(self, name: str) -> bool:
        return folders.is_write_complete(self._spark, self.path(name))

    def _reuse(self, name: str) -> DataFrame:
        stored_df = self._spark.read.parquet(self.path(name))
        self._record(name, stored_df.count(), reused=True)
        return stored_df

    def _write(
        self,
        name: str,
        df: DataFrame,
        write: Callable[[DataFrame, str], DataFrame],
        count_expr: str,
    ) -> DataFrame:
        outputs.move_to_backup(self._spark, self.path(name))
        stored_df, metrics = run_with_metrics(
            df,
            lambda observed_df: write(observed_df, self.path(name)),
            n_rows=count_expr,
        )
        self._record(name, metrics["n_rows"], reused=False)
        return stored_df

    def _record(self, name: str, n_rows: int, reused: bool) -> None:
        _log.info(
            "stage %s: %d rows, %s", name, n_rows, "reused" if reused else "built"
        )
        self._report.append({"stage": name, "n_rows": n_rows, "reused": reused})

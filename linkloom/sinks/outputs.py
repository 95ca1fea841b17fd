"""Utilities for safely writing output directories.

A write fails if its directory exists, unless replacement is requested. Jobs never delete a
user-supplied directory: replaced output is moved to a sibling ``_previous`` directory, which Spark
readers ignore, and is retained until manually removed. Invalid input is quarantined in
``OUTPUT.rejected``, as a table for table output and as JSON lines for text output.
"""

import posixpath
import time
import uuid
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from linkloom import folders
from linkloom.session import settings, run_concurrently
from linkloom.sources import schemas
from linkloom.sources.tsv import parse_tsv, tsv_line

# Restarts depend on the _SUCCESS marker, so enable it even if the cluster config disables it.
_MARK_SUCCESS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
_UNMARKED = dict.fromkeys(_MARK_SUCCESS, "false")

# Copying loads a whole file into task memory. The row limit keeps files with a few numeric
# columns well below the size limit.
_MAX_COPIED_BYTES = 128 * 1024 * 1024
_ROWS_PER_COPIED_FILE = 4_000_000
_PARQUET_END = "PAR1"


def write_table(
    rows: DataFrame,
    path: str,
    *,
    replace: bool = False,
    rejected: DataFrame | None = None,
) -> DataFrame:
    """Write a Parquet table and return a DataFrame that reads it back."""
    _write_with_rejected(rows, rejected, "parquet", path, replace)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_lines(
    rows: DataFrame,
    line_expr: str,
    path: str,
    *,
    replace: bool = False,
    rejected: DataFrame | None = None,
) -> DataFrame:
    """Write rows as text using the SQL expression ``line_expr`` and return the written lines."""
    _write_with_rejected(
        rows.selectExpr(f"{line_expr} AS value"), rejected, "text", path, replace
    )
    return rows.sparkSession.read.text(path)


def write_lines_with_tables(
    rows: DataFrame, line_expr: str, path: str, tables: Mapping[str, DataFrame | str]
) -> None:
    """Write text files with Parquet ``tables`` in subdirectories, replacing any existing output.

    Table names start with an underscore, so text readers skip them. The ``_SUCCESS`` marker is
    created only after all writes finish. A table passed as a path is copied from that location.
    """
    spark = rows.sparkSession
    _require_replaceable(spark, path)
    move_to_backup(spark, path)
    writes = [
        partial(
            rows.selectExpr(line_expr).write.save, path, "text", "append", **_UNMARKED
        )
    ]
    for name, table in tables.items():
        write_fn = (
            partial(copy_table, spark) if isinstance(table, str) else _write_small_files
        )
        writes.append(partial(write_fn, table, f"{path}/{name}"))
    run_concurrently(spark, *writes)
    folders.create_file(spark, f"{path}/_SUCCESS")


def copy_table(spark: SparkSession, source: str, path: str) -> None:
    """Copy a Parquet table to a new directory byte for byte, a few files per task.

    Spark has no binary sink, but its text sink writes arbitrary bytes followed by a line separator.
    Each file becomes one row with the trailing four-byte Parquet magic number removed, and the
    separator restores it. If any file is too large, the table is rewritten as smaller files.
    """
    file_sizes = dict(folders.iter_data_files(spark, f"{source}/part-*"))
    file_paths = [f"{source}/{name}" for name in file_sizes]
    if any(size > _MAX_COPIED_BYTES for size in file_sizes.values()):
        _write_small_files(spark.read.parquet(*file_paths), path)
        return
    body_expr = f"string(substring(content, 1, int(length) - {len(_PARQUET_END)}))"
    options = {
        "lineSep": _PARQUET_END,
        "maxRecordsPerFile": 1,
        "compression": "none",
        **_UNMARKED,
    }
    spark.read.load(file_paths, "binaryFile").selectExpr(body_expr).write.save(
        path, "text", **options
    )
    folders.change_suffixes(spark, path, ".txt", ".parquet")
    folders.create_file(spark, f"{path}/_SUCCESS")


def write_tsv(
    rows: DataFrame,
    path: str,
    *,
    replace: bool = False,
    rejected: DataFrame | None = None,
) -> DataFrame:
    """Write TSV files and return a DataFrame that reads them back."""
    schema = schemas.of(rows)
    lines = write_lines(
        rows, tsv_line(schema), path, replace=replace, rejected=rejected
    )
    return parse_tsv(lines, schema)


def write_parsed_table(parsed: DataFrame, path: str) -> DataFrame:
    """Write valid parsed rows to a new table, quarantine invalid rows, and return both."""
    if "record" in parsed.columns:
        parsed = parsed.withColumn("record", expr("if(status = 'ok', NULL, record)"))
    _write_by_status(parsed, path, "parquet")
    return parsed.sparkSession.read.schema(parsed.schema).parquet(
        path, rejected_path(path)
    )


def write_parsed_lines(parsed: DataFrame, line_expr: str, path: str) -> DataFrame:
    """Write and return valid rows formatted with ``line_expr``, and quarantine invalid rows."""
    _write_by_status(
        parsed.selectExpr("status", line_or_reject(line_expr)), path, "text"
    )
    return parsed.sparkSession.read.text(path)


def line_or_reject(line_expr: str) -> str:
    """Build SQL for ``value``: ``line_expr`` for valid rows, otherwise a JSON quarantine record."""
    return f"if(status = 'ok', {line_expr}, to_json(struct(status AS reason, record))) AS value"


def write_routed(
    rows: DataFrame, route_expr: str, paths: Mapping[str, str], file_format: str
) -> None:
    """Write each row to the entry in ``paths`` selected by the SQL expression ``route_expr``.

    Uses a single pass without caching, so a dump is parsed once regardless of the number of
    outputs. Complete outputs are committed in the order of ``paths``, replacing existing ones.
    """
    spark = rows.sparkSession
    for path in paths.values():
        _require_replaceable(spark, path)
    staging_path = _hidden_sibling_path(next(iter(paths.values())), "_pending")
    projection = "value" if file_format == "text" else "*"
    routed_df = rows.selectExpr(projection, f"string({route_expr}) AS route")
    # Allow a concurrent writer per route so tasks can skip sorting by the partition column.
    with settings(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": str(len(paths) + 1)}
    ):
        routed_df.write.partitionBy("route").save(staging_path, file_format)
    for name, path in paths.items():
        folders.create_file(spark, f"{staging_path}/route={name}/_SUCCESS")
        _commit_output(spark, f"{staging_path}/route={name}", path)
    folders.remove_temp_dir(spark, staging_path)


def quarantine(rows: DataFrame, output: str, file_format: str) -> None:
    """Write rejected rows alongside ``output`` in ``text`` or ``parquet`` format."""
    rejected_df = (
        rows.selectExpr("to_json(struct(*))") if file_format == "text" else rows
    )
    _write(rejected_df, file_format, rejected_path(output))


def side_output_path(output: str, suffix: str) -> str:
    """Return the path of a side output, such as ``edges.counts`` for ``edges``."""
    return f"{output.rstrip('/')}.{suffix}"


def rejected_path(output: str) -> str:
    """Return the quarantine path for the job that writes ``output``."""
    return side_output_path(output, "rejected")


def require_absent(spark: SparkSession, path: str) -> None:
    """Fail fast with ``FileExistsError`` if the output path already exists."""
    if folders.exists(spark, path):
        raise FileExistsError(f"output already exists: {path}")


def move_to_backup(spark: SparkSession, path: str) -> None:
    """Move ``path`` to the ``_previous`` backup directory if it exists."""
    if folders.exists(spark, path):
        folders.move(spark, path, _hidden_sibling_path(path, "_previous"))


def _write_by_status(rows: DataFrame, path: str, file_format: str) -> None:
    require_absent(rows.sparkSession, path)
    routes = {"rejected": rejected_path(path), "kept": path}
    write_routed(rows, "if(status = 'ok', 'kept', 'rejected')", routes, file_format)


def _write_with_rejected(
    rows: DataFrame,
    rejected: DataFrame | None,
    file_format: str,
    path: str,
    replace: bool,
) -> None:
    spark = rows.sparkSession
    if not replace:
        require_absent(spark, path)
    writes = [partial(_write, rows, file_format, path)]
    if rejected is not None:
        writes.append(partial(quarantine, rejected, path, file_format))
    run_concurrently(spark, *writes)


def _write(rows: DataFrame, file_format: str, path: str) -> None:
    """Write to ``path``, keeping any existing output readable until the new one is complete."""
    spark = rows.sparkSession
    if not folders.exists(spark, path):
        rows.write.save(path, file_format, **_MARK_SUCCESS)
        return
    _require_replaceable(spark, path)
    staging_path = _hidden_sibling_path(path, "_pending")
    rows.write.save(staging_path, file_format, **_MARK_SUCCESS)
    _commit_output(spark, staging_path, path)


def _write_small_files(rows: DataFrame, path: str) -> None:
    rows.write.save(
        path, "parquet", maxRecordsPerFile=_ROWS_PER_COPIED_FILE, **_MARK_SUCCESS
    )


def _require_replaceable(spark: SparkSession, path: str) -> None:
    """Raise if the directory contains non-Spark files, which indicates an incorrect path."""
    if not all(
        name.startswith(("part-", "_", "."))
        for name in folders.list_child_names(spark, path)
    ):
        raise FileExistsError(f"not replacing {path}: it is not the output of a job")


def _commit_output(spark: SparkSession, written: str, path: str) -> None:
    move_to_backup(spark, path)
    folders.move(spark, written, path)


def _hidden_sibling_path(path: str, hidden_dir: str) -> str:
    parent, name = posixpath.split(path.rstrip("/"))
    timestamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return posixpath.join(
        parent, hidden_dir, f"{name}-{timestamp}-{uuid.uuid4().hex[:8]}"
    )

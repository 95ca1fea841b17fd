"""Test helpers for building input data and comparing rows."""

import math
from collections.abc import Iterable
from datetime import UTC, datetime
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from linkloom.queries import definitions
from linkloom.sources import schemas

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def parse_utc_timestamp(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, interpreting it as UTC."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def create_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    types = {
        name: _ARROW_TYPES[dtype]
        for name, dtype in schemas.parse_field_types(schema).items()
    }
    records = [dict(zip(types, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, pa.schema(types))


def create_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, schema))


def create_lines_df(spark: SparkSession, lines: Iterable[str]) -> DataFrame:
    return create_df(spark, [(line,) for line in lines], "value string")


def write_parquet(path: Path, rows: Iterable[tuple], schema: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(rows, schema), path)
    return str(path)


def write_text(path: Path, *lines: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), "utf-8")
    return str(path)


def read_output_lines(folder: str) -> list[str]:
    """Read the lines of all part files in ``folder`` in filename order, without using Spark."""
    text = "".join(
        file.read_text("utf-8") for file in sorted(Path(folder).glob("part-*"))
    )
    return text.split("\n")[:-1]


def collect_rows(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    if not isinstance(table, pa.Table):
        return [tuple(row) for row in table]
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def read_table_rows(folder: str, table: str, *columns: str) -> list[tuple]:
    return collect_rows(
        pq.read_table(f"{folder}/{table}.parquet", columns=list(columns))
    )


@cache
def defined(folder: str, name: str) -> pa.Table:
    """Run the named SQL definition in DuckDB against the Parquet tables in ``folder``."""
    with duckdb.connect() as conn:
        for file in Path(folder).glob("*.parquet"):
            conn.read_parquet(str(file / "*" if file.is_dir() else file)).create_view(
                file.stem
            )
        return pa.table(conn.sql(definitions.build_statement(name)))


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, comparing floats with a 1e-9 relative tolerance."""
    actual_rows, expected_rows = (
        sorted(collect_rows(rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the current physical plan, which is the final executed plan after ``collect``."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute the DataFrame and return the total number of shuffle records written."""

    def sum_shuffle_records(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_shuffle_records(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        child_total = sum(
            sum_shuffle_records(node.children().apply(n))
            for n in range(node.children().size())
        )
        if node.nodeName() != "Exchange":
            return child_total
        return child_total + node.metrics().apply("shuffleRecordsWritten").value()

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


def _sort_key(row: tuple) -> list:
    rounded_values = (
        round(value, 6) if isinstance(value, float) else value for value in row
    )
    return [(value is not None, value) for value in rounded_values]


def _values_match(one, other) -> bool:
    if isinstance(one, float) and other is not None:
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other

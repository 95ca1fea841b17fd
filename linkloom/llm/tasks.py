"""Helpers for running NumPy code on size-bounded Arrow batches inside Spark tasks."""

from collections.abc import Callable, Iterator, Mapping
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linkloom.llm.corpus import select_texts
from linkloom.llm.heap import shared_heap
from linkloom.llm.ragged import batch_ranges_by_size
from linkloom.workers import ship_package

Columns = Mapping[str, Any]

# Intermediate arrays can take up to 20x the size of the input text.
_TEXT_BYTES_PER_BATCH = 4 * 1024 * 1024

# Smaller groups free too little memory to justify trimming the heap.
_LARGE_GROUP_BYTES = 512 * 1024


def parse_arrow_schema(schema: str) -> pa.Schema:
    """Parse a DDL string into an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def map_batches(
    rows: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``work`` to each partition's Arrow batches, producing any number of output batches."""
    ship_package(rows.sparkSession)
    arrow_schema = parse_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with shared_heap():
            for columns in work(batches):
                yield from pa.table(dict(columns), schema=arrow_schema).to_batches()

    return rows.mapInArrow(process_partition, schema)


def map_groups(
    rows: DataFrame, key: str, work: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Group by ``key`` and apply ``work`` to each group. The caller must bound the group size."""
    ship_package(rows.sparkSession)
    arrow_schema = parse_arrow_schema(schema)
    return rows.groupBy(key).applyInArrow(
        lambda group: _apply_to_groups(work, arrow_schema, group), schema
    )


def map_cogroups(
    left_df: DataFrame,
    right_df: DataFrame,
    key: str,
    work: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Cogroup by ``key`` and apply ``work`` to each pair. The caller must bound the group size."""
    ship_package(left_df.sparkSession)
    arrow_schema = parse_arrow_schema(schema)
    cogrouped = left_df.groupBy(key).cogroup(right_df.groupBy(key))
    return cogrouped.applyInArrow(
        lambda left, right: _apply_to_groups(work, arrow_schema, left, right), schema
    )


def _apply_to_groups(
    work: Callable[..., Columns], arrow_schema: pa.Schema, *groups: pa.Table
) -> pa.Table:
    with shared_heap(trim=sum(group.nbytes for group in groups) >= _LARGE_GROUP_BYTES):
        return pa.table(dict(work(*groups)), schema=arrow_schema)


def split_text_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices with a few megabytes of ``text`` each."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        for start, end in batch_ranges_by_size(sizes, _TEXT_BYTES_PER_BATCH):
            yield batch.slice(start, end - start)


def sanitize_utf8_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing invalid UTF-8 sequences with U+FFFD."""
    return select_texts(docs).selectExpr("doc_id", "make_valid_utf8(text) AS text")


def map_texts(
    docs: DataFrame, work: Callable[[pa.Array], Columns], schema: str
) -> DataFrame:
    """Return each row's ``doc_id`` with the columns that ``work`` computes from its text."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in split_text_batches(batches):
            yield {"doc_id": batch["doc_id"], **work(batch["text"])}

    return map_batches(
        sanitize_utf8_texts(docs), process_partition, f"doc_id long, {schema}"
    )


def transform_texts(docs: DataFrame, work: Callable[[pa.Array], pa.Array]) -> DataFrame:
    """Apply ``work`` to the ``text`` column, keeping the original value where it returns null."""
    ship_package(docs.sparkSession)

    def transform_batches(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with shared_heap():
            for batch in split_text_batches(
                pa.record_batch({"text": texts}) for texts in arrays
            ):
                yield work(batch["text"])

    transformed = arrow_udf(transform_batches, "string")(
        expr("make_valid_utf8(nvl(string(text), ''))")
    )
    return docs.withColumn("text", coalesce(transformed, col("text").cast("string")))

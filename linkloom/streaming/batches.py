"""Read file streams and apply their micro-batches to tables exactly once."""

import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from linkloom.sinks.keyed_table import KeyedTable

FILES_PER_BATCH = 10_000


def read_file_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int, **options: str
) -> DataFrame:
    """Read a directory or a single file as a stream. The format defaults to Parquet."""
    parent, name = posixpath.split(path.rstrip("/"))
    # Spark needs a glob to stream a single file, and by default skips files older than a week.
    reader = (
        spark.readStream.format("parquet").schema(schema).option("maxFileAge", "36500d")
    )
    pattern = posixpath.join(parent, f"{{{name}}}")
    return reader.load(pattern, maxFilesPerTrigger=files_per_batch, **options)


def create_upsert_writer(
    changes_df: DataFrame,
    table: KeyedTable,
    checkpoint_path: str,
    apply_batch: Callable[[DataFrame, str], None] | None = None,
) -> DataStreamWriter:
    """Create a writer that upserts each micro-batch, or passes it to ``apply_batch`` if given.

    ``apply_batch`` receives the batch and its ID, and must finish by upserting into ``table`` with
    that ID. The ID is used to detect and skip batches that Spark replays after a restart.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_batch(str(batch_id)):
            # A replayed batch must still be executed to advance the streaming state.
            batch_df.write.save(format="noop", mode="append")
        else:
            (apply_batch or table.upsert)(batch_df, str(batch_id))

    writer = changes_df.writeStream.outputMode("update").foreachBatch(process_batch)
    return writer.option("checkpointLocation", checkpoint_path)


def run_until_caught_up(*writers: DataStreamWriter) -> None:
    """Run streaming queries concurrently until all available data is processed."""
    queries = []
    try:
        for writer in writers:
            queries.append(writer.trigger(availableNow=True).start())
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()

"""Readers for job inputs, given as paths or existing DataFrames."""

from itertools import islice

from pyspark.sql import DataFrame, SparkSession

from linkloom import folders
from linkloom.sources import schemas
from linkloom.sources.tsv import parse_tsv

Source = str | DataFrame

_SPLIT_BYTES = 128 * 1024 * 1024
_MIN_BYTES_PER_TASK = 128 * 1024


def read_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Read lines from plain or compressed text files into the ``value`` column."""
    return source if isinstance(source, DataFrame) else spark.read.text(source)


def read_table(
    spark: SparkSession, source: Source, schema: str, **defaults: str
) -> DataFrame:
    """Read the columns in ``schema`` from a DataFrame, a Parquet table or TSV files.

    ``defaults`` provides SQL values for optional trailing TSV fields.
    """
    if not is_table(spark, source):
        return parse_tsv(read_lines(spark, source), schema, **defaults)
    df = source if isinstance(source, DataFrame) else spark.read.parquet(source)
    return df.selectExpr(*schemas.parse_field_types(schema))


def is_table(spark: SparkSession, source: Source) -> bool:
    """Return whether a source has typed columns rather than raw text lines."""
    if isinstance(source, DataFrame):
        return source.columns != ["value"]
    first_filename, _ = next(folders.iter_data_files(spark, source), ("", 0))
    return first_filename.endswith(".parquet")


def repartition_if_needed(df: DataFrame, path: str) -> DataFrame:
    """Repartition the data read from ``path`` if it has too few input splits to use all cores.

    This applies to a small number of gzip files, which are not splittable, and to inputs too
    small to give every core a split. Larger inputs are parsed without a shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    files = list(islice(folders.iter_data_files(df.sparkSession, path), parallelism))
    num_splits = sum(
        1 if name.endswith(".gz") else 1 + size // _SPLIT_BYTES for name, size in files
    )
    num_partitions = min(
        parallelism, sum(size for _, size in files) // _MIN_BYTES_PER_TASK
    )
    return df.repartition(num_partitions) if num_splits < num_partitions else df

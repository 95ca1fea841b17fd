"""Directory operations for any Hadoop-compatible file system: local, HDFS or an object store."""

from collections.abc import Iterator
from contextlib import closing

from pyspark.sql import SparkSession


def locate(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = locate(spark, path)
    return fs.exists(hadoop_path)


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the directory contains a ``_SUCCESS`` marker."""
    return exists(spark, f"{path}/_SUCCESS")


def list_child_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a directory's children, or an empty list if it is missing."""
    fs, hadoop_path = locate(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def iter_data_files(spark: SparkSession, pattern: str) -> Iterator[tuple[str, int]]:
    """Lazily yield the name and size of each file Spark would read for a path or glob."""
    fs, hadoop_path = locate(spark, pattern)

    def walk(statuses) -> Iterator[tuple[str, int]]:
        for status in statuses:
            name = status.getPath().getName()
            if name.startswith(("_", ".")):
                continue
            if status.isDirectory():
                yield from walk(fs.listStatus(status.getPath()))
            else:
                yield name, status.getLen()

    return walk(fs.globStatus(hadoop_path) or [])


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a directory. The target must not exist."""
    fs, source_path = locate(spark, source)
    _, target_path = locate(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"cannot move {source} to {target}")


def change_suffixes(spark: SparkSession, path: str, old: str, new: str) -> None:
    """Replace the suffix ``old`` with ``new`` on files directly inside a directory."""
    fs, hadoop_path = locate(spark, path)
    for name in list_child_names(spark, path):
        target = f"/{name.removesuffix(old)}{new}"
        if name.endswith(old) and not fs.rename(
            *map(hadoop_path.suffix, (f"/{name}", target))
        ):
            raise OSError(f"cannot rename {path}/{name}")


def create_file(spark: SparkSession, path: str, content: bytes = b"") -> None:
    """Create a small file, failing if it already exists."""
    fs, hadoop_path = locate(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def remove_temp_dir(spark: SparkSession, path: str) -> None:
    """Recursively delete a randomly named temporary directory created by this process."""
    fs, hadoop_path = locate(spark, path)
    fs.delete(hadoop_path, True)

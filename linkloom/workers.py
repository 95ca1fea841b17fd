"""Distribute this package to the executors so their Python workers can import it."""

import io
import uuid
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from linkloom import folders, scratch

_PACKAGE_DIR = Path(__file__).parent
_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, unless it was submitted as an archive."""
    context = spark.sparkContext
    if context in _contexts_with_package or not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for file in _PACKAGE_DIR.rglob("*.py"):
            archive.write(file, file.relative_to(_PACKAGE_DIR.parent))
    # Executors that start later also fetch the archive, so store it where scratch cleanup won't delete it.
    scratch.get_run_folder(spark)
    path = f"{context.getCheckpointDir()}/{_PACKAGE_DIR.name}-{uuid.uuid4().hex}.zip"
    folders.create_file(spark, path, buffer.getvalue())
    context.addPyFile(path)
    _contexts_with_package.add(context)

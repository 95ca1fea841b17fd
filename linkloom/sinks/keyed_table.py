"""A merge-on-read Parquet table that supports upserts without a full rewrite.

Each upsert writes only its own rows to a new folder under ``data``, followed by a marker under
``commits``. Readers only load committed folders, so partial writes are never visible. The marker
also records the caller's batch id, which makes upserts idempotent.
"""

import uuid
from collections.abc import Iterable, Sequence
from functools import partial
from typing import NamedTuple
from urllib.parse import quote_plus

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from linkloom import folders
from linkloom.operators.joins import skew_safe_join
from linkloom.session import run_concurrently
from linkloom.sources import schemas

_DEFAULT_PARTITION = "0"


class _Commit(NamedTuple):
    """Metadata encoded in a marker's name; ``kind`` is ``changes``, ``full`` or ``above<N>``."""

    kind: str
    folder: str
    batch: str

    @property
    def layers_kept(self) -> int | None:
        """Number of a partition's oldest layers that this commit retains; ``None`` means all."""
        if self.kind == "changes":
            return None
        return 0 if self.kind == "full" else int(self.kind.removeprefix("above"))


class KeyedTable:
    """A persistent table in which an upsert replaces all rows for the keys in the batch.

    A key may have many rows, such as a page's links. ``part`` is a SQL expression for a row's
    partition number, such as its week; it must be the same for all rows of a key, and for all
    readers and writers. Partitions can be read independently. When a partition has more than
    ``compact_after`` layers, its newer layers are compacted to bound read amplification. An old
    layer is included only once the later layers together reach its size, so small batches never
    trigger a rewrite of a long history.

    A table supports one writer at a time. An instance sees the commits made before it was opened,
    plus its own.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        part: str = _DEFAULT_PARTITION,
        compact_after: int = 16,
    ):
        self._spark = spark
        self._path = path
        self._key = list(key)
        self._part = part
        self._compact_after = compact_after
        self._types = schemas.parse_field_types(schema)
        self._stored_schema = f"{schema}, is_removal boolean, commit_number int"
        self._commits: list[_Commit] = []
        # For each partition, the folders to merge on read, oldest first.
        self._layers: dict[int, list[str]] = {}
        for commit_number in filter(
            str.isdigit, folders.list_child_names(spark, f"{path}/commits")
        ):
            self._take_in(self._read_marker(f"{path}/commits/{commit_number}"))

    def has_batch(self, batch_id: str) -> bool:
        """Return whether an upsert with this batch id has been committed."""
        encoded_id = quote_plus(batch_id)
        return any(commit.batch == encoded_id for commit in self._commits)

    @property
    def parts(self) -> list[int]:
        """The partitions that have been written to."""
        return sorted(self._layers)

    def parts_of(self, df: DataFrame) -> list[int]:
        """Return the partitions that the rows of ``df`` belong to."""
        return sorted(df.selectExpr(f"collect_set({self._part})").first()[0])

    def read(self, partitions: Iterable[int] | None = None) -> DataFrame:
        """Read the current rows, optionally restricted to the given partitions."""
        selected_partitions = (
            self._layers.keys()
            if partitions is None
            else self._layers.keys() & partitions
        )
        df = self._merge([self._layers[partition] for partition in selected_partitions])
        return df.where("NOT is_removal").select(*self._types)

    def read_batch(self, batch_id: str) -> DataFrame:
        """Read the rows written by a committed upsert."""
        commit = next(
            commit for commit in self._commits if commit.batch == quote_plus(batch_id)
        )
        df = self._load(list(self._written(commit.folder).values()))
        return df.where("NOT is_removal").select(*self._types)

    def upsert(
        self,
        df: DataFrame,
        batch_id: str,
        remove_if: str = "false",
        rejected: DataFrame | None = None,
    ) -> None:
        """Replace the rows of every key in ``df``, unless this batch is already committed.

        Rows matching the SQL condition ``remove_if`` are tombstones that delete their key. The
        batch's ``rejected`` input is stored in the same commit.
        """
        if self.has_batch(batch_id):
            return
        self._commit(df, "changes", batch_id, remove_if, rejected)
        self._compact(batch_id)

    def rejected(self) -> DataFrame:
        """Read the rejected input of all committed batches; at least one must have supplied it."""
        committed_folders = {commit.folder for commit in self._commits}
        names = folders.list_child_names(self._spark, f"{self._path}/rejected")
        paths = [
            f"{self._path}/rejected/{name}"
            for name in names
            if name in committed_folders
        ]
        return self._spark.read.parquet(*paths)

    def superseded_folders(self) -> list[str]:
        """List the data folders that new readers no longer need, for a retention job to delete."""
        active_paths = {path for layers in self._layers.values() for path in layers}
        names = folders.list_child_names(self._spark, f"{self._path}/data")
        return sorted(
            {path for name in names for path in self._written(name).values()}
            - active_paths
        )

    def _merge(self, layer_groups: list[list[str]]) -> DataFrame:
        """Merge each partition's layers (oldest first) into the latest rows or tombstone per key."""
        df = self._load([layers[0] for layers in layer_groups])
        if delta_paths := [path for layers in layer_groups for path in layers[1:]]:
            changes = self._load(delta_paths)
            latest_commits = changes.groupBy(*self._key).agg(
                expr("max(commit_number) AS commit_number")
            )
            if any(len(layers) > 2 for layers in layer_groups):
                changes = skew_safe_join(
                    changes, latest_commits, [*self._key, "commit_number"], "left_semi"
                )
            df = skew_safe_join(df, latest_commits, self._key, "left_anti").union(
                changes
            )
        return df

    def _compact(self, batch_id: str) -> None:
        groups_by_retained_count: dict[int, list[list[str]]] = {}
        for layers in self._layers.values():
            if len(layers) > self._compact_after:
                n_retained = self._settled(layers)
                groups_by_retained_count.setdefault(n_retained, []).append(
                    layers[n_retained:]
                )
        for n_retained, layer_groups in groups_by_retained_count.items():
            # Keep tombstones as long as an older layer may still contain their keys.
            df = self._merge(layer_groups).where(
                "true" if n_retained else "NOT is_removal"
            )
            self._commit(
                df,
                f"above{n_retained}" if n_retained else "full",
                batch_id,
                "is_removal",
                None,
            )

    def _settled(self, layers: list[str]) -> int:
        """Count the oldest layers that are each larger than all later layers combined.

        The last two layers are never counted.
        """
        sizes = [
            sum(size for _, size in folders.iter_data_files(self._spark, path))
            for path in layers
        ]
        n_retained = 0
        while n_retained < len(sizes) - 2 and sizes[n_retained] > sum(
            sizes[n_retained + 1 :]
        ):
            n_retained += 1
        return n_retained

    def _written(self, folder: str) -> dict[int, str]:
        """Map each partition in a data folder to its path."""
        path = f"{self._path}/data/{folder}"
        names = (
            name.partition("=") for name in folders.list_child_names(self._spark, path)
        )
        return {
            int(partition): f"{path}/part={partition}"
            for column, _, partition in names
            if column == "part"
        }

    def _read_marker(self, path: str) -> _Commit:
        [name] = (
            name
            for name in folders.list_child_names(self._spark, path)
            if name[0].isalpha()
        )
        return _Commit(*name.split(".", 2))

    def _take_in(self, commit: _Commit) -> None:
        self._commits.append(commit)
        for partition, path in self._written(commit.folder).items():
            self._layers[partition] = [
                *self._layers.get(partition, [])[: commit.layers_kept],
                path,
            ]

    def _load(self, paths: list[str]) -> DataFrame:
        return self._spark.read.schema(self._stored_schema).parquet(*paths)

    def _commit(
        self,
        df: DataFrame,
        kind: str,
        batch_id: str,
        remove_if: str,
        rejected: DataFrame | None,
    ) -> None:
        commit = _Commit(kind, uuid.uuid4().hex, quote_plus(batch_id))
        commit_number = len(self._commits)
        output = df.selectExpr(
            *(
                f"cast({name} AS {type_}) AS {name}"
                for name, type_ in self._types.items()
            ),
            f"({remove_if}) IS TRUE AS is_removal",
            f"{commit_number} AS commit_number",
        )
        data_path = f"{self._path}/data/{commit.folder}"
        if self._part == _DEFAULT_PARTITION:
            writes = [
                partial(output.write.parquet, f"{data_path}/part={_DEFAULT_PARTITION}")
            ]
        else:
            # Range partitioning limits the file count but still spreads a large partition over tasks.
            with_partition = output.withColumn("part", expr(self._part))
            repartitioned = with_partition.repartitionByRange("part", *self._key)
            writes = [
                partial(repartitioned.write.partitionBy("part").parquet, data_path)
            ]
        if rejected is not None:
            writes.append(
                partial(
                    rejected.write.parquet, f"{self._path}/rejected/{commit.folder}"
                )
            )
        run_concurrently(self._spark, *writes)
        self._claim(commit_number, commit)
        self._take_in(commit)

    def _claim(self, commit_number: int, commit: _Commit) -> None:
        """Commit by renaming the marker's folder to the commit number; only one writer can succeed."""
        pending_path = f"{self._path}/commits/_{commit.folder}"
        final_path = f"{self._path}/commits/{commit_number:09d}"
        folders.create_file(self._spark, f"{pending_path}/{'.'.join(commit)}")
        try:
            folders.move(self._spark, pending_path, final_path)
        except OSError:
            if not folders.exists(self._spark, final_path):
                raise
        # If the target was created concurrently, the rename moves into it and still reports success.
        if self._read_marker(final_path) != commit:
            raise OSError(
                f"another writer has changed {self._path}; nothing was committed"
            )

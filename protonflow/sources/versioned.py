"""A partitioned Parquet table that supports atomic replacement of multiple partitions.

Overwriting Parquet in place corrupts the table if the job fails midway. Instead, each write goes
to a new folder and is committed by renaming a small JSON manifest into place. The manifest maps
each partition to its current folder::

    <path>/data/write=<id>/<partition column>=<value>/part-*.parquet
    <path>/versions/0000000007.json

Assumes a single writer at a time. With ``keep_versions``, a writer expires the old versions that
it committed. It deletes nothing else; ``stale_folders`` lists folders left by earlier writers.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from protonflow.sources.folders import Folder
from protonflow.workspace import checkpoint

Tag = int | str


class VersionedTable:
    """A snapshot of the table at ``path``, as of this instance's creation or last commit.

    The partition column must contain integers or non-empty strings, and no nulls.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str,
        keep_versions: int | None = None,
    ) -> None:
        if keep_versions is not None and keep_versions < 1:
            raise ValueError("a table must keep at least its current version")
        self._spark = spark
        self._keep_versions = keep_versions
        # Partition folders of the versions and writes created by this instance.
        self._own_versions: dict[int, set[str]] = {}
        self._own_writes: dict[str, set[str]] = {}
        self._folder = Folder(spark, path)
        self._column = partition_by
        self._state = {"version": 0, "schema": None, "partitions": {}, "tags": []}
        if version := self._latest_version():
            self._state = json.loads(self._folder.read_text(_version_file(version)))

    @property
    def version(self) -> int:
        """The number of changes made so far; 0 if the table does not exist yet."""
        return self._state["version"]

    @property
    def tags(self) -> list[Tag]:
        """The tags of all commits so far. Each tag is recorded atomically with its commit."""
        return list(self._state["tags"])

    @property
    def partitions(self) -> list[str]:
        return list(self._state["partitions"])

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values in ``df``, collecting one row per partition."""
        return [str(value) for (value,) in df.select(self._column).distinct().collect()]

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the whole table or the given partitions. Later commits do not affect the result."""
        if not self.version:
            raise FileNotFoundError(f"there is no table at {self._folder.path}")
        schema = StructType.fromJson(self._state["schema"])
        paths = self._state["partitions"]
        keys = (
            paths if partitions is None else [key for key in partitions if key in paths]
        )
        base_path = f"{self._folder.path}/data"
        reader = self._spark.read.schema(schema)
        if keys:
            reader = reader.option("basePath", base_path)
        return reader.parquet(*(f"{base_path}/{paths[key]}" for key in keys)).select(
            *schema.names
        )

    def create_if_absent(self, schema: StructType) -> None:
        """Create an empty table if none exists, so it can be read before the first write."""
        if not self.version:
            self._commit(schema, {})

    def replace_all(self, df: DataFrame, rebalance: bool = True) -> None:
        """Overwrite the whole table with ``df``."""
        self.replace_partitions(df, clear=self.partitions, rebalance=rebalance)

    def replace_partitions(
        self,
        df: DataFrame,
        clear: Iterable[str] = (),
        tag: Tag | None = None,
        rebalance: bool = True,
    ) -> None:
        """Overwrite the partitions present in ``df`` and drop any others listed in ``clear``.

        Rebalancing reduces the number of files per partition and splits large partitions across
        tasks. The shuffle can be skipped if ``df`` is already grouped by the partition column.
        """
        if rebalance:
            df = df.hint("rebalance", self._column)
        write_dir = f"write=w{uuid.uuid4().hex}"
        df.write.partitionBy(self._column).parquet(
            f"{self._folder.path}/data/{write_dir}"
        )
        written = {
            unquote(name.partition("=")[2]): f"{write_dir}/{name}"
            for name in self._folder.names(f"data/{write_dir}")
            if name.startswith(f"{self._column}=")
        }
        self._own_writes[write_dir] = set(written.values())
        cleared = set(clear)
        retained = {
            k: path for k, path in self._state["partitions"].items() if k not in cleared
        }
        self._commit(df.schema, retained | written, tag)

    def merge(
        self,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        tag: Tag | None = None,
        clear: Sequence[str] = (),
    ) -> None:
        """Rewrite the partitions affected by ``changes`` as ``merge_fn(existing rows, changes)``.

        Partitions in ``clear`` are dropped in the same commit. If the table is empty, the changes
        are written as is.
        """
        if not self._state["partitions"]:
            self.replace_partitions(changes, tag=tag)
            return
        changes = checkpoint(changes)
        affected = self.partitions_of(changes)
        if affected or clear or tag is not None:
            self.replace_partitions(
                merge_fn(self.read(affected), changes), [*affected, *clear], tag
            )

    def upsert(self, changes: DataFrame, keys: Sequence[str]) -> None:
        """Insert rows, replacing any with matching keys. The keys must determine the partition."""
        self.merge(
            changes,
            lambda old, new: new.unionByName(old.join(new, [*keys], "left_anti")),
        )

    def stale_folders(self) -> list[str]:
        """List the partition folders not referenced by the current version."""
        referenced = set(self._state["partitions"].values())
        return [
            f"{self._folder.path}/data/{write_dir}/{name}"
            for write_dir in self._folder.names("data")
            for name in self._folder.names(f"data/{write_dir}")
            if name.startswith(f"{self._column}=")
            and f"{write_dir}/{name}" not in referenced
        ]

    def _commit(
        self, schema: StructType, partitions: dict[str, str], tag: Tag | None = None
    ) -> None:
        manifest = {
            "version": self.version + 1,
            "schema": schema.jsonValue(),
            "partitions": partitions,
            "tags": self.tags if tag is None else [*self.tags, tag],
        }
        if self._latest_version() != self.version:
            raise FileExistsError(f"another writer has changed {self._folder.path}")
        self._folder.publish_text(
            _version_file(manifest["version"]), json.dumps(manifest)
        )
        self._state = manifest
        if self._keep_versions:
            self._own_versions[self.version] = set(partitions.values())
            self._expire(self.version - self._keep_versions)

    def _expire(self, version: int) -> None:
        """Delete a version and any unreferenced folders, but only if this instance wrote them."""
        if self._own_versions.pop(version, None) is None:
            return
        self._folder.remove(_version_file(version))
        referenced = set().union(*self._own_versions.values())
        for write_dir, folders in self._own_writes.items():
            for unused in folders - referenced if folders & referenced else [write_dir]:
                self._folder.remove(f"data/{unused}")
            folders &= referenced
        self._own_writes = {
            write_dir: dirs for write_dir, dirs in self._own_writes.items() if dirs
        }

    def _latest_version(self) -> int:
        names = [
            name for name in self._folder.names("versions") if name.endswith(".json")
        ]
        return max((int(name.removesuffix(".json")) for name in names), default=0)


def _version_file(version: int) -> str:
    return f"versions/{version:010d}.json"

"""A Parquet table store with atomic multi-table commits.

Spark writes to new directories under ``data/``, then a single manifest, ``current.json``, is
replaced atomically. The manifest lists each table's partition directories, which any Parquet
reader can open. Readers see a consistent snapshot, writes from failed jobs are never visible,
and a job can overwrite the same table it reads from.

Replacing rows by key rewrites only the affected partitions, and retained rows are copied
without a shuffle. Only one job may write at a time. Directories that the manifest no longer
references are not deleted, but can be listed for cleanup.
"""

import json
import re
from collections.abc import Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from copy import deepcopy
from dataclasses import asdict
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from docmirror.operators.keyed import union_all
from docmirror.operators.sieve import split_by_keys
from docmirror.operators.staging import new_scratch_path
from docmirror.session import submit
from docmirror.sources.files import SharedPath
from docmirror.sources.partitioning import Partitioning

_PARTITION_COLUMN = "_partition"
# Each replace adds files. Compact affected partitions once their average file count exceeds this.
_MAX_FILES = 128
_VERSION_DIR_PATTERN = re.compile(r"/v(?P<version>\d+)-[0-9a-f]{32}$")


class Version:
    """A snapshot of a store's tables as of one commit."""

    def __init__(
        self,
        store: "Store",
        number: int = 0,
        batches: int = 0,
        tables: dict | None = None,
    ):
        self.store = store
        self.number = number
        self.batches = batches
        self._tables: dict[str, dict] = deepcopy(tables or {})

    def has(self, name: str) -> bool:
        """Return whether the table has been written or has seed data."""
        return name in self._tables or name in self.store.seeds

    def read(
        self, name: str, like: DataFrame | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Read a table, or return an empty DataFrame with the schema of ``like`` if it is missing.

        If ``near`` is given, prune partitions that cannot contain any of its keys.
        """
        if name in self._tables:
            return self._scan(name, self.folders(name, near))
        if name in self.store.seeds:
            return self.store.seeds[name]
        if like is None:
            raise KeyError(
                f"no table {name!r} in version {self.number} of {self.store.path}"
            )
        return like.limit(0)

    def folders(self, name: str, near: DataFrame | None = None) -> list[str]:
        """List a written table's directories, optionally pruned by the keys in ``near``."""
        return self._paths(self._partitions(name, near))

    def superseded_folders(self) -> list[str]:
        """List directories that neither this version nor any later one can reference.

        Directory names are prefixed with the version they were written for, so the output of an
        in-progress job is never included.
        """
        live_dirs = {
            directory for name in self._tables for directory in self.folders(name)
        }
        live_parents = {directory.rpartition("/")[0] for directory in live_dirs}
        superseded = []
        for table_dir in self._subfolders(f"{self.store.path}/data"):
            for directory in self._subfolders(table_dir):
                version_match = _VERSION_DIR_PATTERN.search(directory)
                if version_match and int(version_match["version"]) <= self.number:
                    superseded += (
                        self._subfolders(directory)
                        if directory in live_parents
                        else [directory]
                    )
        return sorted(set(superseded) - live_dirs)

    @contextmanager
    def transaction(self) -> Iterator["Transaction"]:
        """Start a transaction on this version, committing atomically only if the block succeeds."""
        with ThreadPoolExecutor() as pool:
            tx = Transaction(self, pool)
            yield tx
            tx.commit()

    def _partitioning(self, name: str) -> Partitioning | None:
        spec = self._tables.get(name, {}).get("partitioning")
        return spec and Partitioning(**spec)

    def _partitions(self, name: str, near: DataFrame | None) -> dict[str, list[str]]:
        partitions = dict(sorted(self._tables[name]["partitions"].items()))
        if near is None or len(partitions) < 2:
            return partitions
        selected = self._partitioning(name).names_in(near)
        return {
            partition: dirs
            for partition, dirs in partitions.items()
            if partition in selected
        }

    def _paths(self, partitions: dict[str, list[str]]) -> list[str]:
        return [
            f"{self.store.path}/{rel_dir}"
            for dirs in partitions.values()
            for rel_dir in dirs
        ]

    def _subfolders(self, path: str) -> list[str]:
        return [
            f"{path}/{name}" for name in SharedPath(self.store.spark, path).subfolders()
        ]

    def _scan(self, name: str, paths: list[str]) -> DataFrame:
        schema = StructType.fromJson(self._tables[name]["schema"])
        return self.store.spark.read.schema(schema).parquet(*paths)


class Transaction(Version):
    """An uncommitted version. Its writes run concurrently and are visible to its own reads."""

    def __init__(self, base: Version, pool: ThreadPoolExecutor):
        super().__init__(base.store, base.number, base.batches, base._tables)
        self._pool = pool
        self._writes: dict[str, Future] = {}

    def folders(self, name: str, near: DataFrame | None = None) -> list[str]:
        self._finish_write(name)
        return super().folders(name, near)

    def overwrite(self, name: str, rows: DataFrame, key: str | None = None) -> None:
        """Overwrite the table with ``rows``, partitioned by the ``key`` column if given."""
        self._clear(name, rows, key)
        self._start_write(name, rows)

    def append(self, name: str, rows: DataFrame, key: str | None = None) -> None:
        """Append ``rows``. A new table is partitioned by the ``key`` column if given."""
        if name in self._tables:
            self._finish_write(name)
            self._start_write(name, union_all([self._scan(name, []), rows]))
        else:
            self.overwrite(name, union_all([self.read(name, like=rows), rows]), key)

    def replace(self, name: str, keys: DataFrame, rows: DataFrame) -> None:
        """Delete all rows matching ``keys``, which must not contain nulls, then insert ``rows``.

        The table is fully rewritten if it is not yet partitioned by the first key column.
        """
        partitioning = self._partitioning(name)
        if partitioning is None or partitioning.key != keys.columns[0]:
            existing = self.read(name, like=rows)
            skip_shuffle = False
            self._clear(name, union_all([existing, rows]), keys.columns[0])
        else:
            self._finish_write(name)
            affected_partitions = self._partitions(name, keys)
            for partition in affected_partitions:
                del self._tables[name]["partitions"][partition]
            existing = self._scan(name, self._paths(affected_partitions))
            skip_shuffle = len(existing.inputFiles()) <= _MAX_FILES * len(
                affected_partitions
            )

        shuffle_key = self._partitioning(name).file
        _, retained = split_by_keys(existing, keys)
        # Repartition before the union so rows already distributed by this key avoid another shuffle.
        inserted = union_all([existing.limit(0), rows]).repartition(shuffle_key)
        merged = union_all(
            [retained if skip_shuffle else retained.repartition(shuffle_key), inserted]
        )
        self._start_write(name, merged, placed=True)

    def remove(self, name: str, keys: DataFrame) -> None:
        """Delete all rows matching ``keys``."""
        self.replace(name, keys, keys.limit(0))

    def commit(self) -> None:
        """Wait for all writes and publish them, failing if another job has committed first."""
        for name in self._writes:
            self._finish_write(name)
        if self.store.version().number != self.number:
            raise RuntimeError(
                f"another job has written to {self.store.path} meanwhile"
            )
        manifest = {
            "number": self.number + 1,
            "batches": self.batches,
            "tables": self._tables,
        }
        self.store.pointer.replace(json.dumps(manifest))
        self.number += 1

    def _clear(self, name: str, like: DataFrame, key: str | None) -> None:
        self._finish_write(name)
        partitioning = key and asdict(Partitioning.of(like, key))
        self._tables[name] = {"partitioning": partitioning, "partitions": {}}

    def _start_write(self, name: str, rows: DataFrame, placed: bool = False) -> None:
        metadata = self._tables[name]
        partitioning = self._partitioning(name)
        metadata["schema"] = rows.schema.jsonValue()
        rel_dir = f"data/{name}/v{self.number + 1}-{uuid4().hex}"

        def write_partitions() -> None:
            partition_dirs = self.store.write_folder(
                rel_dir, rows, partitioning, placed
            )
            for partition, partition_dir in partition_dirs.items():
                metadata["partitions"].setdefault(partition, []).append(partition_dir)

        self._writes[name] = submit(self._pool, self.store.spark, write_partitions)

    def _finish_write(self, name: str) -> None:
        if name in self._writes:
            self._writes[name].result()


class Store:
    """A directory of tables. ``path`` defaults to a new one in the session's shared scratch space.

    ``seeds`` supplies a table's contents until it is first written, such as an imported
    collection. The first write copies the seed into the store without modifying its source files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | None = None,
        seeds: Mapping[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self.path = path or new_scratch_path(spark, "store")
        self.seeds = dict(seeds or {})
        self.pointer = SharedPath(spark, f"{self.path}/current.json")

    def version(self) -> Version:
        """Return the current version, which contains only seed data before the first commit."""
        manifest = (
            json.loads(self.pointer.read_bytes()) if self.pointer.exists() else {}
        )
        return Version(self, **manifest)

    def read(self, name: str) -> DataFrame:
        """Read the table's current snapshot. Later commits do not affect the result."""
        return self.version().read(name)

    def save(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite one table and return the written rows."""
        with self.transaction() as tx:
            tx.overwrite(name, rows)
        return tx.read(name)

    def transaction(self) -> AbstractContextManager[Transaction]:
        """Start a transaction on the current version."""
        return self.version().transaction()

    def write_folder(
        self,
        rel_dir: str,
        rows: DataFrame,
        partitioning: Partitioning | None,
        placed: bool = False,
    ) -> dict[str, str]:
        """Write ``rows`` to a new, uncommitted directory and return each partition's relative path.

        Rows are repartitioned by the file shuffle key unless ``placed`` indicates they already are.
        """
        path = f"{self.path}/{rel_dir}"
        if partitioning is None:
            rows.write.parquet(path)
            return {"all": rel_dir}
        with_partition = rows.withColumn(_PARTITION_COLUMN, partitioning.name)
        repartitioned = (
            with_partition if placed else with_partition.repartition(partitioning.file)
        )
        repartitioned.write.partitionBy(_PARTITION_COLUMN).parquet(path)
        partition_dirs = (
            child for child in SharedPath(self.spark, path).children() if "=" in child
        )
        return {
            child.partition("=")[2]: f"{rel_dir}/{child}" for child in partition_dirs
        }

"""Versioned Parquet tables in a shared folder.

A table is a folder of numbered versions, ``<root>/<name>/v000001`` and so
on. Writing never touches the version being read: ``publish`` writes the
next number, and a version counts only once Spark has committed it (its
``_SUCCESS`` marker exists). A job that fails half way therefore leaves
the table as it was, and the next write simply takes a higher number.

Reading a published version back also cuts the lineage of the DataFrame
that produced it, so later steps of a multi-step job restart from files on
shared storage rather than recomputing, which is what lets a long job
survive the loss of executors. One writer per table is assumed.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from macroseries.session import shared_dir
from macroseries.sources.tables import conform_columns

_VERSION = re.compile(r"^v(\d{6,})$")
# Row groups of this size let a reader skip most of a sorted table.
ROW_GROUP_BYTES = 16 << 20
# Versions written by this process, by table, oldest first.
_written: dict[str, list[str]] = {}


class TableStore:
    """Versioned tables under ``root``.

    ``seeds`` maps a table name to a Parquet path that serves as the
    table's state until the first version is published in this store, so
    a store can start from tables that live elsewhere without copying
    them.
    """

    def __init__(self, spark: SparkSession, root: str, seeds: dict[str, str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.seeds = dict(seeds or {})

    @classmethod
    def fresh(cls, spark: SparkSession, label: str, seeds: dict[str, str] | None = None) -> TableStore:
        """A new, empty store in the session's shared folder."""
        root = f"{shared_dir(spark)}/macroseries/{label}-{uuid.uuid4().hex[:12]}"
        return cls(spark, root, seeds)

    # -- file-system access through the session's Hadoop configuration --
    def _fs_path(self, path: str):
        jvm = self.spark._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(self.spark._jsc.hadoopConfiguration())
        return fs, hpath

    def modified(self, path: str) -> int:
        """When a path was last written, in milliseconds."""
        fs, found = self._fs_path(path)
        return fs.getFileStatus(found).getModificationTime()

    def drop_superseded(self, name: str, keep: int = 2) -> None:
        """Delete versions that this process wrote, but for the last ``keep``.

        With two, a reader of the version before the current one is not disturbed.
        """
        versions = _written.get(f"{self.root}/{name}", [])
        while len(versions) > keep:
            fs, folder = self._fs_path(versions.pop(0))
            fs.delete(folder, True)

    def _numbers(self, name: str, committed: bool) -> list[int]:
        fs, folder = self._fs_path(f"{self.root}/{name}")
        if not fs.exists(folder):
            return []
        found = []
        for status in fs.listStatus(folder):
            match = _VERSION.match(status.getPath().getName())
            if not match:
                continue
            if committed and not fs.exists(self._fs_path(
                    f"{status.getPath().toString()}/_SUCCESS")[1]):
                continue
            found.append(int(match.group(1)))
        return sorted(found)

    def versions(self, name: str) -> list[int]:
        """Committed version numbers of a table, oldest first."""
        return self._numbers(name, committed=True)

    def path(self, name: str) -> str | None:
        """Path of the current version, the seed, or None."""
        done = self.versions(name)
        if done:
            return f"{self.root}/{name}/v{done[-1]:06d}"
        return self.seeds.get(name)

    def exists(self, name: str) -> bool:
        return self.path(name) is not None

    def read(self, name: str, declared: bool = True) -> DataFrame:
        """The current version of a table.

        With ``declared`` a known table is cast to its declared schema;
        otherwise every stored column is returned as written.
        """
        location = self.path(name)
        if location is None:
            raise KeyError(f"table {name!r} has no version in {self.root}")
        df = self.spark.read.parquet(location)
        return conform_columns(df, name) if declared else df

    def publish(self, name: str, df: DataFrame, declared: bool = True, order: Sequence[str] = ()) -> DataFrame:
        """Write ``df`` as the next version of ``name`` and return it re-read.

        Each file is sorted by the columns ``order``. A reader of few series or
        dates then skips the row groups that can't hold them.
        """
        taken = self._numbers(name, committed=False)
        number = (taken[-1] + 1) if taken else 1
        location = f"{self.root}/{name}/v{number:06d}"
        rows = df.sortWithinPartitions(*order) if order else df
        rows.write.mode("errorifexists").option("parquet.block.size", ROW_GROUP_BYTES).parquet(location)
        _written.setdefault(f"{self.root}/{name}", []).append(location)
        return self.read(name, declared)

    def publish_all(self, builds: dict[str, Callable[[], DataFrame]],
                    declared: bool = True, orders: Mapping[str, Sequence[str]] | None = None
                    ) -> dict[str, DataFrame]:
        """Build and publish independent tables at the same time.

        Each entry's DataFrame is built and written from its own thread, so
        its Spark jobs run beside the others' and small stages overlap
        instead of queueing. The tables must not read each other. Returns
        the written tables by name. If a write fails, its error is raised
        after every other write has ended; the tables written by then are
        committed versions.
        """
        if not builds:
            return {}
        with ThreadPoolExecutor(max_workers=len(builds)) as pool:
            futures = {name: pool.submit(lambda n=name, b=build: self.publish(n, b(), declared, (orders or {}).get(n, ())))
                       for name, build in builds.items()}
        return {name: future.result() for name, future in futures.items()}

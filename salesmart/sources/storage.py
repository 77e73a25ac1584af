"""Plain Parquet tables that are replaced whole or not at all.

The table ``name`` is the Parquet folder ``<root>/<name>``, which any tool can open. New rows are first written
and checked in a staging area beside the tables. Only rows that pass are put in place: Spark's overwrite empties the
table, and the checked files are moved there, so no row is written twice. If that is interrupted, the next use of the
table moves the rest first. Afterwards the staging area holds no rows, so neither refused nor replaced copies stay in storage.
Any Hadoop-compatible URI works as the root (local, HDFS, object stores). One job at a time may write a table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

STAGING = "_staging"
#: A file of this name in a staged table says that its rows passed their checks.
CHECKED = "_CHECKED"
#: A file of this name says that the earlier rows are gone and the checked files are on their way.
MOVING = "_MOVING"


class TableStore:
    """Parquet tables under one root URI."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _staged(self, name: str) -> str:
        return self.path(f"{STAGING}/{name}")

    def _file(self, path: str):
        """A path and its file system."""
        found = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return found.getFileSystem(self.spark._jsc.hadoopConfiguration()), found

    def _there(self, path: str) -> bool:
        files, found = self._file(path)
        return files.exists(found)

    def _put_in_place(self, name: str) -> None:
        moving = self._there(f"{self._staged(name)}/{MOVING}")  # then the staged files may all have left
        schema = self.spark.read.parquet(self.path(name) if moving else self._staged(name)).schema
        if moving or self._there(self.path(name)):
            if not moving:
                self._empty(self.path(name), schema)
                self._mark(name, MOVING)
            files, staged = self._file(self._staged(name))
            for status in files.listStatus(staged):
                if status.getPath().getName().startswith("part-"):
                    self._move(status.getPath().toString(), f"{self.path(name)}/{status.getPath().getName()}")
            self.spark.catalog.refreshByPath(self.path(name))
        else:
            files, place = self._file(self.path(name))
            files.mkdirs(place.getParent())
            self._move(self._staged(name), self.path(name))
        self._empty(self._staged(name), schema)

    def _move(self, source: str, target: str) -> None:
        files, found = self._file(source)
        if not files.rename(found, self._file(target)[1]):
            raise OSError(f"{source} could not be moved to {target}")

    def _empty(self, path: str, schema: StructType) -> None:
        nothing = [F.lit(None).cast(f.dataType).alias(f.name) for f in schema]
        self.spark.range(0).select(*nothing).write.mode("overwrite").parquet(path)

    def _mark(self, name: str, marker: str) -> None:
        files, found = self._file(f"{self._staged(name)}/{marker}")
        files.create(found).close()

    def _settle(self, name: str) -> None:
        """Finish a replacement that was interrupted after its checks."""
        if self._there(f"{self._staged(name)}/{CHECKED}"):
            self._put_in_place(name)

    def exists(self, name: str) -> bool:
        self._settle(name)
        return self._there(self.path(name))

    def read(self, name: str) -> DataFrame:
        if not self.exists(name):
            raise FileNotFoundError(f"there is no table {name} under {self.root}")
        return self.spark.read.parquet(self.path(name))

    def stage(self, name: str, df: DataFrame, gate: Callable[[DataFrame], None] | None = None) -> None:
        """Write ``df`` beside the table and check it; rows that ``gate`` refuses are dropped again."""
        self._settle(name)
        df.write.mode("overwrite").parquet(self._staged(name))
        staged = self.spark.read.parquet(self._staged(name))
        if gate is not None:
            try:
                gate(staged)
            except Exception:
                self._empty(self._staged(name), staged.schema)
                raise
        self._mark(name, CHECKED)

    def replace(self, name: str, df: DataFrame, gate: Callable[[DataFrame], None] | None = None) -> DataFrame:
        """Make ``df`` the rows of table ``name`` and return them as read back.

        ``gate`` receives the written rows and may raise to refuse them; the table then stays as it was. ``df`` is
        computed once, and may be made from the table's own earlier rows.
        DataFrames that were read from the table before must be read again.
        """
        self.stage(name, df, gate)
        self._put_in_place(name)
        return self.spark.read.parquet(self.path(name))

"""Run-scoped scratch folders under the shared checkpoint root.

Staged copies (for month rewrites) and stream checkpoints live in a folder
made for one run under ``spark.checkpoint.dir``, which every executor can
reach. A ``Workspace`` only removes folders it handed out itself.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from farebox.session import new_workspace


class Workspace:
    """A fresh folder for one run; sub-folders are handed out by name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._issued: set[str] = set()

    @classmethod
    def create(cls, spark: SparkSession, label: str) -> "Workspace":
        return cls(spark, new_workspace(spark, label))

    def path(self, name: str) -> str:
        """The path of sub-folder ``name``; the caller creates it by writing."""
        out = f"{self.root}/{name}"
        self._issued.add(out)
        return out

    def remove(self, path: str) -> None:
        """Delete a sub-folder this workspace handed out; anything else is refused."""
        if path not in self._issued:
            raise ValueError(f"{path} was not made by this workspace")
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        hpath.getFileSystem(conf).delete(hpath, True)
        self._issued.discard(path)

"""Tables that are replaced as a whole while others read them.

A published table is a folder with one parquet table per version and one small
file per publication that names the version to read.  A version is complete before
it is named, and a name appears in one rename, so readers always find a whole table.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fingerprint(table: DataFrame) -> list[str]:
    """The number of rows and a sum over their hashes, whatever their order."""
    values = [part for c in table.columns for part in (F.col(c).isNull(), F.col(c))]
    row = F.xxhash64(F.lit(",".join(table.columns)), *values).cast("decimal(20,0)")
    return [str(value) for value in table.agg(F.count(F.lit(1)), F.sum(row)).first()]


class PublishedTable:
    """A published table in a folder, for one publisher at a time and any number of readers."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._own: list[str] = []

    def _path(self, *names: str):
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path("/".join([self.folder, *names]))
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), path

    def _latest(self) -> tuple[int, dict] | None:
        """The number of the last publication, and what it says."""
        fs, path = self._path("current")
        if not fs.exists(path):
            return None
        names = [status.getPath().getName() for status in fs.listStatus(path)]
        numbers = [int(name[: -len(".json")]) for name in names if name.endswith(".json") and name[0] not in "._"]
        if not numbers:
            return None
        text = self.spark.read.text(f"{self.folder}/current/{max(numbers):012d}.json", wholetext=True)
        return max(numbers), json.loads(text.first()[0])

    def read(self) -> DataFrame:
        """The version published last."""
        latest = self._latest()
        if latest is None:
            raise FileNotFoundError(f"nothing is published at {self.folder}")
        return self.spark.read.parquet(f"{self.folder}/versions/{latest[1]['version']}")

    def replace(self, table: DataFrame) -> bool:
        """Publish ``table`` unless it has the very rows that are published; say whether it was.

        Of the versions that this object has published, the last two stay, so readers
        of the one before can finish.  Versions from earlier runs are never deleted.
        """
        version = uuid.uuid4().hex
        stored = f"{self.folder}/versions/{version}"
        table.write.mode("errorifexists").parquet(stored)
        fingerprint, latest = _fingerprint(self.spark.read.parquet(stored)), self._latest()
        if latest and latest[1]["fingerprint"] == fingerprint:
            self._delete(version)
            return False
        number = latest[0] + 1 if latest else 0
        fs, draft = self._path("current", f".{version}")
        out = fs.create(draft, False)
        out.write(json.dumps({"version": version, "fingerprint": fingerprint}).encode())
        out.close()
        _, name = self._path("current", f"{number:012d}.json")
        if fs.exists(name) or not fs.rename(draft, name):
            raise RuntimeError(f"another job published at {self.folder} at the same time")
        self._own.append(version)
        if len(self._own) > 2:
            self._delete(self._own.pop(0))
        return True

    def _delete(self, version: str) -> None:
        """Delete a version that this object stored."""
        fs, path = self._path("versions", version)
        fs.delete(path, True)

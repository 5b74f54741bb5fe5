"""Intermediate results in the shared folder of the session."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame

from ratingscope.session import run_folder
from ratingscope.sources.sinks import materialize


#: The folder of each stored table that is still in use, by the table.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def stage(df: DataFrame, name: str) -> DataFrame:
    """Compute ``df`` once and return the stored table.

    It lies under ``spark.checkpoint.dir``, where every executor can reach it, so
    neither a lost executor nor a second use makes Spark compute it again.
    """
    folder = run_folder(df.sparkSession, name)
    stored = materialize(df, folder)
    _folders[stored] = folder
    return stored


def discard(stored: DataFrame) -> None:
    """Delete a table that :func:`stage` stored, once nothing reads it any more."""
    spark = stored.sparkSession
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(_folders.pop(stored))
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def free_name(name: str, taken: list[str]) -> str:
    """``name``, with as many underscores after it as keep it apart from the ``taken`` columns."""
    while name.lower() in {other.lower() for other in taken}:
        name += "_"
    return name

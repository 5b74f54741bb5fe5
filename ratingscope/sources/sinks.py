"""Writers: key-value and report text, and staged tables between job phases."""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingscope.functions.text import TAB


def _text(column: Column) -> Column:
    return F.coalesce(column.cast("string"), F.lit(""))


def key_value_lines(df: DataFrame, key: str, value: str, sep: str = TAB) -> DataFrame:
    """One ``key<TAB>value`` line per row; doubles print like ``5.0``.

    Nulls print as empty text so that ``concat_ws`` never shifts a field.
    """
    return df.select(F.concat_ws(sep, _text(F.col(key)), _text(F.col(value))).alias("line"))


def write_lines(lines: DataFrame, path: str, mode: str = "errorifexists",
                single_file: bool = False) -> None:
    """Write a one-column DataFrame of lines as text part files.

    The default mode refuses an existing folder and leaves it untouched.  Part
    files are numbered in partition order, so a sorted DataFrame reads back in
    order when the parts are read in name order.  ``single_file`` funnels every
    line through one task and is meant for small results only.
    """
    if single_file:
        lines = lines.coalesce(1)
    lines.write.mode(mode).text(path)


def write_key_value(df: DataFrame, path: str, key: str, value: str,
                    mode: str = "errorifexists", single_file: bool = False) -> None:
    """Write ``key<TAB>value`` lines without header, quoting or trimming."""
    write_lines(key_value_lines(df, key, value), path, mode=mode, single_file=single_file)


def materialize(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Store a table at ``path`` and return the stored copy for the next step.

    This is how a multi-phase job hands one phase's result to the next: the
    next phase reads files, not the lineage that made them, and the stored
    table stays readable after the job ends.
    """
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def _filesystem(spark, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def refuse_existing(spark: SparkSession, paths: Iterable[str]) -> None:
    """Raise an error if any of the output folders exists already."""
    for path in paths:
        fs, folder = _filesystem(spark, path)
        if fs.exists(folder):
            raise FileExistsError(f"{path} exists already")


def write_tables(outputs: dict[str, DataFrame]) -> None:
    """Write several parquet tables, each to its new folder, all or none.

    Every table is first written in full beside its folder
    (``<folder>.new-<run id>``) and only then are all moved into place.  So a run
    that fails while writing leaves no output behind and can simply be repeated.
    """
    spark = next(iter(outputs.values())).sparkSession
    refuse_existing(spark, outputs)
    run_id = uuid.uuid4().hex
    staged = {path: f"{path.rstrip('/')}.new-{run_id}" for path in outputs}
    try:
        for path, df in outputs.items():
            df.write.mode("errorifexists").parquet(staged[path])
        refuse_existing(spark, outputs)
        for path in outputs:
            fs, source = _filesystem(spark, staged[path])
            if not fs.rename(source, _filesystem(spark, path)[1]):
                raise RuntimeError(f"could not move {staged[path]} to {path}")
    finally:  # what was moved into place is no longer there
        for folder in staged.values():
            fs, source = _filesystem(spark, folder)
            fs.delete(source, True)


def replace_table(df: DataFrame, table_path: str, run_id: str) -> str:
    """Replace the parquet table at ``table_path`` with ``df``; return where the old one went.

    ``df`` may read the old table: it is first written in full beside it
    (``<table>.new-<run_id>``), then the old table is renamed to
    ``<table>.previous-<run_id>`` and the new one takes its place.  Readers see
    the old or the new table, never a partial one, but for a moment between the
    two renames there is none; where that matters, publish with
    :class:`ratingscope.sources.published.PublishedTable`.  The previous version is kept, not deleted.
    """
    spark = df.sparkSession
    staged = f"{table_path.rstrip('/')}.new-{run_id}"
    previous = f"{table_path.rstrip('/')}.previous-{run_id}"
    df.write.mode("errorifexists").parquet(staged)
    fs, table = _filesystem(spark, table_path)
    _, staged_path = _filesystem(spark, staged)
    _, previous_path = _filesystem(spark, previous)
    if not fs.rename(table, previous_path):
        raise RuntimeError(f"could not move {table_path} aside to {previous}")
    if not fs.rename(staged_path, table):
        fs.rename(previous_path, table)
        raise RuntimeError(f"could not move {staged} into place; {table_path} restored")
    return previous

"""Loading the text files of the landing folders themselves, with an account of every file.

Each folder is followed as a file stream.  Good lines go to a typed table and all
others to a quarantine, through file sinks whose logs make every line appear exactly
once, whenever the job is stopped and restarted.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ratingscope.plans import landing
from ratingscope.streaming.landing import Trigger, append_files

#: By the name of a feed: what loads its good lines, and what keeps its other lines.
FEEDS: dict[str, tuple[Callable[[DataFrame], DataFrame], Callable[[DataFrame], DataFrame]]] = {
    "review": (landing.load_review_files, landing.review_line_quarantine),
    "business": (landing.load_business_files, landing.business_line_quarantine),
}


def _source_file(root: str) -> Column:
    """The path of the file that a row comes from, below ``root``."""
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    below = root.split("://", 1)[-1].removeprefix("file:").rstrip("/") + "/"
    return F.substring_index(path, below, -1)


def _lines(reader, root: str, folder: str) -> DataFrame:
    # Every file below the folder counts; names such as dt=2026-01-01 are not columns.
    files = reader.format("text").option("recursiveFileLookup", "true").load(f"{root.rstrip('/')}/{folder}")
    return files.select(
        _source_file(root).alias("source_file"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("value").alias("line"),
    )


def text_line_stream(spark: SparkSession, root: str, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """source_file, landed_at and line of all text files that arrive in a folder below ``root``."""
    # By default files a week older than the newest are passed over, so late ones would be lost.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _lines(reader, root, folder)


def start_folder_load(spark: SparkSession, root: str, folders: dict[str, str], out: str, checkpoint: str,
                      max_files_per_trigger: int | None = None, trigger: Trigger | None = None) -> list[StreamingQuery]:
    """Follow the landing folders of the feeds and load their lines.

    ``folders`` names the folder of each feed of :data:`FEEDS` below ``root``.  Good
    lines go to ``<out>/<feed>``, the rest with the first reason they fail to
    ``<out>/<feed>_quarantine``.  With the same ``out`` and ``checkpoint`` a restarted
    job goes on where it stopped.
    """
    queries = []
    for feed, folder in folders.items():
        lines = text_line_stream(spark, root, folder, max_files_per_trigger)
        for name, select in zip((feed, f"{feed}_quarantine"), FEEDS[feed], strict=True):
            queries.append(append_files(select(lines), f"{out}/{name}", f"{checkpoint}/{name}", trigger or Trigger()))
    return queries


def file_accounts(spark: SparkSession, root: str, folders: dict[str, str], out: str) -> DataFrame:
    """For every landed file its lines, and how many of them were loaded and rejected.

    The lines are counted in the files themselves.  A file whose loaded and rejected
    lines don't add up to them has not been loaded yet.
    """
    counted = None
    for feed, folder in folders.items():
        every = _lines(spark.read, root, folder).select("source_file", F.lit("line_count").alias("kind"))
        for name, kind in ((feed, "loaded_count"), (f"{feed}_quarantine", "rejected_count")):
            stored = spark.read.schema("source_file string").parquet(f"{out}/{name}")
            every = every.union(stored.select("source_file", F.lit(kind)))
        counted = every if counted is None else counted.union(every)
    kinds = ("line_count", "loaded_count", "rejected_count")
    return counted.groupBy("source_file").agg(*[F.count_if(F.col("kind") == kind).alias(kind) for kind in kinds])

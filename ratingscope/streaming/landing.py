"""Streaming jobs that follow review lines as their files land.

Every job reads a landing folder as a file stream and keeps its progress (and
any aggregation state) in a checkpoint folder, so it can be stopped and
restarted at any point without losing or repeating a line:

* row outputs (typed reviews, quarantine, reviews at a location) use the file
  sink, whose commit log makes each batch appear exactly once;
* rolling summaries keep their totals in the state store and publish the whole
  current result after each batch as a new version of a
  :class:`~ratingscope.sources.published.PublishedTable`, so readers always find
  a whole one and a replayed batch changes nothing.

Validation is the same as the batch loader's (:mod:`ratingscope.plans.landing`).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ratingscope.functions.text import utc_day
from ratingscope.operators.joins import maybe_broadcast
from ratingscope.operators.ranking import top_k
from ratingscope.plans.landing import load_review_files, review_line_checks, review_line_quarantine
from ratingscope.plans.reports import location_business_ids
from ratingscope.schemas import LANDED_LINE
from ratingscope.sources.published import PublishedTable


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hadoop_path).isDirectory()


def landed_line_stream(spark: SparkSession, source: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of landed lines from parquet files arriving under ``source``.

    ``source`` is normally a landing folder; a single parquet file is read as
    the only file of its folder.
    """
    reader = spark.readStream.schema(LANDED_LINE).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if not _is_directory(spark, source):
        folder, _, name = source.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", name).load(folder)
    return reader.load(source)


@dataclass
class Trigger:
    """How a stream runs: ``available_now`` drains what has landed, then stops."""

    available_now: bool = True
    processing_time: str | None = None

    def apply(self, writer):
        if self.available_now:
            return writer.trigger(availableNow=True)
        return writer.trigger(processingTime=self.processing_time or "1 minute")


def append_files(df: DataFrame, path: str, checkpoint: str, trigger: Trigger) -> StreamingQuery:
    """Append the rows of a stream to a parquet table, each exactly once."""
    writer = df.writeStream.format("parquet").outputMode("append").option(
        "checkpointLocation", checkpoint
    )
    return trigger.apply(writer).start(path)


def start_review_load(lines: DataFrame, typed_path: str, quarantine_path: str,
                      checkpoint_root: str, trigger: Trigger | None = None) -> list[StreamingQuery]:
    """Load valid lines into a typed review table and invalid ones into a quarantine.

    Two queries read the same landing folder, each with its own checkpoint,
    so every line ends up in exactly one of the two tables exactly once.
    """
    trigger = trigger or Trigger()
    return [
        append_files(load_review_files(lines), typed_path, f"{checkpoint_root}/typed", trigger),
        append_files(review_line_quarantine(lines).select("line_id", "source_file", "line_no",
                                                           "line", "reason"),
                      quarantine_path, f"{checkpoint_root}/quarantine", trigger),
    ]


def start_review_quarantine(lines: DataFrame, quarantine_path: str, checkpoint: str,
                            trigger: Trigger | None = None) -> StreamingQuery:
    """Append invalid lines with the first reason they fail to a quarantine table."""
    rejected = review_line_quarantine(lines).select("line_id", "line", "reason")
    return append_files(rejected, quarantine_path, checkpoint, trigger or Trigger())


def start_reviews_in_location(lines: DataFrame, business: DataFrame, term: str, path: str,
                              checkpoint: str, trigger: Trigger | None = None) -> StreamingQuery:
    """Append each valid landed review of a business at ``term``, exactly once.

    The qualifying ids come from the fixed business table and are joined to
    each batch (broadcast when their count is within the limit).
    """
    ids = maybe_broadcast(location_business_ids(business, term))
    valid = load_review_files(lines)
    matched = valid.join(ids, "business_id", "left_semi").select(
        "line_id", "user_id", "stars", "landed_at"
    )
    return append_files(matched, path, checkpoint, trigger or Trigger())


def _publish(result_path: str, shape):
    """A batch function that publishes ``shape(batch)`` at ``result_path``."""
    tables: dict[str, PublishedTable] = {}

    def publish(batch: DataFrame, batch_id: int) -> None:
        table = tables.setdefault(result_path, PublishedTable(batch.sparkSession, result_path))
        table.replace(shape(batch))

    return publish


def _complete_aggregate(aggregated: DataFrame, result_path: str, checkpoint: str,
                        trigger: Trigger, shape) -> StreamingQuery:
    writer = (
        aggregated.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_publish(result_path, shape))
    )
    return trigger.apply(writer).start()


def business_line_totals(lines: DataFrame) -> DataFrame:
    """Running per-business count and star sum of valid landed lines."""
    valid = load_review_files(lines)
    return valid.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("line_count"), F.sum("stars").alias("star_sum")
    )


def _summary(totals: DataFrame) -> DataFrame:
    return totals.select(
        "business_id", "line_count", (F.col("star_sum") / F.col("line_count")).alias("avg_stars")
    )


def start_business_rating_summary(lines: DataFrame, result_path: str, checkpoint: str,
                                  trigger: Trigger | None = None) -> StreamingQuery:
    """Keep ``business_id, line_count, avg_stars`` of valid lines up to date."""
    return _complete_aggregate(business_line_totals(lines), result_path, checkpoint,
                               trigger or Trigger(), _summary)


def start_top_rated(lines: DataFrame, result_path: str, checkpoint: str, k: int = 10,
                    trigger: Trigger | None = None) -> StreamingQuery:
    """Publish the current top ``k`` businesses by mean stars after each batch."""

    def shape(totals: DataFrame) -> DataFrame:
        return top_k(_summary(totals), "avg_stars", "business_id", k).select(
            "business_id", "avg_stars"
        )

    return _complete_aggregate(business_line_totals(lines), result_path, checkpoint,
                               trigger or Trigger(), shape)


def start_reviews_landed_per_day(lines: DataFrame, result_path: str, checkpoint: str,
                                 trigger: Trigger | None = None) -> StreamingQuery:
    """Keep per-UTC-day counts of landed lines, valid and invalid, up to date.

    There is no watermark: a file landing late still counts on its landing
    day, and the state holds one row per day.
    """
    checked = review_line_checks(lines)
    per_day = checked.groupBy(utc_day("landed_at").alias("day")).agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count(F.when(F.col("reason").isNull(), 1)).alias("valid_count"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("invalid_count"),
    )
    return _complete_aggregate(per_day, result_path, checkpoint, trigger or Trigger(),
                               lambda batch: batch)


def run_to_completion(queries: list[StreamingQuery] | StreamingQuery) -> None:
    """Wait for ``availableNow`` queries to drain what has landed; raise their errors."""
    for query in queries if isinstance(queries, list) else [queries]:
        query.awaitTermination()
        error = query.exception()
        if error is not None:
            raise error

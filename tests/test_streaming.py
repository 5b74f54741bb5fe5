"""Streaming jobs over a landing folder that fills in two steps.

The landed lines of the sf0.01 table are split into six parquet files.  The
first three land, the jobs drain them one file per batch and stop; the other
three land and the jobs restart from their checkpoints.  The final results
must equal the batch computation over all lines, with no line lost or
repeated.
"""

from __future__ import annotations

import glob
import os
import shutil
import uuid

import pytest
from pyspark.sql import functions as F

from ratingscope.plans import landing
from ratingscope.plans.reports import location_business_ids
from ratingscope.sources import tables
from ratingscope.sources.published import PublishedTable
from ratingscope.streaming import landing as streams
from tests.compare import assert_same_rows

FILES = 6


@pytest.fixture(scope="module")
def landing_setup(spark, sf001, scratch_dir):
    root = os.path.join(scratch_dir, f"stream-{uuid.uuid4().hex}")
    staged = os.path.join(root, "staged")
    lines = tables.review_lines(spark, sf001).withColumn(
        "_file", F.pmod(F.xxhash64("source_file"), F.lit(FILES)))
    for i in range(FILES):
        lines.where(F.col("_file") == i).drop("_file").coalesce(1).write.parquet(f"{staged}/{i}")
    folder = os.path.join(root, "landing")
    os.makedirs(folder)

    def land(indexes):
        for i in indexes:
            (part,) = glob.glob(f"{staged}/{i}/part-*.parquet")
            shutil.copy(part, os.path.join(folder, f"lines-{i}.parquet"))

    return root, folder, land


def run_twice(spark, folder, land, start):
    """Land half the files, drain, land the rest, restart and drain again."""
    land(range(0, FILES // 2))
    streams.run_to_completion(start(streams.landed_line_stream(spark, folder, 1)))
    land(range(FILES // 2, FILES))
    streams.run_to_completion(start(streams.landed_line_stream(spark, folder, 1)))


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_stream_jobs_resume_without_loss_or_repeats(spark, sf001, landing_setup):
    root, folder, land = landing_setup
    out = os.path.join(root, "out")
    business = tables.business(spark, sf001)

    def start(stream):
        return streams.start_review_load(stream, f"{out}/typed", f"{out}/quarantine",
                                         f"{out}/ckpt/load") + [
            streams.start_top_rated(stream, f"{out}/top", f"{out}/ckpt/top"),
            streams.start_business_rating_summary(stream, f"{out}/summary", f"{out}/ckpt/summary"),
            streams.start_reviews_landed_per_day(stream, f"{out}/days", f"{out}/ckpt/days"),
            streams.start_reviews_in_location(stream, business, "Stanford", f"{out}/loc",
                                              f"{out}/ckpt/loc"),
            streams.start_review_quarantine(stream, f"{out}/q2", f"{out}/ckpt/q2"),
        ]

    run_twice(spark, folder, land, start)
    lines = tables.review_lines(spark, sf001)
    valid = landing.load_review_files(lines)

    typed = spark.read.parquet(f"{out}/typed")
    assert typed.groupBy("line_id").count().where("count > 1").count() == 0
    assert_same_rows(rows(typed), rows(valid))
    assert_same_rows(rows(spark.read.parquet(f"{out}/quarantine")),
                     rows(landing.review_line_quarantine(lines)))
    assert_same_rows(rows(spark.read.parquet(f"{out}/q2")),
                     rows(landing.review_line_quarantine(lines).select("line_id", "line", "reason")))

    summary = valid.groupBy("business_id").agg(F.count(F.lit(1)).alias("line_count"),
                                               F.avg("stars").alias("avg_stars"))
    assert_same_rows(rows(PublishedTable(spark, f"{out}/summary").read()), rows(summary))
    top = summary.orderBy(F.desc("avg_stars"), "business_id").limit(10).select("business_id",
                                                                                "avg_stars")
    published = PublishedTable(spark, f"{out}/top").read().orderBy(F.desc("avg_stars"), "business_id")
    assert rows(published) == rows(top)
    assert_same_rows(rows(PublishedTable(spark, f"{out}/days").read()),
                     rows(landing.reviews_landed_per_day(lines)))
    expected_loc = valid.join(location_business_ids(business, "Stanford"), "business_id",
                              "left_semi").select("line_id", "user_id", "stars", "landed_at")
    assert_same_rows(rows(spark.read.parquet(f"{out}/loc")), rows(expected_loc))

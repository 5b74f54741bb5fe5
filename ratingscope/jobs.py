"""Command-line jobs: each report run on its own, from input paths to an output folder.

    python -m ratingscope.jobs businesses-in-location BUSINESS OUT [--term T]
    python -m ratingscope.jobs top-rated-businesses REVIEW OUT [--k K]
    python -m ratingscope.jobs top-rated-business-details REVIEW BUSINESS OUT [--k K]
    python -m ratingscope.jobs reviews-in-location BUSINESS REVIEW OUT [--term T]
    python -m ratingscope.jobs load-review-files LINES TYPED_OUT QUARANTINE_OUT
    python -m ratingscope.jobs load-business-files LINES OUT QUARANTINE_OUT
    python -m ratingscope.jobs review-upsert REVIEW LINES OUT|replace [--quarantine Q]
    python -m ratingscope.jobs business-upsert BUSINESS LINES OUT|replace [--quarantine Q]
    python -m ratingscope.jobs stream-review-load LANDING TYPED_OUT QUARANTINE_OUT CHECKPOINT
    python -m ratingscope.jobs stream-quarantine LANDING OUT CHECKPOINT
    python -m ratingscope.jobs stream-reviews-in-location LANDING BUSINESS OUT CHECKPOINT
    python -m ratingscope.jobs stream-rating-summary LANDING OUT CHECKPOINT
    python -m ratingscope.jobs stream-top-rated LANDING OUT CHECKPOINT [--k K]
    python -m ratingscope.jobs stream-landed-per-day LANDING OUT CHECKPOINT
    python -m ratingscope.jobs query NAME TABLES_DIR OUT

``query`` runs any query of ``ratingscope.warehouse`` over a folder of parquet
tables and stores the result as a parquet table.

Streaming jobs run until stopped, one batch per ``--every`` interval, or with
``--once`` drain what has landed and stop; rerunning with the same checkpoint
folder resumes where the last run stopped.

Inputs are caret-delimited text files (a file or a folder of them) by
default, or parquet tables with ``--format parquet``.  Outputs are text
part files (``key<TAB>value`` or report lines) in a folder that must not
exist yet, or parquet tables for the loaders.  Every job fails with a
non-zero exit status when the input is malformed in the ways the report
does not tolerate.
"""

from __future__ import annotations

import argparse
import sys
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ratingscope.plans import landing, reports
from ratingscope.session import build_session, run_folder
from ratingscope.sources.delimited import read_business, read_lines, read_review
from ratingscope.sources.sinks import (
    key_value_lines,
    refuse_existing,
    replace_table,
    write_key_value,
    write_lines,
    write_tables,
)
from ratingscope.streaming import landing as streams


def _business(spark: SparkSession, path: str, fmt: str, on_short: str = "error") -> DataFrame:
    if fmt == "parquet":
        return spark.read.parquet(path)
    return read_business(spark, path, on_short=on_short)


def _review(spark: SparkSession, path: str, fmt: str, typed: bool = True,
            on_short: str = "error") -> DataFrame:
    if fmt == "parquet":
        review = spark.read.parquet(path)
        return review if typed else review.withColumn("stars", review["stars"].cast("string"))
    return read_review(spark, path, typed=typed, on_short=on_short)


def _lines(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    return spark.read.parquet(path) if fmt == "parquet" else read_lines(spark, path)


def delete_own_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder this job created earlier in the same run."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hadoop_path, True)


def businesses_in_location(spark: SparkSession, args: argparse.Namespace) -> None:
    business = _business(spark, args.business, args.format)
    result = reports.businesses_in_location(business, args.term)
    write_key_value(result, args.out, "business_id", "location")


def top_rated_businesses(spark: SparkSession, args: argparse.Namespace) -> None:
    review = _review(spark, args.review, args.format, on_short="drop")
    write_key_value(reports.top_rated_businesses(review, args.k), args.out, "business_id",
                    "avg_stars")


def top_rated_business_details(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rank, stage the ranking, attach business rows and write report lines.

    The stage goes to a folder of its own under the shared root, so a rerun
    after a stopped run never meets a leftover stage; it is removed once the
    report is written unless ``--keep-stage`` is given.
    """
    review = _review(spark, args.review, args.format, on_short=args.on_short)
    business = _business(spark, args.business, args.format)
    stage = run_folder(spark, "top-rated-stage")
    details = reports.top_rated_business_details(review, business, args.k, args.on_missing, stage)
    write_lines(reports.format_report(details, args.sep), args.out)
    if not args.keep_stage:
        delete_own_folder(spark, stage)
    else:
        print(f"stage kept at {stage}", file=sys.stderr)


def reviews_in_location(spark: SparkSession, args: argparse.Namespace) -> None:
    business = _business(spark, args.business, args.format)
    review = _review(spark, args.review, args.format, typed=False, on_short=args.on_short)
    result = reports.reviews_in_location(review, business, args.term)
    write_lines(key_value_lines(result, "user_id", "stars"), args.out)


def load_review_files(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write valid lines to a typed table and the rest to a quarantine table.

    Both outputs apply the same deterministic check to the same lines, so
    every input line lands in exactly one of them.
    """
    lines = _lines(spark, args.lines, args.format)
    write_tables({args.out: landing.load_review_files(lines),
                  args.quarantine: landing.review_line_quarantine(lines)})


def load_business_files(spark: SparkSession, args: argparse.Namespace) -> None:
    lines = _lines(spark, args.lines, args.format)
    write_tables({args.out: landing.load_business_files(lines),
                  args.quarantine: landing.business_line_quarantine(lines)})


def _write_merged(merged: DataFrame, rejected: DataFrame, args: argparse.Namespace,
                  table: str) -> None:
    """Write the merged table and, if asked for, the rejected lines.

    A table replaced in place comes first: merging the same lines again changes
    nothing, so a run whose quarantine fails after it can be repeated.
    """
    quarantine = {args.quarantine: rejected} if args.quarantine else {}
    if args.out != "replace":
        write_tables({args.out: merged} | quarantine)
        return
    refuse_existing(merged.sparkSession, quarantine)
    previous = replace_table(merged, table, uuid.uuid4().hex)
    print(f"previous table kept at {previous}", file=sys.stderr)
    if quarantine:
        write_tables(quarantine)


def review_upsert(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge landed lines into the review table.

    ``OUT`` is a new folder for the merged table, or ``replace`` to swap the
    merged table in for the input table (the old version is kept beside it).
    """
    lines = spark.read.parquet(args.lines)
    _write_merged(landing.review_upsert(spark.read.parquet(args.review), lines),
                  landing.review_line_quarantine(lines), args, args.review)


def business_upsert(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge landed lines into the business table (``OUT`` as for review-upsert)."""
    lines = spark.read.parquet(args.lines)
    _write_merged(landing.business_upsert(spark.read.parquet(args.business), lines),
                  landing.business_line_quarantine(lines), args, args.business)


def stream_review_load(spark: SparkSession, args: argparse.Namespace) -> None:
    lines, trigger = _stream(spark, args)
    queries = streams.start_review_load(lines, args.typed, args.quarantine, args.checkpoint,
                                        trigger)
    streams.run_to_completion(queries)


def _stream(spark: SparkSession, args: argparse.Namespace):
    trigger = streams.Trigger(available_now=args.once, processing_time=args.every)
    return streams.landed_line_stream(spark, args.landing, args.max_files_per_trigger), trigger


def stream_quarantine(spark: SparkSession, args: argparse.Namespace) -> None:
    lines, trigger = _stream(spark, args)
    streams.run_to_completion(streams.start_review_quarantine(lines, args.out, args.checkpoint,
                                                              trigger))


def stream_reviews_in_location(spark: SparkSession, args: argparse.Namespace) -> None:
    lines, trigger = _stream(spark, args)
    business = _business(spark, args.business, args.format)
    streams.run_to_completion(streams.start_reviews_in_location(
        lines, business, args.term, args.out, args.checkpoint, trigger))


def stream_rating_summary(spark: SparkSession, args: argparse.Namespace) -> None:
    lines, trigger = _stream(spark, args)
    streams.run_to_completion(streams.start_business_rating_summary(
        lines, args.out, args.checkpoint, trigger))


def stream_top_rated(spark: SparkSession, args: argparse.Namespace) -> None:
    lines, trigger = _stream(spark, args)
    streams.run_to_completion(streams.start_top_rated(lines, args.out, args.checkpoint, args.k,
                                                      trigger))


def stream_landed_per_day(spark: SparkSession, args: argparse.Namespace) -> None:
    lines, trigger = _stream(spark, args)
    streams.run_to_completion(streams.start_reviews_landed_per_day(lines, args.out,
                                                                   args.checkpoint, trigger))


#: Queries that show an operator, whose functions are also named for their input.
OPERATOR_QUERIES = {
    "filter_contains": "filter_contains_address",
    "filter_min_fields": "filter_min_fields_lines",
    "project_fields": "project_review_fields",
    "join_one_per_key": "join_one_per_key_ratings",
    "join_broadcast_semi": "join_broadcast_semi_reviews",
    "one_row_per_key": "one_row_per_key_business",
    "distinct_keys": "distinct_keys_in_location",
    "top_k": "top_k_highest_star",
    "sort_by_key": "sort_reviews_by_user",
    "union_tagged": "union_tagged_ratings",
}


def run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run any query of :mod:`ratingscope.warehouse` and store its result as parquet."""
    from ratingscope import warehouse

    function = getattr(warehouse, OPERATOR_QUERIES.get(args.name, args.name), None)
    if getattr(function, "__module__", None) != warehouse.__name__ or args.name.startswith("_"):
        raise SystemExit(f"unknown query {args.name!r}")
    result = function(spark, args.tables_dir)
    result.write.mode("errorifexists").parquet(args.out)


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="python -m ratingscope.jobs", description=__doc__,
                                formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = p.add_subparsers(dest="job", required=True)

    def add(name, fn, *positional):
        s = sub.add_parser(name)
        for arg in positional:
            s.add_argument(arg)
        s.add_argument("--format", choices=("text", "parquet"), default="text")
        s.set_defaults(run=fn)
        return s

    add("businesses-in-location", businesses_in_location, "business", "out").add_argument(
        "--term", default=reports.DEFAULT_LOCATION)
    add("top-rated-businesses", top_rated_businesses, "review", "out").add_argument(
        "--k", type=int, default=10)
    s = add("top-rated-business-details", top_rated_business_details, "review", "business", "out")
    s.add_argument("--k", type=int, default=10)
    s.add_argument("--on-missing", choices=("error", "drop"), default="error")
    s.add_argument("--on-short", choices=("error", "drop"), default="error")
    s.add_argument("--sep", default="\t")
    s.add_argument("--keep-stage", action="store_true")
    s = add("reviews-in-location", reviews_in_location, "business", "review", "out")
    s.add_argument("--term", default=reports.DEFAULT_REVIEW_LOCATION)
    s.add_argument("--on-short", choices=("error", "drop"), default="error")
    add("load-review-files", load_review_files, "lines", "out", "quarantine")
    add("load-business-files", load_business_files, "lines", "out", "quarantine")
    add("review-upsert", review_upsert, "review", "lines", "out").add_argument("--quarantine")
    add("business-upsert", business_upsert, "business", "lines", "out").add_argument(
        "--quarantine")
    def stream_options(s):
        s.add_argument("--once", action="store_true", help="drain what has landed, then stop")
        s.add_argument("--every", default="1 minute", help="trigger interval when not --once")
        s.add_argument("--max-files-per-trigger", type=int, default=None)
        return s

    stream_options(add("stream-review-load", stream_review_load, "landing", "typed",
                       "quarantine", "checkpoint"))
    stream_options(add("stream-quarantine", stream_quarantine, "landing", "out", "checkpoint"))
    stream_options(add("stream-reviews-in-location", stream_reviews_in_location, "landing",
                       "business", "out", "checkpoint")).add_argument(
        "--term", default=reports.DEFAULT_REVIEW_LOCATION)
    stream_options(add("stream-rating-summary", stream_rating_summary, "landing", "out",
                       "checkpoint"))
    stream_options(add("stream-top-rated", stream_top_rated, "landing", "out",
                       "checkpoint")).add_argument("--k", type=int, default=10)
    stream_options(add("stream-landed-per-day", stream_landed_per_day, "landing", "out",
                       "checkpoint"))
    add("query", run_query, "name", "tables_dir", "out")
    return p


def main(argv: Sequence[str] | None = None) -> int:
    args = parser().parse_args(argv)
    spark = build_session(f"ratingscope-{args.job}")
    args.run(spark, args)
    return 0


if __name__ == "__main__":
    sys.exit(main())

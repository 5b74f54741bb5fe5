"""Validation, quarantine and upserts of landed lines.

All landed lines below are made up for the test, including the deliberately broken ones.
"""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from ratingscope.plans import landing
from ratingscope.sources.published import PublishedTable

T0 = datetime.datetime(2026, 3, 1, 10, 0, 0)


def landed(spark, rows):
    """rows: (line_id, source_file, line_no, day offset, line)."""
    data = [(i, f, n, T0 + datetime.timedelta(days=d), line) for i, f, n, d, line in rows]
    return spark.createDataFrame(data, "line_id long, source_file string, line_no long, "
                                       "landed_at timestamp, line string")


REVIEW_ROWS = [
    (1, "landing/review/dt=2026-03-01/file-1.txt", 1, 0, "r1^u1^b1^4"),
    (2, "landing/review/dt=2026-03-01/file-1.txt", 2, 0, "r2^u1^b1^ 5.0 "),
    (3, "landing/review/dt=2026-03-01/file-1.txt", 3, 0, "r3^u2^b2^"),
    (4, "landing/review/dt=2026-03-01/file-1.txt", 4, 0, ""),
    (5, "landing/review/dt=2026-03-01/file-1.txt", 5, 0, "r4^^b2^3"),
    (6, "landing/review/dt=2026-03-01/file-1.txt", 6, 0, "r5^u3^b3^4.5"),
    (7, "landing/review/dt=2026-02-20/file-2.txt", 1, 1, "r1^u1^b1^2^extra"),
    (8, "landing/review/dt=2026-02-20/file-2.txt", 2, 1, "r6^u4^b4^6"),
    (9, "landing/review/dt=2026-02-20/file-2.txt", 3, 1, "r7^u4^b4^1\r"),
    (10, "landing/review/dt=2026-02-20/file-2.txt", 4, 1, "r1^u1^b1^4"),
]


def test_every_line_lands_in_exactly_one_output(spark):
    lines = landed(spark, REVIEW_ROWS)
    good = {r.line_id: r.stars for r in landing.load_review_files(lines).collect()}
    bad = {r.line_id: r.reason for r in landing.review_line_quarantine(lines).collect()}
    assert good == {1: 4.0, 2: 5.0, 7: 2.0, 9: 1.0, 10: 4.0}
    assert bad == {3: "too_few_fields", 4: "too_few_fields", 5: "missing_id", 6: "bad_stars",
                   8: "bad_stars"}


def test_quarantine_keeps_the_line_exactly(spark):
    lines = landed(spark, REVIEW_ROWS)
    texts = {r.line_id: r.line for r in landing.review_line_quarantine(lines).collect()}
    assert texts[3] == "r3^u2^b2^" and texts[4] == ""


def test_review_upsert_takes_newest_line_and_is_idempotent(spark):
    review = spark.createDataFrame(
        [("r1", "u1", "b1", 1.0), ("r1", "u1", "b1", 1.0), ("r9", "u9", "b9", 3.0),
         ("r9", "u9", "b9", 3.0)],
        "review_id string, user_id string, business_id string, stars double")
    lines = landed(spark, REVIEW_ROWS)
    merged = landing.review_upsert(review, lines)
    rows = sorted(tuple(r) for r in merged.collect())
    # r1's newest valid line is line 10 (latest day, then greatest file, then line_no).
    assert ("r1", "u1", "b1", 4.0) in rows and rows.count(("r9", "u9", "b9", 3.0)) == 2
    assert sum(1 for r in rows if r[0] == "r1") == 1
    again = sorted(tuple(r) for r in landing.review_upsert(merged, lines).collect())
    assert again == rows


def test_business_files_and_upsert(spark):
    rows = [
        (1, "landing/business/dt=2026-03-01/f.txt", 1, 0, "b1^New Addr^List(X)"),
        (2, "landing/business/dt=2026-03-01/f.txt", 2, 0, "b2^^List(Y)\r"),
        (3, "landing/business/dt=2026-03-01/f.txt", 3, 0, "^No Id^List(Z)"),
        (4, "landing/business/dt=2026-03-01/f.txt", 4, 0, "b3^Only Addr"),
        (5, "landing/business/dt=2026-03-02/f.txt", 1, 1, "b1^Newer Addr^List(X)^open"),
    ]
    lines = landed(spark, rows)
    loaded = {r.line_id: (r.business_id, r.full_address, r.categories)
              for r in landing.load_business_files(lines).collect()}
    assert loaded == {1: ("b1", "New Addr", "List(X)"), 2: ("b2", "", "List(Y)"),
                      4: ("b3", "Only Addr", ""), 5: ("b1", "Newer Addr", "List(X)")}
    assert [r.line_id for r in landing.business_line_quarantine(lines).collect()] == [3]
    business = spark.createDataFrame(
        [("b1", "Old", "List(X)"), ("b1", "Old", "List(X)"), ("b8", "Keep", "List()"),
         ("b8", "Keep", "List()")], "business_id string, full_address string, categories string")
    merged = sorted(tuple(r) for r in landing.business_upsert(business, lines).collect())
    assert merged == sorted([("b1", "Newer Addr", "List(X)"), ("b2", "", "List(Y)"),
                             ("b3", "Only Addr", ""), ("b8", "Keep", "List()"),
                             ("b8", "Keep", "List()")])
    changes = landing.business_address_changes(business, lines).collect()
    assert [(r.business_id, r.old_address, r.new_address) for r in changes] == [
        ("b1", "Old", "Newer Addr")]


def test_late_files_and_days(spark):
    lines = landed(spark, REVIEW_ROWS)
    late = landing.late_review_files(lines).collect()
    assert [(r.source_file.split("/")[-2], r.days_late, r.line_count) for r in late] == [
        ("dt=2026-02-20", 10, 4)]
    days = {str(r.day): (r.line_count, r.valid_count, r.invalid_count)
            for r in landing.reviews_landed_per_day(lines).collect()}
    assert days == {"2026-03-01": (6, 2, 4), "2026-03-02": (4, 3, 1)}


def test_redelivered_lines_point_to_first_copy(spark):
    rows = REVIEW_ROWS + [(11, "landing/review/dt=2026-03-05/file-3.txt", 1, 4, ""),
                          (12, "landing/review/dt=2026-03-05/file-3.txt", 2, 4, "r3^u2^b2^")]
    got = {r.line_id: r.first_line_id for r in
           landing.redelivered_review_lines(landed(spark, rows)).collect()}
    assert got == {10: 1, 12: 3}


def test_top_rated_from_files_counts_out_of_range_stars(spark):
    lines = landed(spark, REVIEW_ROWS)
    got = [(r.business_id, r.avg_stars) for r in landing.top_rated_from_review_files(lines).collect()]
    # Short lines are skipped; the 6 on b4 counts as written; an empty user id is no reason to skip.
    assert got == [("b3", 4.5), ("b1", 3.75), ("b4", 3.5), ("b2", 3.0)]


def test_upsert_job_replaces_the_table_and_keeps_the_old_one(spark, scratch_dir):
    import os
    import uuid

    from ratingscope import jobs

    root = os.path.join(scratch_dir, f"upsert-{uuid.uuid4().hex}")
    table, lines_path = f"{root}/review", f"{root}/lines"
    spark.createDataFrame([("r1", "u1", "b1", 1.0), ("r9", "u9", "b9", 3.0)],
                          "review_id string, user_id string, business_id string, stars double"
                          ).write.parquet(table)
    landed(spark, REVIEW_ROWS).write.parquet(lines_path)
    jobs.main(["review-upsert", table, lines_path, "replace", "--quarantine", f"{root}/q"])
    merged = {r.review_id: r.stars for r in spark.read.parquet(table).collect()}
    assert merged["r1"] == 4.0 and merged["r9"] == 3.0
    previous = [p for p in os.listdir(root) if p.startswith("review.previous-")]
    assert len(previous) == 1
    assert spark.read.parquet(f"{root}/{previous[0]}").count() == 2
    assert spark.read.parquet(f"{root}/q").count() == 5


def test_loader_jobs_split_lines_between_table_and_quarantine(spark, scratch_dir):
    import os
    import uuid

    from ratingscope import jobs

    root = os.path.join(scratch_dir, f"loader-{uuid.uuid4().hex}")
    landed(spark, REVIEW_ROWS).write.parquet(f"{root}/lines")
    jobs.main(["load-review-files", f"{root}/lines", f"{root}/typed", f"{root}/quarantine",
               "--format", "parquet"])
    typed = {r.line_id for r in spark.read.parquet(f"{root}/typed").collect()}
    rejected = {r.line_id for r in spark.read.parquet(f"{root}/quarantine").collect()}
    assert typed == {1, 2, 7, 9, 10} and rejected == {3, 4, 5, 6, 8}


def test_stream_load_job_drains_a_landing_folder(spark, scratch_dir):
    import os
    import uuid

    from ratingscope import jobs

    root = os.path.join(scratch_dir, f"stream-job-{uuid.uuid4().hex}")
    rows = landed(spark, REVIEW_ROWS)
    rows.where("line_id <= 5").write.parquet(f"{root}/landing", mode="append")
    args = ["stream-review-load", f"{root}/landing", f"{root}/typed", f"{root}/quarantine",
            f"{root}/checkpoint", "--once", "--max-files-per-trigger", "1"]
    jobs.main(args)
    rows.where("line_id > 5").write.parquet(f"{root}/landing", mode="append")
    jobs.main(args)
    typed = sorted(r.line_id for r in spark.read.parquet(f"{root}/typed").collect())
    rejected = sorted(r.line_id for r in spark.read.parquet(f"{root}/quarantine").collect())
    assert typed == [1, 2, 7, 9, 10] and rejected == [3, 4, 5, 6, 8]


def test_stream_top_rated_job_resumes_from_its_checkpoint(spark, scratch_dir):
    import os
    import uuid

    from ratingscope import jobs

    root = os.path.join(scratch_dir, f"stream-top-{uuid.uuid4().hex}")
    rows = landed(spark, REVIEW_ROWS)
    args = ["stream-top-rated", f"{root}/landing", f"{root}/top", f"{root}/checkpoint", "--once",
            "--k", "2"]
    rows.where("line_id <= 5").write.parquet(f"{root}/landing", mode="append")
    jobs.main(args)
    first = [(r.business_id, r.avg_stars) for r in PublishedTable(spark, f"{root}/top").read().collect()]
    assert sorted(first) == [("b1", 4.5)]
    rows.where("line_id > 5").write.parquet(f"{root}/landing", mode="append")
    jobs.main(args)
    published = PublishedTable(spark, f"{root}/top").read()
    final = sorted((r.business_id, r.avg_stars) for r in published.collect())
    assert final == [("b1", 3.75), ("b4", 1.0)]


def test_stars_must_be_written_as_a_whole_number(spark):
    from ratingscope.functions.text import whole_star

    # Made-up star fields: forms that a number parser would take, but no star has.
    fields = ["4", "4.0", " 4 ", "\t4", "4d", "4f", "0x1p2", "4.5", "0", "6", "", None]
    rows = spark.createDataFrame([(i, f) for i, f in enumerate(fields)], "i int, stars string")
    got = [r.s for r in rows.select("i", whole_star("stars").alias("s")).orderBy("i").collect()]
    assert got == [4.0] * 3 + [None] * 9


def test_letter_case_is_folded_letter_by_letter(spark):
    from ratingscope.operators.filters import filter_contains_any_case

    rows = spark.createDataFrame([("1 Kordon, İZMİR",), ("ΟΔΟΣ 3",), ("Oak",)], "a string")
    assert filter_contains_any_case(rows, "a", "izmir").count() == 1
    assert filter_contains_any_case(rows, "a", "οδοσ").count() == 1


def test_a_load_that_failed_halfway_can_be_repeated(spark, tmp_path):
    from ratingscope.sources.sinks import write_tables

    typed, quarantine = str(tmp_path / "typed"), str(tmp_path / "quarantine")
    rows = spark.range(3)
    broken = rows.select(F.raise_error(F.lit("no space left")).cast("long").alias("id"))
    with pytest.raises(Exception, match="no space left"):
        write_tables({typed: rows, quarantine: broken})
    assert not list(tmp_path.iterdir())
    write_tables({typed: rows, quarantine: rows.limit(1)})
    assert sorted(p.name for p in tmp_path.iterdir()) == ["quarantine", "typed"]
    # Outputs of an earlier run are refused and stay as they are.
    with pytest.raises(FileExistsError):
        write_tables({str(tmp_path / "new"): rows, quarantine: rows})
    assert not (tmp_path / "new").exists()
    assert spark.read.parquet(typed).count() == 3 and spark.read.parquet(quarantine).count() == 1

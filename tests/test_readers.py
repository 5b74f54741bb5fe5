"""Delimited-text readers and writers: splitting rules, short lines, round trips.

The lines are made up for the test, including the malformed ones.
"""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from ratingscope.functions.text import double_text, split_fields, whole_star
from ratingscope.sources.delimited import (
    parse_business,
    parse_review,
    read_business,
    read_key_value,
    read_lines,
)
from ratingscope.sources.sinks import materialize, write_key_value, write_lines


def lines_df(spark, lines):
    return spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "line_id long, line string")


def test_split_drops_trailing_empty_fields_and_line_break(spark):
    cases = {
        "r^u^b^": ["r", "u", "b"],
        "r^u^^^": ["r", "u"],
        "r^^b^4": ["r", "", "b", "4"],
        "r^u^b^4\r": ["r", "u", "b", "4"],
        "r^u^b^\r": ["r", "u", "b"],
        "": [],
        "\r": [],
        "^^^": [],
        '"q^x': ['"q', "x"],
        "a^ ": ["a", " "],
    }
    df = lines_df(spark, list(cases))
    got = {r.line: r.fields for r in df.select("line", split_fields("line").alias("fields")).collect()}
    assert got == cases


def test_business_reader_fills_missing_categories_and_ignores_extra_fields(spark):
    df = lines_df(spark, ["a^addr", "b^addr^List(X)^open^4.5", 'c^"quoted^List()', "d^^List(Y)"])
    rows = parse_business(df).orderBy("business_id").collect()
    assert [tuple(r) for r in rows] == [
        ("a", "addr", ""), ("b", "addr", "List(X)"), ("c", '"quoted', "List()"), ("d", "", "List(Y)")
    ]


def test_short_business_line_fails_naming_it(spark):
    with pytest.raises(Exception, match="xx"):
        parse_business(lines_df(spark, ["a^addr", "xx"])).collect()
    assert parse_business(lines_df(spark, ["a^addr", "xx"]), on_short="drop").count() == 1


def test_review_reader_typed_and_untyped(spark):
    df = lines_df(spark, ["r1^u^b^ 4 ", "r2^u^b^4.0^x", "r3^u^b^6", "r4^u^b", "", "r5^u^b^"])
    typed = parse_review(df, on_short="drop").orderBy("review_id").collect()
    assert [(r.review_id, r.stars) for r in typed] == [("r1", 4.0), ("r2", 4.0), ("r3", 6.0)]
    untyped = parse_review(df, typed=False, on_short="drop").orderBy("review_id").collect()
    assert [r.stars for r in untyped] == [" 4 ", "4.0", "6"]
    with pytest.raises(Exception, match="fewer than 4 fields"):
        parse_review(df).collect()


def test_non_numeric_stars_fail(spark):
    with pytest.raises(Exception, match="not a number"):
        parse_review(lines_df(spark, ["r^u^b^four"])).collect()


def test_whole_star_accepts_only_whole_numbers_one_to_five(spark):
    texts = ["4", "4.0", " 5 ", "1", "4.5", "0", "6", "-1", "10", "x", ""]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r.t: r.s for r in df.select("t", whole_star("t").alias("s")).collect()}
    assert got == {"4": 4.0, "4.0": 4.0, " 5 ": 5.0, "1": 1.0, "4.5": None, "0": None,
                   "6": None, "-1": None, "10": None, "x": None, "": None}


def test_double_text_is_shortest_round_trip(spark):
    values = [5.0, 11 / 3, 4.5, 1 / 3, 2.0 / 7, 3.0]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r.s for r in df.select(double_text("v").alias("s")).collect()]
    assert got == [repr(v) for v in values]


def test_key_value_round_trip_is_exact(spark, scratch_dir):
    values = [(f"id{i}", (i % 97) / 7 + 1) for i in range(500)]
    df = spark.createDataFrame(values, "business_id string, avg_stars double")
    path = os.path.join(scratch_dir, f"kv-{uuid.uuid4().hex}")
    write_key_value(df, path, "business_id", "avg_stars")
    back = {r.business_id: r.avg_stars for r in read_key_value(spark, path).collect()}
    assert back == dict(values)


def test_folder_reader_skips_underscore_and_dot_files(spark, scratch_dir):
    folder = os.path.join(scratch_dir, f"landing-{uuid.uuid4().hex}")
    os.makedirs(folder)
    for name, text in [("a.txt", "a^x\r\nb^y\n"), ("b.txt", "c^z\n"), ("_SUCCESS", "d^w\n"),
                       (".hidden", "e^v\n")]:
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
            f.write(text)
    ids = sorted(r.business_id for r in read_business(spark, folder).collect())
    assert ids == ["a", "b", "c"]


def test_writer_keeps_sorted_order_across_part_files(spark, scratch_dir):
    df = spark.range(0, 1000).select(F.format_string("%04d", "id").alias("line"))
    path = os.path.join(scratch_dir, f"sorted-{uuid.uuid4().hex}")
    write_lines(df.repartition(7).orderBy("line"), path)
    parts = sorted(p for p in os.listdir(path) if p.startswith("part-"))
    lines = []
    for p in parts:
        with open(os.path.join(path, p), encoding="utf-8") as f:
            lines.extend(f.read().splitlines())
    assert lines == [f"{i:04d}" for i in range(1000)]


def test_materialize_reads_back_the_stored_copy(spark, scratch_dir):
    path = os.path.join(scratch_dir, f"stage-{uuid.uuid4().hex}")
    stored = materialize(spark.range(10).withColumnRenamed("id", "n"), path)
    assert sorted(r.n for r in stored.collect()) == list(range(10))
    assert "parquet" in stored.inputFiles()[0] or stored.inputFiles()[0].startswith("file:")
    with pytest.raises(Exception, match="already exists"):
        materialize(spark.range(3), path)


def test_read_lines_gives_line_column(spark, scratch_dir):
    folder = os.path.join(scratch_dir, f"lines-{uuid.uuid4().hex}")
    os.makedirs(folder)
    with open(os.path.join(folder, "f.txt"), "w", encoding="utf-8") as f:
        f.write("x\n\ny\n")
    assert [r.line for r in read_lines(spark, folder).collect()] == ["x", "", "y"]


def test_member_and_generic_readers(spark, scratch_dir):
    from ratingscope.sources.delimited import read_delimited, read_member

    folder = os.path.join(scratch_dir, f"member-{uuid.uuid4().hex}")
    os.makedirs(folder)
    with open(os.path.join(folder, "users.txt"), "w", encoding="utf-8") as f:
        f.write("u1^Zoë K.^https://example.invalid/u1\nu2^^\nu3\n")
    rows = [tuple(r) for r in read_member(spark, folder).orderBy("user_id").collect()]
    assert rows == [("u1", "Zoë K.", "https://example.invalid/u1"), ("u2", "", ""), ("u3", "", "")]
    tab = read_delimited(spark, folder, ["a", "b"], sep="\t", min_fields=1)
    assert tab.count() == 3

"""The four reports end to end: caret-delimited text in, key-value text out.

The rows are made up for the test.  They cover repeated businesses,
substring and case traps, a leading quote, an empty address, an extra field,
an unreviewed business, a fractional mean and a tie across the top-ten cut.
"""

from __future__ import annotations

import glob
import os
import uuid

import pytest

from ratingscope import jobs

BUSINESS_LINES = [
    "-a^1 Main StPalo Alto, CA 94301^List(Cafes, Food)",
    "-a^1 Main StPalo Alto, CA 94301^List(Cafes, Food)",
    "0b^2 Bay RdEast Palo Alto, CA 94303^List(Beer, Wine & Spirits, Food)",
    "9c^3 Stanford AvePalo Alto, CA 94304^List(Shopping)",
    "Ad^4 Campus DrStanford, CA 94305^List()",
    "Ad^4 Campus DrStanford, CA 94305^List()",
    "Be^5 low stpalo alto, ca 94301^List(Bars)",
    'Zf^"The Annex6 Oak StAustin, TX 78701^List(Gyms)',
    "_g^^List(Plumbing)",
    "ah^8 Pine StSeattle, WA 98105^List(Bakeries)",
    "bi^9 Elm StHadley, MA 01035^List(Florists)",
    "cj^10 Ash StUpland, CA 91786^List(Tailors)",
    "dk^11 Fir StAustin, TX 78705^List(Hotels)",
    "el^12 Quad RdStanford, CA 94305^List(Museums)",
]

REVIEW_LINES = [
    "r01^u2^-a^5.0",
    "r02^u1^0b^5",
    "r03^u3^9c^5.0",
    "r04^u1^9c^4.0",
    "r05^u2^Ad^4",
    "r06^u2^Ad^4",
    "r07^u5^Ad^3.0",
    "r08^u1^Be^3.0^extra",
    "r09^u1^Zf^3.0",
    "r10^u1^_g^3.0",
    "r11^u1^ah^3.0",
    "r12^u1^bi^5.0",
    "r13^u1^dk^3.0",
    "r14^u1^cj^3.0",
]

EXPECTED_Q1 = ["-a\tPalo Alto", "-a\tPalo Alto", "0b\tPalo Alto", "9c\tPalo Alto"]
EXPECTED_Q2 = [
    "-a\t5.0", "0b\t5.0", "bi\t5.0", "9c\t4.5", "Ad\t3.6666666666666665",
    "Be\t3.0", "Zf\t3.0", "_g\t3.0", "ah\t3.0", "cj\t3.0",
]
EXPECTED_Q3 = [
    " \t-at1 Main StPalo Alto, CA 94301tList(Cafes, Food) 5.0",
    " \t0bt2 Bay RdEast Palo Alto, CA 94303tList(Beer, Wine & Spirits, Food) 5.0",
    " \t9ct3 Stanford AvePalo Alto, CA 94304tList(Shopping) 4.5",
    " \tAdt4 Campus DrStanford, CA 94305tList() 3.6666666666666665",
    " \tBet5 low stpalo alto, ca 94301tList(Bars) 3.0",
    ' \tZft"The Annex6 Oak StAustin, TX 78701tList(Gyms) 3.0',
    " \t_gttList(Plumbing) 3.0",
    " \taht8 Pine StSeattle, WA 98105tList(Bakeries) 3.0",
    " \tbit9 Elm StHadley, MA 01035tList(Florists) 5.0",
    " \tcjt10 Ash StUpland, CA 91786tList(Tailors) 3.0",
]
EXPECTED_Q4 = ["u1\t4.0", "u2\t4", "u2\t4", "u3\t5.0", "u5\t3.0"]


def write_text(folder: str, name: str, lines: list[str]) -> str:
    path = os.path.join(folder, name)
    os.makedirs(path, exist_ok=True)
    with open(os.path.join(path, "part-0.txt"), "w", encoding="utf-8") as f:
        f.write("".join(line + "\n" for line in lines))
    return path


def read_output(path: str) -> list[str]:
    lines = []
    for part in sorted(glob.glob(os.path.join(path, "part-*"))):
        with open(part, encoding="utf-8") as f:
            lines.extend(f.read().splitlines())
    return lines


@pytest.fixture()
def inputs(spark, scratch_dir):
    folder = os.path.join(scratch_dir, f"golden-{uuid.uuid4().hex}")
    return folder, write_text(folder, "business", BUSINESS_LINES), write_text(folder, "review",
                                                                              REVIEW_LINES)


def test_businesses_in_location(inputs):
    folder, business, _ = inputs
    out = os.path.join(folder, "q1")
    jobs.main(["businesses-in-location", business, out])
    assert read_output(out) == EXPECTED_Q1


def test_top_rated_businesses(inputs):
    folder, _, review = inputs
    out = os.path.join(folder, "q2")
    jobs.main(["top-rated-businesses", review, out])
    assert read_output(out) == EXPECTED_Q2


def test_top_rated_business_details_matches_saved_bytes(inputs):
    folder, business, review = inputs
    out = os.path.join(folder, "q3")
    jobs.main(["top-rated-business-details", review, business, out, "--sep", "t"])
    assert read_output(out) == EXPECTED_Q3


def test_reviews_in_location_keeps_stars_as_written(inputs):
    folder, business, review = inputs
    out = os.path.join(folder, "q4")
    jobs.main(["reviews-in-location", business, review, out])
    assert read_output(out) == EXPECTED_Q4


def test_existing_output_folder_is_refused_and_left_alone(inputs):
    folder, business, _ = inputs
    out = os.path.join(folder, "q1-again")
    jobs.main(["businesses-in-location", business, out])
    before = read_output(out)
    with pytest.raises(Exception, match="already exists"):
        jobs.main(["businesses-in-location", business, out])
    assert read_output(out) == before


def test_short_review_line_fails_details_but_not_ranking(spark, scratch_dir):
    folder = os.path.join(scratch_dir, f"short-{uuid.uuid4().hex}")
    business = write_text(folder, "business", BUSINESS_LINES)
    review = write_text(folder, "review", REVIEW_LINES + ["r15^u1^Ad^", ""])
    jobs.main(["top-rated-businesses", review, os.path.join(folder, "q2")])
    assert read_output(os.path.join(folder, "q2")) == EXPECTED_Q2
    with pytest.raises(Exception, match="fewer than 4 fields"):
        jobs.main(["top-rated-business-details", review, business, os.path.join(folder, "q3")])
    with pytest.raises(Exception, match="fewer than 4 fields"):
        jobs.main(["reviews-in-location", business, review, os.path.join(folder, "q4")])


def test_header_line_fails_typed_reports(spark, scratch_dir):
    folder = os.path.join(scratch_dir, f"header-{uuid.uuid4().hex}")
    business = write_text(folder, "business", BUSINESS_LINES)
    review = write_text(folder, "review", ["review_id^user_id^business_id^stars"] + REVIEW_LINES)
    with pytest.raises(Exception, match="not a number"):
        jobs.main(["top-rated-businesses", review, os.path.join(folder, "q2")])
    jobs.main(["reviews-in-location", business, review, os.path.join(folder, "q4")])
    assert read_output(os.path.join(folder, "q4")) == EXPECTED_Q4


def test_missing_business_fails_naming_it_or_is_dropped(spark, scratch_dir):
    folder = os.path.join(scratch_dir, f"missing-{uuid.uuid4().hex}")
    business = write_text(folder, "business", BUSINESS_LINES)
    review = write_text(folder, "review", REVIEW_LINES + ["r15^u1^zz^5.0"])
    with pytest.raises(Exception, match="zz"):
        jobs.main(["top-rated-business-details", review, business, os.path.join(folder, "q3")])
    out = os.path.join(folder, "q3-drop")
    jobs.main(["top-rated-business-details", review, business, out, "--on-missing", "drop"])
    lines = read_output(out)
    assert len(lines) == 9 and not any("\tzz" in line for line in lines)


def test_differing_business_rows_keep_the_greatest(spark, scratch_dir):
    folder = os.path.join(scratch_dir, f"versions-{uuid.uuid4().hex}")
    business = write_text(folder, "business", BUSINESS_LINES + ["ah^9 New St^List(Cafes)"])
    review = write_text(folder, "review", REVIEW_LINES)
    out = os.path.join(folder, "q3")
    jobs.main(["top-rated-business-details", review, business, out, "--sep", "t"])
    lines = read_output(out)
    assert " \taht9 New SttList(Cafes) 3.0" in lines
    assert not any("8 Pine St" in line for line in lines)


def test_empty_review_file_gives_empty_reports(spark, scratch_dir):
    folder = os.path.join(scratch_dir, f"empty-{uuid.uuid4().hex}")
    business = write_text(folder, "business", BUSINESS_LINES)
    review = write_text(folder, "review", [])
    jobs.main(["top-rated-businesses", review, os.path.join(folder, "q2")])
    jobs.main(["top-rated-business-details", review, business, os.path.join(folder, "q3")])
    jobs.main(["reviews-in-location", business, review, os.path.join(folder, "q4")])
    for name in ("q2", "q3", "q4"):
        assert read_output(os.path.join(folder, name)) == []


def test_any_warehouse_query_runs_as_a_job(spark, sf0001, scratch_dir):
    out = os.path.join(scratch_dir, f"query-{uuid.uuid4().hex}")
    jobs.main(["query", "top_rated_businesses", sf0001, out])
    assert spark.read.parquet(out).count() == 10
    with pytest.raises(SystemExit):
        jobs.main(["query", "no_such_query", sf0001, out + "-x"])


def test_core_jobs_read_parquet_tables(spark, sf0001, scratch_dir):
    from ratingscope import warehouse
    from ratingscope.sources.sinks import key_value_lines
    from ratingscope.plans import reports

    folder = os.path.join(scratch_dir, f"parquet-jobs-{uuid.uuid4().hex}")
    business = os.path.join(sf0001, "business.parquet")
    review = os.path.join(sf0001, "review.parquet")
    jobs.main(["businesses-in-location", business, f"{folder}/q1", "--format", "parquet"])
    jobs.main(["top-rated-businesses", review, f"{folder}/q2", "--format", "parquet"])
    jobs.main(["top-rated-business-details", review, business, f"{folder}/q3", "--format",
               "parquet"])
    expected_q1 = [r.line for r in key_value_lines(
        warehouse.businesses_in_location(spark, sf0001), "business_id", "location").collect()]
    expected_q2 = [r.line for r in key_value_lines(
        warehouse.top_rated_businesses(spark, sf0001), "business_id", "avg_stars").collect()]
    expected_q3 = [r.line for r in reports.format_report(
        warehouse.top_rated_business_details(spark, sf0001)).collect()]
    assert read_output(f"{folder}/q1") == expected_q1
    assert read_output(f"{folder}/q2") == expected_q2
    assert read_output(f"{folder}/q3") == expected_q3

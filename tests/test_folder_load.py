"""Text files loaded from landing folders, with stops and restarts, and published tables."""

from __future__ import annotations

import os
import uuid

import pytest

from ratingscope.plans import current
from ratingscope.sources.published import PublishedTable
from ratingscope.streaming.folders import file_accounts, start_folder_load
from ratingscope.streaming.landing import run_to_completion

FOLDERS = {"review": "feeds/review", "business": "feeds/business files"}

# Made-up landed files: name -> text, and the lines to be loaded and rejected.
FILES = {
    "feeds/review/dt=2026-01-02/a.txt": ("r1^u1^b1^4\nr2^u1^b1^ 5.0 ^more\nr3^u1^b1\n\n", 2, 2),
    "feeds/review/dt=2026-01-03/a.txt": ("r1^u1^b1^4\r\nr1^u1^b1^4\r\nr4^^b1^4\r\n", 2, 1),
    "feeds/review/late + 100%/ü.txt": ("r5^u1^b1^0\nr6^u1^b1^4.5", 0, 2),
    "feeds/business files/b.txt": ("b1^1 Elm St^List(A)\nb2^2 Elm St\nb3\n^3 Elm St^List()\n", 2, 2),
    "feeds/business files/c.txt": ("b1^1 Elm St^List(A)\n" * 500, 500, 0),
}


@pytest.fixture
def root(scratch_dir):
    return os.path.join(scratch_dir, f"feeds-{uuid.uuid4().hex}")


def _land(root, names):
    for name in names:
        os.makedirs(os.path.dirname(f"{root}/{name}"), exist_ok=True)
        with open(f"{root}/{name}", "w", encoding="utf-8", newline="") as file:
            file.write(FILES[name][0])


def _accounts(spark, root):
    rows = file_accounts(spark, root, FOLDERS, f"{root}/out").collect()
    assert len({r.source_file for r in rows}) == len(rows)
    return {r.source_file: (r.line_count, r.loaded_count, r.rejected_count) for r in rows}


def _load(spark, root, **options):
    run_to_completion(start_folder_load(spark, root, FOLDERS, f"{root}/out", f"{root}/checkpoint", **options))


def test_every_file_is_accounted_for_after_stops_in_mid_batch(spark, root):
    names = list(FILES)
    _land(root, [names[0], names[3]])
    _load(spark, root, max_files_per_trigger=1)
    _land(root, names[1:3])
    assert _accounts(spark, root)[names[1]] == (3, 0, 0)  # landed, but not loaded yet
    _load(spark, root, max_files_per_trigger=1)
    _land(root, names[4:])
    os.utime(f"{root}/{names[4]}", (0, 0))  # as old as can be
    # Without the note that its last batch was finished, a job does that batch again.
    for query in os.listdir(f"{root}/checkpoint"):
        commits = f"{root}/checkpoint/{query}/commits"
        last = max(int(name) for name in os.listdir(commits) if name.isdigit())
        os.rename(f"{commits}/{last}", f"{root}/{query}-unfinished")
        if os.path.exists(f"{commits}/.{last}.crc"):
            os.rename(f"{commits}/.{last}.crc", f"{root}/{query}-unfinished.crc")
    _load(spark, root)
    assert _accounts(spark, root) == {
        name: (loaded + rejected, loaded, rejected) for name, (_, loaded, rejected) in FILES.items()
    }
    rejected = spark.read.parquet(f"{root}/out/review_quarantine")
    assert {r.reason for r in rejected.select("reason").collect()} == {"too_few_fields", "missing_id", "bad_stars"}
    assert spark.read.parquet(f"{root}/out/review").schema["stars"].dataType.simpleString() == "double"


def test_a_published_table_changes_only_with_its_rows(spark, root):
    table = PublishedTable(spark, root)
    with pytest.raises(FileNotFoundError):
        table.read()
    first = spark.createDataFrame([(1, None), (1, None), (None, "1")], "a int, b string")
    assert table.replace(first)
    reader = table.read()
    assert not table.replace(first.repartition(3)) and not PublishedTable(spark, root).replace(first)
    assert table.replace(first.distinct())
    assert reader.count() == 3 and table.read().count() == 2  # who read before still can
    assert table.replace(first.limit(0)) and table.read().count() == 0
    assert len(os.listdir(f"{root}/versions")) == 2


def test_publishing_the_same_lines_again_changes_nothing(spark, odd_dir, root):
    names = ("review", "business", "member", "review_lines", "business_lines")
    inputs = [spark.read.parquet(f"{odd_dir}/{name}.parquet") for name in names]
    assert all(current.publish_current_reviews(*inputs, root).values())
    assert not any(current.publish_current_reviews(*inputs, root).values())
    # Merging the lines once more into what they gave changes nothing either.
    merged = PublishedTable(spark, f"{root}/reviews").read()
    again = [merged.select("review_id", "user_id", "business_id", "stars"), *inputs[1:]]
    assert current.publish_current_reviews(*again, root)["reviews"] is False

"""Exact deduplication by sorting documents by content.

Sampled splitters divide the normalised texts into ranges, an external sort in
each range puts equal texts side by side, and each text is compared in full with
its neighbour.  Splitters hold only the start and the digest of a text, so they
stay small however long texts are; length and id follow in the sort key, so even
one text that fills a third of the table is divided over many ranges.  What
continues from one range to the next is mended from one or two rows a range.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingscope.session import ensure_checkpoint_dir

#: Characters that do not count when texts are compared.
WHITE_SPACE = " \t\n\x0b\f\r"

#: Characters of the text in a splitter.
SPLITTER_CHARACTERS = 32

_RUNS = (
    "doc_id long, text_sha256 string, range int, run long, first boolean,"
    " keep_id long, size long, open boolean"
)


def normalised(text: Column) -> Column:
    """The text without white space; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    for character in WHITE_SPACE:
        text = F.replace(text, F.lit(character), F.lit(""))
    return text


def _run_rows(parts: list[pa.RecordBatch], starts: np.ndarray, first_run: int, last: bool) -> pa.RecordBatch:
    """Whole runs as rows; ``starts`` has the place of each run's first row."""
    rows = pa.Table.from_batches(parts).combine_chunks()
    sizes = np.diff(np.append(starts, rows.num_rows))
    runs = np.repeat(np.arange(first_run, first_run + len(starts)), sizes)
    ids = rows.column("doc_id").combine_chunks()
    first = np.zeros(rows.num_rows, dtype=bool)
    first[starts] = True
    is_open = runs == 0
    if last:
        is_open |= runs == runs[-1]
    columns = {
        "doc_id": ids,
        "text_sha256": rows.column("text_sha256").combine_chunks(),
        "range": pa.array(np.full(rows.num_rows, TaskContext.get().partitionId()), pa.int32()),
        "run": pa.array(runs, pa.int64()),
        "first": pa.array(first),
        "keep_id": ids.take(pa.array(np.repeat(starts, sizes))),
        "size": pa.array(np.repeat(sizes, sizes), pa.int64()),
        "open": pa.array(is_open),
    }
    return pa.RecordBatch.from_pydict(columns)


def _number_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the runs of equal neighbours in one sorted range.

    The rows of the last run wait until the next text differs, without their
    texts, so a task never holds more than the ids of its own range.
    """
    run, last, held = 0, None, []
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = batch.column("norm")
        changes = np.flatnonzero(
            pc.not_equal(texts.slice(1), texts.slice(0, len(texts) - 1)).to_numpy(zero_copy_only=False)
        )
        starts = changes + 1
        if last is None or texts[0].as_py() != last:
            starts = np.append(0, starts)
        last = texts[len(texts) - 1].as_py()
        small = batch.select(["doc_id", "text_sha256"])
        if len(starts):
            cut = int(starts[-1])
            before = sum(part.num_rows for part in held)
            whole = starts[:-1] + before
            if before:
                whole = np.append(0, whole)
            if before + cut:
                yield _run_rows([*held, small.slice(0, cut)], whole, run, last=False)
                run += len(whole)
            held, small = [], small.slice(cut)
        held.append(small)
    if held:
        yield _run_rows(held, np.array([0]), run, last=True)


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """For every row of ``docs``, which row with an equal text stays.

    Reads ``doc_id`` and ``text``; other columns are ignored.  Texts are equal if
    they agree in everything but white space, and a null text counts as empty.
    Of equal texts the longest original stays (in code points), then the smallest
    doc_id, a null id last.  Of rows that repeat both id and text, one is kept.
    Returns doc_id, keep_id, group_size, kept and text_sha256 of the normalised
    text, one row per input row; an empty table gives no rows.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.char_length("text"), F.lit(0)).alias("n_points"),
        normalised(F.col("text")).alias("norm"),
    ).withColumns(
        {"start": F.substring("norm", 1, SPLITTER_CHARACTERS), "text_sha256": F.sha2("norm", 256)}
    )
    order = [
        F.col("start"),
        F.col("text_sha256"),
        F.col("n_points").desc(),
        F.col("doc_id").asc_nulls_last(),
    ]
    ranges = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    runs = ranges.select("doc_id", "text_sha256", "norm").mapInArrow(_number_runs, _RUNS).checkpoint()

    # Runs at the ends of a range may be parts of one run: two rows a range at most.
    joined = (
        runs.where("open and first")
        .groupBy("text_sha256")
        .agg(
            F.min(F.struct("range", "run", "keep_id")).alias("lead"),
            F.sum("size").alias("whole_size"),
        )
    )
    found = runs.join(F.broadcast(joined), "text_sha256", "left")
    leads = F.col("lead").isNull() | (
        (F.col("range") == F.col("lead.range")) & (F.col("run") == F.col("lead.run"))
    )
    return found.select(
        "doc_id",
        F.when(F.col("lead").isNull(), F.col("keep_id")).otherwise(F.col("lead.keep_id")).alias("keep_id"),
        F.coalesce("whole_size", "size").alias("group_size"),
        (F.col("first") & leads).alias("kept"),
        "text_sha256",
    )

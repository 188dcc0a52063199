"""Remove passages that earlier documents already hold, by relative Lempel-Ziv parsing.

Each text is cut into overlapping reference blocks at places its own words
choose: a run of windows whose smallest word-group hash, the anchor, is the
same.  Equal passages therefore have equal blocks, wherever they stand.  All
blocks are indexed.  A text is then parsed against the index: blocks that an
earlier document holds join into long factors, and at the ends of factors,
where a block is only partly shared, its windows are compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rotolake.llm import arrow_text
from rotolake.llm.grouping import with_group_values
from rotolake.llm.workers import map_batches
from rotolake.session import checkpoint_root

WINDOW_WORDS = 50
ANCHOR_WORDS = 12
_NO_ID = (1 << 63) - 1


def without_repeats(docs: DataFrame, text: str = "text", id_column: str = "doc_id",
                    window: int = WINDOW_WORDS) -> DataFrame:
    """Every row's text without the passages of smaller document ids.

    A word goes if a window of ``window`` consecutive words covers it that also
    starts in a document with a smaller id.  Words are separated by ASCII white
    space.  Returns the id, ``n_words``, ``n_removed`` and ``kept_text``, the
    remaining words joined by one space.  Texts are judged as they come in, not
    by what is left of others.  A null text has no words, a null id counts as
    the largest, and rows that repeat an id never remove each other's words.
    Other columns are not read.
    """
    checkpoint_root(docs.sparkSession)
    rows = docs.select(F.coalesce(F.col(id_column), F.lit(_NO_ID)).alias("doc"), F.hash(text).alias("version"),
                       F.coalesce(F.col(text), F.lit("")).alias("text"))
    keys = ["doc", "version"]
    total = docs.count() * 20
    found = map_batches(rows, lambda batches: _blocks(batches, window),
                        "doc bigint, version int, anchor bigint, block bigint, start int, windows int")
    shared = with_group_values(
        found, "anchor", {"first": F.min("doc"), "last": F.max("doc"), "low": F.min("block"), "high": F.max("block")},
        total, F.xxhash64("doc", "start")).where("first < last").select(
        *keys, F.struct("anchor", "block").alias("context"), "start", "windows",
        (F.col("low") != F.col("high")).alias("varied"))
    indexed = with_group_values(
        shared.checkpoint(), "context", {"first": F.min("doc")}, total,
        F.struct(F.xxhash64("doc", "start").alias("anchor"), F.xxhash64("start", "doc").alias("block"))).checkpoint()
    factors = indexed.where("first < doc").select(*keys, "start", "windows")

    ends = indexed.where("first = doc and varied").groupBy(*keys).agg(
        F.collect_list(F.struct("start", "windows")).alias("spans"))
    # Not stored: the texts dealt out by document here serve the last join as well.
    windows = map_batches(rows.join(ends, keys).select(*keys, "text", "spans"),
                          lambda batches: _windows(batches, window),
                          "doc bigint, version int, place int, window binary")
    partly = with_group_values(windows, "window", {"first": F.min("doc")}, total,
                               F.concat(F.col("doc").cast("string"), F.lit(" "), F.col("place").cast("string"))
                               .cast("binary")) \
        .where("first < doc").select(*keys, F.col("place").alias("start"), F.lit(1).alias("windows"))
    spans = factors.unionByName(partly).groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct("start", "windows"))).alias("spans"))
    kept = map_batches(rows.join(spans, keys, "left").select("doc", F.col("text").cast("binary").alias("text"), "spans"),
                       lambda batches: _kept(batches, window),
                       "doc bigint, n_words bigint, n_removed bigint, kept binary")
    return kept.select(F.when(F.col("doc") != _NO_ID, F.col("doc")).alias(id_column), "n_words", "n_removed", F.col("kept").cast("string").alias("kept_text"))


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbours."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[:len(values) - (width - reach)], values[width - reach:]) if width > reach else values


def _blocks(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in arrow_text.row_slices(batch, 2):
            words = arrow_text.words(part.column(2), arrow_text.NOT_SPACE)
            count = len(words.hash)
            if count < window:
                continue
            places = np.arange(count - ANCHOR_WORDS + 1)
            anchors = _smallest(arrow_text.spans_hash(words.hash, places, places + ANCHOR_WORDS),
                                window - ANCHOR_WORDS + 1)
            row = np.repeat(np.arange(part.num_rows), np.diff(words.first))
            whole = np.arange(len(anchors)) + window <= words.first[1:][row[:len(anchors)]]
            new = np.ones(len(anchors), bool)
            new[1:] = (anchors[1:] != anchors[:-1]) | (row[1:len(anchors)] != row[:len(anchors) - 1]) \
                | (whole[1:] != whole[:-1])
            start = np.flatnonzero(new)
            end = np.append(start[1:], len(anchors))
            start, end = start[whole[start]], end[whole[start]]
            taken = part.select([0, 1]).take(pa.array(row[start]))
            yield pa.RecordBatch.from_arrays(
                [*taken.columns, pa.array(anchors[start].view(np.int64)),
                 pa.array(arrow_text.spans_hash(words.hash, start, end - 1 + window).view(np.int64)),
                 pa.array((start - words.first[row[start]]).astype(np.int32)), pa.array((end - start).astype(np.int32))],
                ["doc", "version", "anchor", "block", "start", "windows"])


def _windows(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in arrow_text.row_slices(batch, 2):
            words = arrow_text.words(part.column(2), arrow_text.NOT_SPACE)
            lists = part.column(3)
            spans = lists.flatten()
            row = np.repeat(np.arange(part.num_rows), np.diff(lists.offsets.to_numpy()))
            length = spans.field("windows").to_numpy()
            first = np.repeat(spans.field("start").to_numpy() - np.cumsum(length) + length, length)
            row, place = np.repeat(row, length), first + np.arange(length.sum())
            start = words.first[row] + place
            both = np.stack([arrow_text.spans_hash(values, start, start + window)
                             for values in (words.hash, arrow_text.mixed(words.hash + np.uint64(1)))], axis=1)
            names = pa.FixedSizeBinaryArray.from_buffers(pa.binary(16), len(both), [None, pa.py_buffer(both.tobytes())])
            yield pa.RecordBatch.from_arrays(
                [*part.select([0, 1]).take(pa.array(row)).columns, pa.array(place.astype(np.int32)),
                 names.cast(pa.binary())], ["doc", "version", "place", "window"])


def _kept(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in arrow_text.row_slices(batch, 1):
            counts, removed, kept = [], [], []
            for text, spans in zip(part.column(1).to_pylist(), part.column(2).to_pylist()):
                words = text.split()
                left, at = [], 0
                for span in spans or ():
                    left += words[at:span["start"]]
                    at = max(at, span["start"] + span["windows"] - 1 + window)
                left += words[at:]
                counts.append(len(words))
                removed.append(len(words) - len(left))
                kept.append(b" ".join(left))
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary())],
                ["doc", "n_words", "n_removed", "kept"])

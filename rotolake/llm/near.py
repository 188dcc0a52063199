"""Near-duplicate texts: weighted MinHash over TF-IDF word shingles.

Improved consistent weighted sampling gives each text a signature whose entries
agree between two texts with the probability of their weighted Jaccard
similarity.  Texts that agree in all entries of a band are compared in full,
and connected texts form a group.

A group never becomes a list of all its pairs.  Only small buckets are compared
pair by pair.  In a larger bucket every text is compared with the one that meets
most others, which settles groups of copies of one text.  Texts unlike it are
then compared with all others of the bucket that can be similar to them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rotolake.llm import arrow_text
from rotolake.llm.grouping import with_group_values
from rotolake.llm.workers import map_batches
from rotolake.operators.components import connected_components
from rotolake.session import checkpoint_root

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 12, 4
#: Buckets up to this size are compared pair by pair.
SMALL_BUCKET = 5
#: Document frequencies are counted in this many hashed buckets, so the table of them has a fixed size.
FREQUENCY_BUCKETS = 1 << 18
#: The rarest shingle weighs this much more than one found in every text.  A small
#: value keeps the similarity near that of the texts, also in large groups of copies,
#: whose shared shingles are frequent.
RARITY = 0.2

_STEPS = 1 << 16
_GRID = np.geomspace(1e-4, 40, 200_000)
#: Quantiles of the Gamma(2, 1) distribution.
_GAMMA = np.interp((np.arange(_STEPS) + 0.5) / _STEPS, 1 - np.exp(-_GRID) * (1 + _GRID), _GRID).astype(np.float32)
_LOG_GAMMA = np.log(_GAMMA)
_ODD = np.random.default_rng(5).integers(1, 1 << 62, 4096, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def near_duplicates(docs: DataFrame, text: str = "text", id_column: str = "doc_id",
                    similarity: float = SIMILARITY) -> DataFrame:
    """The group of every row: its id, ``class_id``, ``class_size`` and ``kept``.

    Two texts are linked if their weighted Jaccard similarity reaches
    ``similarity``; groups are connected texts.  ``class_id`` is the group's
    smallest id, whose row is the one kept.  Words are runs of letters and
    digits in small letters; texts of fewer than five words have one shingle.
    Null texts and texts without words are each a group of their own.  Null ids
    are smallest, and of repeated rows one is kept.  Other columns are not read.
    """
    checkpoint_root(docs.sparkSession)
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    rarity = _rarity(rows)
    signed = map_batches(rows, lambda batches: _signatures(batches, rarity),
                         f"id {kind}, name binary, bands array<bigint>").checkpoint() \
        .withColumn("row", F.monotonically_increasing_id())
    named = signed.where("name is not null")
    texts = named.groupBy("name").agg(F.min(F.struct("id", "row")).alias("one"), F.first("bands").alias("bands"))
    links = _links(texts, rows, rarity, similarity)
    groups = connected_components(links)
    grouped = named.join(groups, named.name == groups.v, "left") \
        .select("id", "row", F.coalesce("component", "name").alias("group"))
    alone = signed.where("name is null").select("id", "row", F.col("row").cast("string").cast("binary").alias("group"))
    counted = with_group_values(grouped.unionByName(alone), "group", {
        "first": F.min(F.struct("id", "row")), "size": F.count(F.lit(1))}, signed.count(),
        F.col("row").cast("string").cast("binary"))
    return counted.select(F.col("id").alias(id_column), F.col("first")["id"].alias("class_id"),
                          F.col("size").alias("class_size"), (F.col("row") == F.col("first")["row"]).alias("kept"))


def _links(texts: DataFrame, rows: DataFrame, rarity: np.ndarray, similarity: float) -> DataFrame:
    """Pairs ``src, dst`` of similar texts that connect every group."""
    total = texts.count()
    bands = texts.select("name", F.explode("bands").alias("bucket"))
    members = _shared(bands.select("name", "bucket"), total).checkpoint()
    wanted = members.select("name").distinct().join(texts, "name").select("name", F.col("one")["id"].alias("id"))
    candidates = _texts(rows, wanted).checkpoint()
    small = members.where(F.col("size") <= SMALL_BUCKET).groupBy("bucket") \
        .agg(F.sort_array(F.collect_set("name")).alias("names"))
    pairs = small.select(F.posexplode("names").alias("at", "src"), "names") \
        .select("src", F.explode(F.slice("names", F.col("at") + 2, F.lit(SMALL_BUCKET))).alias("dst"))
    large = members.where(F.col("size") > SMALL_BUCKET)
    if not large.limit(1).count():
        return _similar(pairs, candidates, rarity).where(F.col("share") >= similarity).select("src", "dst")
    reach = members.groupBy("name").agg(F.sum(F.log2("size")).alias("reach"))
    central = with_group_values(large.join(reach, "name"), "bucket", {"centre": F.max(F.struct("reach", "name"))}, total,
                                F.xxhash64("name", "bucket")).select(F.col("centre")["name"].alias("src"), F.col("name").alias("dst"))
    central = _similar(central.where("src != dst"), candidates, rarity).checkpoint()
    rest = _unsettled(central, candidates, rarity, similarity)
    return central.unionByName(_similar(pairs.unionByName(rest), candidates, rarity)) \
        .where(F.col("share") >= similarity).select("src", "dst")


def _unsettled(central: DataFrame, texts: DataFrame, rarity: np.ndarray, similarity: float) -> DataFrame:
    """Pairs of texts with one centre (``src``) that can be similar and are not connected through it.

    One of them at least is unlike the centre.  As one minus the similarity is
    a distance, the two differ little in their similarity to the centre.  And
    they share one of the rare shingles that each text begins with when its
    shingles are ordered by rarity: what follows weighs too little.
    """
    unlike = F.col("share") < similarity
    open_centres = central.where(unlike).select("src").distinct()
    compared = central.join(open_centres, "src", "left_semi")
    wanted = texts.join(compared.select(F.col("dst").alias("name")).distinct(), "name", "left_semi")
    rare = map_batches(wanted, lambda batches: _rare_shingles(batches, rarity, similarity), "dst binary, shingle bigint")
    listed = compared.join(rare, "dst").select("src", "shingle", "dst", "share").checkpoint()
    one = listed.where(unlike).select("src", "shingle", F.col("dst").alias("one"), F.col("share").alias("one_share"))
    return one.join(listed, ["src", "shingle"]).where(
        (F.abs(F.col("share") - F.col("one_share")) <= 1 - similarity + 1e-6)
        & ((F.col("share") >= similarity) | (F.col("one") < F.col("dst")))) \
        .select(F.least("one", "dst").alias("src"), F.greatest("one", "dst").alias("dst"))


def _rare_shingles(batches: Iterator[pa.RecordBatch], rarity: np.ndarray, similarity: float) -> Iterator[pa.RecordBatch]:
    """The rarest shingles of each text, of which similar texts share one."""
    for batch in batches:
        for part in arrow_text.row_slices(batch, 1):
            keys, weights = _shingles(arrow_text.words(part.column(1), arrow_text.LETTERS, lower=True), rarity)
            row = (keys >> np.uint64(48)).astype(np.int64)
            shingle = (keys & np.uint64((1 << 48) - 1)).astype(np.int64)
            order = np.lexsort((shingle, -rarity[shingle & (FREQUENCY_BUCKETS - 1)], row))
            weights, row, shingle = weights[order].astype(np.float64), row[order], shingle[order]
            total = np.bincount(row, weights, part.num_rows)
            before = np.cumsum(weights) - weights - (np.cumsum(total) - total)[row]
            first = before <= (1 - similarity) * total[row] + 1e-6
            yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(row[first])), pa.array(shingle[first])],
                                             ["dst", "shingle"])


def _shared(members: DataFrame, total: int) -> DataFrame:
    """Members of buckets that hold two texts or more, with the bucket's ``size``."""
    return with_group_values(members, "bucket", {"size": F.count(F.lit(1))}, total,
                             F.xxhash64("name", "bucket")).where("size > 1")


def _texts(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """One text for each wanted name, found by its id and told from others of that id by its name."""
    near = rows.join(wanted.withColumnRenamed("id", "one"), F.col("id").eqNullSafe(F.col("one"))).select("name", "text")

    def right(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in arrow_text.row_slices(batch, 1):
                names = _names(arrow_text.words(part.column(1), arrow_text.LETTERS, lower=True))
                yield part.filter(pa.array([a == b for a, b in zip(names, part.column(0).to_pylist())], pa.bool_()))

    return map_batches(near, right, "name binary, text string").dropDuplicates(["name"])


def _similar(pairs: DataFrame, texts: DataFrame, rarity: np.ndarray) -> DataFrame:
    """The pairs, each once, with the weighted Jaccard similarity (``share``) of their texts."""
    both = pairs.distinct().join(texts.select(F.col("name").alias("src"), F.col("text").alias("one")), "src") \
        .join(texts.select(F.col("name").alias("dst"), F.col("text").alias("other")), "dst") \
        .select("src", "dst", "one", "other")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for half in arrow_text.row_slices(batch, 2):
                for part in arrow_text.row_slices(half, 3):
                    a, wa = _shingles(arrow_text.words(part.column(2), arrow_text.LETTERS, lower=True), rarity)
                    b, wb = _shingles(arrow_text.words(part.column(3), arrow_text.LETTERS, lower=True), rarity)
                    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
                    total = [np.bincount((k >> np.uint64(48)).astype(np.int64), w, part.num_rows)
                             for k, w in ((a, wa), (b, wb), (a[i], np.minimum(wa[i], wb[j])))]
                    # Rounded, so that a similarity of exactly the least one counts.
                    share = np.round(total[2] / (total[0] + total[1] - total[2]), 9)
                    yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(share)], ["src", "dst", "share"])

    return map_batches(both, compare, "src binary, dst binary, share double")


def _names(words: arrow_text.Words) -> list[bytes | None]:
    """A name for each row's sequence of words; none without words."""
    data, first = words.hash.tobytes(), words.first.tolist()
    return [hashlib.blake2b(data[8 * a:8 * b], digest_size=16).digest() if b > a else None
            for a, b in zip(first, first[1:])]


def _shingles(words: arrow_text.Words, rarity: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles (row number in the high 16 bits, then hash), ascending, and their weights."""
    count = np.diff(words.first)
    length = np.minimum(count, SHINGLE_WORDS)
    each = np.where(count > 0, count - length + 1, 0)
    row = np.repeat(np.arange(len(count)), each)
    start = words.first[:-1][row] + np.arange(len(row)) - np.repeat(np.cumsum(each) - each, each)
    hashes = arrow_text.spans_hash(words.hash, start, start + length[row])
    keys, times = np.unique((row.astype(np.uint64) << np.uint64(48)) | (hashes >> np.uint64(16)), return_counts=True)
    if rarity is None:
        return keys, times
    return keys, (1 + np.log(times, dtype=np.float32)) * rarity[(keys & np.uint64(FREQUENCY_BUCKETS - 1)).astype(np.int64)]


def _rarity(rows: DataFrame) -> np.ndarray:
    """The inverse-document-frequency weight of every hashed bucket, from all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(FREQUENCY_BUCKETS, np.int64)
        texts = 0
        for batch in batches:
            for part in arrow_text.row_slices(batch, 0):
                keys, _ = _shingles(arrow_text.words(part.column(0), arrow_text.LETTERS, lower=True), None)
                seen += np.bincount((keys & np.uint64(FREQUENCY_BUCKETS - 1)).astype(np.int64), minlength=FREQUENCY_BUCKETS)
                texts += part.num_rows
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(used, -1)), pa.array(np.append(seen[used], texts))],
                                         ["bucket", "texts"])

    # One row for each bucket at most, however large the table is.
    counts = map_batches(rows.select("text"), count, "bucket bigint, texts bigint") \
        .groupBy("bucket").agg(F.sum("texts").alias("texts")).toPandas()
    texts = max(1, int(counts.loc[counts.bucket == -1, "texts"].sum()))
    counts = counts[counts.bucket >= 0]
    frequency = np.zeros(FREQUENCY_BUCKETS)
    frequency[counts.bucket.to_numpy()] = np.minimum(counts.texts.to_numpy(), texts)
    return (1 + RARITY * np.log((texts + 1) / (frequency + 1)) / np.log(texts + 1)).astype(np.float32)


def _signatures(batches: Iterator[pa.RecordBatch], rarity: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in arrow_text.row_slices(batch, 1, 1 << 19):
            words = arrow_text.words(part.column(1), arrow_text.LETTERS, lower=True)
            keys, weights = _shingles(words, rarity)
            names = _names(words)
            bands = _bands(keys, weights)
            filled = np.array([n is not None for n in names], bool)
            offsets = np.append(0, np.cumsum(filled * BANDS)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(names, pa.binary()),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(bands.ravel()))], ["id", "name", "bands"])


def _bands(keys: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """A hash for each band of each row that has shingles.

    Improved consistent weighted sampling: with ``r`` and ``c`` from Gamma(2, 1)
    and ``b`` uniform, all fixed by shingle and entry, a shingle of weight ``w``
    has ``t = floor(ln(w) / r + b)`` and the value ``ln(c) - r * (t - b + 1)``;
    the smallest value of the row is the entry.
    """
    if not len(keys):
        return np.zeros((0, BANDS), np.int64)
    row = keys >> np.uint64(48)
    first = np.flatnonzero(np.append(True, row[1:] != row[:-1]))
    hashes, log_weight = keys & np.uint64((1 << 48) - 1), np.log(weights, dtype=np.float32)
    low = np.uint64(_STEPS - 1)
    bands = np.zeros((len(first), BANDS), np.uint64)
    for entry in range(BANDS * ROWS):
        draw = arrow_text.mixed(hashes * _ODD[entry])
        r = _GAMMA[draw & low]
        b = ((draw >> np.uint64(16)) & low).astype(np.float32) / np.float32(_STEPS)
        t = np.floor(log_weight / r + b)
        value = _LOG_GAMMA[(draw >> np.uint64(32)) & low] - r * (t - b + 1)
        least = np.minimum.reduceat(value, first).view(np.uint32).astype(np.uint64)
        band = entry // ROWS
        bands[:, band] = arrow_text.mixed(bands[:, band] * _ODD[-1] + least + np.uint64(band + 1))
    return bands.view(np.int64)

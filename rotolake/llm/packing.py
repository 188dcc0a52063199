"""Pack tokenized documents into as few training sequences as possible.

Documents are encoded where they lie; only the lengths of their pieces travel.
Pieces that fill a sequence by themselves need no packing.  The others are
dealt out evenly to groups of bounded size, and each group is packed by
best fit and then improved by local search.  A group wastes part of one
sequence at most beyond what its lengths force, whatever the size of the table.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rotolake.llm import arrow_text, tokens
from rotolake.llm.workers import find_library, map_batches
from rotolake.session import checkpoint_root

PIECES_PER_GROUP = 50_000


def packed_sequences(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2, text: str = "text",
                     id_column: str = "doc_id", per_group: int = PIECES_PER_GROUP) -> DataFrame:
    """One row per piece of a document, with its sequence and its place there.

    A document is its text's ids and ``end_id``; a null text is empty.  Longer
    ones are cut into pieces of ``capacity``, the first of which may be
    shorter.  Returns the id, ``piece``, ``start``, ``length``, ``ids_crc32``
    (of the little-endian 32-bit ids), ``sequence_id`` and ``offset``.  Repeated
    rows are packed like others; other columns are not read.
    """
    checkpoint_root(docs.sparkSession)
    find_library(docs.sparkSession)
    pieces = _pieces(docs, tokenizer, capacity, end_id, text, id_column) \
        .checkpoint().withColumn("number", F.monotonically_increasing_id())
    whole = pieces.where(F.col("length") == capacity).select(
        "*", (-1 - F.col("number")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    rest = pieces.where(F.col("length") < capacity)
    groups = max(1, -(-rest.count() // per_group))
    dealt = rest.withColumn("deal", F.pmod(F.xxhash64("number"), F.lit(groups)).cast("int"))

    def pack_group(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("number")
        bins, offsets = pack(rows["length"].to_numpy(), capacity)
        return rows.drop_columns("deal").append_column(
            "sequence_id", pa.array(bins * groups + rows["deal"].to_numpy())).append_column("offset", pa.array(offsets))

    fitted = dealt.groupBy("deal").applyInArrow(pack_group, whole.schema)
    return whole.unionByName(fitted).drop("number").withColumnRenamed("id", id_column)


def _pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int, text: str, id_column: str) -> DataFrame:
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokens.encoder(tokenizer)
        for batch in batches:
            for part in arrow_text.row_slices(batch, 1):
                found = []
                for row, ids in enumerate(encoder.encode(t or "" for t in part.column(1).to_pylist())):
                    ids += end
                    count = len(ids) // 4
                    ends = range((count - 1) % capacity + 1, count + 1, capacity)
                    found += [(row, n, max(0, to - capacity) if n else 0, to, zlib.crc32(
                        ids[4 * (to - capacity) if n else 0:4 * to])) for n, to in enumerate(ends)]
                row, n, start, to, crc = np.array(found, np.int64).T
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(row)), pa.array(n, pa.int32()), pa.array(start),
                     pa.array(to - start), pa.array(crc)], ["id", "piece", "start", "length", "ids_crc32"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return map_batches(rows, cut, f"id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint")


def pack(lengths: Sequence[int], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin and the offset of each length, each at most ``capacity``."""
    lengths = np.asarray(lengths, np.int64)
    bins = _best_fit(lengths.tolist(), capacity)
    _improve(bins, lengths.tolist(), capacity)
    place, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for number, items in enumerate(filter(None, bins)):
        place[items] = number
        offset[items] = np.cumsum(lengths[items]) - lengths[items]
    return place, offset


def _best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Longest first, each into the fullest bin that still takes it."""
    bins: list[list[int]] = []
    by_room: dict[int, list[int]] = {}
    rooms = 0  # bit r is set if a bin has room r
    for item in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        length = lengths[item]
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms &= ~(1 << room)
        else:
            room, chosen = capacity, len(bins)
            bins.append([])
        bins[chosen].append(item)
        if left := room - length:
            by_room.setdefault(left, []).append(chosen)
            rooms |= 1 << left
    return bins


def _improve(bins: list[list[int]], lengths: list[int], capacity: int) -> None:
    """Fill underfull bins from emptier ones until nothing fits better.

    The fullest bin takes a document, swaps one of its own for a longer one, or
    swaps one for two, whichever fills it most.  Each step moves tokens from an
    emptier bin to a fuller one, so the sum of squared fills rises, the search
    ends, and the emptiest bins run dry.
    """
    fill = [sum(lengths[i] for i in b) for b in bins]
    open_bins = sorted((b for b in range(len(bins)) if fill[b] < capacity), key=lambda b: (-fill[b], b))
    home = {i: b for b in open_bins for i in bins[b]}
    pool: dict[int, dict[int, None]] = {}
    present = 0

    def add(item: int) -> None:
        nonlocal present
        pool.setdefault(lengths[item], {})[item] = None
        present |= 1 << lengths[item]

    def take(item: int) -> None:
        nonlocal present
        del pool[lengths[item]][item]
        if not pool[lengths[item]]:
            present &= ~(1 << lengths[item])

    def longest(limit: int) -> int:
        return (present & ((1 << (limit + 1)) - 1)).bit_length() - 1 if limit > 0 else 0

    def pair(limit: int) -> tuple[int, int]:
        best, rest = (0, 0), present
        while rest and sum(best) < limit:
            first = rest.bit_length() - 1
            rest ^= 1 << first
            if 2 * first <= sum(best):
                break
            second = longest(min(limit - first, first))
            if second == first and len(pool[first]) < 2:
                second = longest(first - 1)
            if second > 0 and first + second > sum(best):
                best = first, second
        return best

    for item in home:
        add(item)
    for target in open_bins:
        for item in bins[target]:
            take(item)
        while fill[target] < capacity and present:
            room = capacity - fill[target]
            choices = []
            for own in {0: None} | {lengths[i]: i for i in bins[target]}:
                one = longest(own + room)
                if one > own:
                    choices.append((one - own, own, (one,)))
            if max(choices, default=(0,))[0] < room:
                for own in {lengths[i] for i in bins[target]}:
                    two = pair(own + room)
                    if sum(two) > own and two[1] > 0:
                        choices.append((sum(two) - own, own, two))
            done = False
            for gain, own, wanted in sorted(choices, key=lambda c: (-c[0], len(c[2]), c[1])):
                items = [next(iter(pool[wanted[0]]))]
                if len(wanted) == 2:
                    items.append(next(i for i in pool[wanted[1]] if i != items[0]))
                source = home[items[0]]
                lost = sum(lengths[i] for i in items if home[i] == source)
                # A swap with two sources gives the bin's own document to the first of them.
                if fill[source] - lost + own > min(capacity, fill[target] + gain):
                    continue
                for item in items:
                    take(item)
                    bins[home[item]].remove(item)
                    fill[home[item]] -= lengths[item]
                    bins[target].append(item)
                    home[item] = target
                if own:
                    back = next(i for i in bins[target] if lengths[i] == own and i not in items)
                    bins[target].remove(back)
                    bins[source].append(back)
                    fill[source] += own
                    home[back] = source
                    add(back)
                fill[target] += gain
                done = True
                break
            if not done:
                break

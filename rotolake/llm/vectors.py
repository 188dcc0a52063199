"""Near-duplicate vectors, found with navigable small-world graphs.

Vectors are dealt into shards, and each shard builds a graph of its own: every
vector is joined to a few near and diverse others, and a small part of them
forms a coarser graph above, again and again.  A search starts at the top and
keeps a beam of the nearest vectors met so far.  Before a shard answers, an audit
compares its searches with exact ones and widens the beam until they agree.

Every vector queries its own shard and half of the others; the other half query
it, so each pair of vectors has one search.  What a shard finds stays there as
counts and as one link per vector to those it belongs with, so that a large group
of near copies is never written out as pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rotolake.llm.grouping import HOT_SHARE, with_group_values
from rotolake.llm.workers import map_batches
from rotolake.operators.components import connected_components
from rotolake.session import checkpoint_root

SIMILARITY = 0.95
#: Vectors in a shard at most, on average, and shards at least (an odd number).
SHARD_VECTORS, LEAST_SHARDS = 100_000, 13
#: Neighbours in the coarser graphs; the finest has twice as many.  Each graph is this many times smaller than the one below.
NEIGHBOURS, COARSER = 12, 16
#: Width of the beam while a graph is built, and the narrowest one to answer with.
BUILD_BEAM, LEAST_BEAM = 32, 16
#: Searches in an audit, and the share of links that they must find.
AUDITED, AUDITED_RECALL = 256, 0.99
#: Queries that are searched together.
QUERIES = 256
#: Single precision may place a link this much too low.
_ROUNDING = 1e-4


def linked_vectors(vectors: DataFrame, similarity: float = SIMILARITY, vector: str = "embedding",
                   id_column: str = "vec_id") -> DataFrame:
    """The links of every vector: its id, ``n_links``, ``component_id`` and ``kept``.

    Two vectors are linked if their cosine, in double precision, is at least
    ``similarity`` and a search found them; no link is below it.  ``component_id``
    is the smallest id that links lead to, and only its row is ``kept``.

    Vectors that are null, empty or zero, or hold null or non-finite components,
    link with nothing.  Shorter vectors count as filled up with zeros.  Equal
    vectors are searched once and all linked.  Rows without an id are left out;
    rows that share an id share its links.  Other columns are not read.
    """
    checkpoint_root(vectors.sparkSession)
    rows = vectors.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).alias("id"), F.col(vector).cast("array<double>").alias("vector")) \
        .withColumn("usable", F.coalesce(
            F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
            & F.exists("vector", lambda x: x != 0), F.lit(False)))
    content = F.md5(F.concat_ws(",", F.transform("vector", lambda x: x.cast("string"))))
    total = rows.count()
    classes = with_group_values(
        rows.where("usable").withColumn("content", content), "content",
        {"first": F.min("id"), "copies": F.count(F.lit(1))}, total, F.col("id").cast("string")).checkpoint()
    distinct = classes.where("id = first").dropDuplicates(["content"]).select("id", "copies", "vector")
    pairs = _search(distinct, similarity).checkpoint()
    counts = pairs.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(pairs.select(F.col("id").alias("src"), F.col("other").alias("dst")))
    found = classes.select(F.col("first").alias("rep"), "copies").distinct() \
        .join(counts.withColumnRenamed("id", "rep"), "rep", "left") \
        .join(groups.withColumnRenamed("v", "rep"), "rep", "left") \
        .select("rep", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("component", "rep").alias("component"), (F.col("copies") > max(1000, total * HOT_SHARE)).alias("hot"))
    # Vectors with very many copies, at most a thousand, go to every task.
    told = classes.select("id", "first") \
        .join(F.broadcast(found.where("hot").select(F.col("rep").alias("first"), F.struct("n_links", "component").alias("often"))),
              "first", "left") \
        .withColumn("rep", F.when(F.col("often").isNull(), F.col("first"))) \
        .join(found.where("not hot").select("rep", F.struct("n_links", "component").alias("once")), "rep", "left") \
        .select("id", F.coalesce("often", "once").alias("found"))
    alone = rows.where("not usable").select(
        "id", F.struct(F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component")).alias("found"))
    return told.unionByName(alone).select(
        F.col("id").alias(id_column), F.col("found")["n_links"].alias("n_links"),
        F.col("found")["component"].alias("component_id"), (F.col("id") == F.col("found")["component"]).alias("kept"))


def _search(distinct: DataFrame, similarity: float) -> DataFrame:
    """For vectors with links: how many rows they link to, and one vector each (``other``) that keeps groups connected."""
    size = distinct.agg(F.count(F.lit(1)).alias("n"), F.max(F.size("vector")).alias("width")).first()
    shards = max(LEAST_SHARDS, 2 * (size.n // (2 * SHARD_VECTORS)) + 1)
    # In a ring of an odd number of shards, each pair of them meets once if every one visits the half after it.
    dealt = distinct.withColumn("own", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")) \
        .withColumn("step", F.explode(F.sequence(F.lit(0), F.lit(shards // 2)))) \
        .select(((F.col("own") + F.col("step")) % shards).alias("shard"), (F.col("step") > 0).alias("visits"),
                "id", "copies", "vector")
    kind = distinct.schema["id"].dataType.simpleString()
    return map_batches(dealt.repartition(4 * shards, "shard").sortWithinPartitions("shard", "visits", "id"),
                       lambda batches: _shard_links(batches, size.width or 1, similarity),
                       f"id {kind}, links bigint, other {kind}")


def _shard_links(batches: Iterator[pa.RecordBatch], width: int, similarity: float) -> Iterator[pa.RecordBatch]:
    """Shard by shard: first its own vectors, which make the graph, then those that visit it."""
    now, own, shard = None, [], None
    for batch in batches:
        key = batch.column(0).to_numpy().astype(np.int64) * 2 + batch.column(1).to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero(np.diff(key, prepend=key[:1] - 1, append=key[-1:] + 1)) if len(key) else []
        for start, end in zip(cuts, cuts[1:]):
            part = batch.slice(start, end - start)
            if key[start] // 2 != now:
                if now is not None:
                    yield from (shard or Shard(own, width, similarity)).found()
                now, own, shard = key[start] // 2, [], None
            if key[start] % 2 == 0:
                own.append(part)
            else:
                shard = shard or Shard(own, width, similarity)
                yield from shard.visited(part)
    if now is not None:
        yield from (shard or Shard(own, width, similarity)).found()


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Unit vectors in double precision, shorter ones filled up with zeros."""
    length = np.diff(column.offsets.to_numpy())
    filled = np.zeros((len(column), width))
    filled[np.arange(width) < length[:, None]] = column.flatten().to_numpy()
    filled /= np.abs(filled).max(1, keepdims=True)  # else squares of very large or small components are lost
    return filled / np.linalg.norm(filled, axis=1, keepdims=True)


class Shard:
    """The vectors of one shard, their graph, and what has been found about them."""

    def __init__(self, own: list[pa.RecordBatch], width: int, similarity: float):
        self.similarity = similarity
        self.width = width
        table = pa.Table.from_batches(own).combine_chunks() if own else None
        size = table.num_rows if own else 0
        order = np.random.default_rng(size).permutation(size)
        self.ids = table["id"].combine_chunks().take(pa.array(order)) if own else None
        self.copies = table["copies"].to_numpy()[order] if own else np.zeros(0, np.int64)
        self.exact = _matrix(table["vector"].combine_chunks(), width)[order] if own else np.zeros((0, width))
        self.links, self.group = np.zeros(size, np.int64), np.arange(size)
        self.graph = Graph(self.exact.astype(np.float32))
        self.beam = self.graph.audited_beam(similarity)
        for at in range(0, size, QUERIES):
            query, hit = self._links(self.exact[at:at + QUERIES])
            query, hit = (x[query + at > hit] for x in (query, hit))
            self._add(query + at, hit, self.copies)
            np.add.at(self.links, query + at, self.copies[hit])
            self._join(query + at, hit)

    def _links(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        query, hit = self.graph.near(queries.astype(np.float32), self.similarity - _ROUNDING, self.beam)
        right = np.concatenate([np.einsum("ij,ij->i", queries[query[i:i + 10_000]], self.exact[hit[i:i + 10_000]])
                                for i in range(0, len(query), 10_000)] or [np.zeros(0)]) >= self.similarity
        return query[right], hit[right]

    def _add(self, query: np.ndarray, hit: np.ndarray, copies: np.ndarray) -> None:
        np.add.at(self.links, hit, copies[query])

    def _join(self, a: np.ndarray, b: np.ndarray) -> None:
        """Put both ends of each link into one group, named by its first vector."""
        while len(a):
            a, b = self.group[a], self.group[b]
            apart = a != b
            a, b = np.minimum(a, b)[apart], np.maximum(a, b)[apart]
            np.minimum.at(self.group, b, a)
            while True:
                above = self.group[self.group]
                if (above == self.group).all():
                    break
                self.group = above

    def visited(self, visitors: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Search for vectors of other shards, and report those that have links here."""
        for at in range(0, visitors.num_rows if len(self.links) else 0, QUERIES):
            part = visitors.slice(at, QUERIES)
            copies = part.column(3).to_numpy()
            query, hit = self._links(_matrix(part.column(4), self.width))
            if not len(query):
                continue
            self._add(query, hit, copies)
            order = np.argsort(query, kind="stable")
            query, hit = query[order], hit[order]
            start = np.flatnonzero(np.diff(query, prepend=-1))
            self._join(np.repeat(hit[start], np.diff(start, append=len(query))), hit)
            yield _found(part.column(2).take(pa.array(query[start])), np.add.reduceat(self.copies[hit], start),
                         self.ids.take(pa.array(hit[start])))

    def found(self) -> Iterator[pa.RecordBatch]:
        """The links of the shard's own vectors."""
        some = np.flatnonzero(self.links)
        if len(some):
            yield _found(self.ids.take(pa.array(some)), self.links[some], self.ids.take(pa.array(self.group[some])))


def _found(ids: pa.Array, links: np.ndarray, other: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([ids, pa.array(links), other], ["id", "links", "other"])


class Graph:
    """A hierarchical navigable small-world graph of unit vectors in random order.

    The first vectors are in all graphs, the last in the finest one only.
    """

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.levels: list[np.ndarray] = []  # from the coarsest: each vector's neighbours, -1 where there are fewer
        sizes = [len(vectors)]
        while sizes[-1] > COARSER * COARSER:
            sizes.append(sizes[-1] // COARSER)
        for size in reversed(sizes):
            self._build(size, NEIGHBOURS * (2 if size == len(vectors) else 1))

    def _build(self, size: int, neighbours: int) -> None:
        """Add the graph of the first ``size`` vectors, in steps that at most double it."""
        level = np.full((size, neighbours), -1, np.int32)
        done = 0
        while done < size:
            new = np.arange(done, min(size, max(64, 2 * done), done + 2 * QUERIES))
            vectors = self.vectors[new]
            among = vectors @ vectors.T
            np.fill_diagonal(among, -2)
            near = np.argsort(-among, 1)[:, :neighbours]
            met = np.where(np.take_along_axis(among, near, 1) > -2, near + done, -1)
            if done:
                entry = self._descend(vectors, done)
                met = np.hstack([self._beam(vectors, level, entry, BUILD_BEAM)[0], met])
            level[new] = self._diverse(new, met, neighbours)
            source, slot = np.nonzero(level[new] >= 0)
            self._link_back(level, level[new][source, slot], new[source])
            done = int(new[-1]) + 1
        self.levels.append(level)

    def _link_back(self, level: np.ndarray, to: np.ndarray, source: np.ndarray) -> None:
        """Let neighbours know the vectors that chose them; where there are too many, the nearest diverse ones stay."""
        order = np.lexsort((-np.einsum("ij,ij->i", self.vectors[to], self.vectors[source]), to))
        to, source = to[order], source[order]
        start = np.flatnonzero(np.diff(to, prepend=-1))
        place = np.arange(len(to)) - np.repeat(start, np.diff(start, append=len(to)))
        kept = place < level.shape[1]
        offered = np.full((len(start), level.shape[1]), -1, np.int64)
        offered[np.repeat(np.arange(len(start)), np.diff(start, append=len(to)))[kept], place[kept]] = source[kept]
        offered = offered[:, :max(1, int(place[kept].max(initial=0)) + 1)]
        for at in range(0, len(start), 2 * QUERIES):
            node = to[start[at:at + 2 * QUERIES]]
            level[node] = self._diverse(node, np.hstack([level[node], offered[at:at + 2 * QUERIES]]), level.shape[1])

    def _diverse(self, nodes: np.ndarray, met: np.ndarray, count: int) -> np.ndarray:
        """Up to ``count`` of the vectors met: first those nearer to the node than to any chosen one, then the nearest."""
        met = np.sort(met, 1)
        met[:, 1:][met[:, 1:] == met[:, :-1]] = -1
        met[met == nodes[:, None]] = -1
        near = np.einsum("qkd,qd->qk", self.vectors[met], self.vectors[nodes])
        near[met < 0] = -2
        order = np.argsort(-near, 1)[:, :BUILD_BEAM + count]
        met, near = np.take_along_axis(met, order, 1), np.take_along_axis(near, order, 1)
        some = self.vectors[met]
        among = some @ some.transpose(0, 2, 1)
        chosen = np.zeros(met.shape, bool)
        for k in range(met.shape[1]):
            nearer = np.where(chosen, among[:, k], -2).max(1)
            chosen[:, k] = (nearer < near[:, k]) & (met[:, k] >= 0)
        first = np.argsort(~chosen, 1, kind="stable")[:, :count]
        picked = np.take_along_axis(met, first, 1)
        return np.pad(picked, ((0, 0), (0, count - picked.shape[1])), constant_values=-1)

    def _descend(self, queries: np.ndarray, known: int) -> np.ndarray:
        """Where to enter the next graph, of which ``known`` vectors are linked yet: the nearest of the coarser graphs."""
        entry = np.zeros((len(queries), 1), np.int64)
        for level in self.levels:
            entry = self._beam(queries, level, entry, 4)[0]
        return np.where(entry < known, entry, -1) if (entry[:, 0] < known).all() else np.zeros((len(queries), 1), np.int64)

    def _beam(self, queries: np.ndarray, level: np.ndarray, entry: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The nearest vectors met from ``entry`` on, nearest first, and their cosines; -1 where there are fewer."""
        count = len(queries)
        beam = np.full((count, width), -1, np.int64)
        near = np.full((count, width), -2, np.float32)
        seen = np.zeros((count, len(level) + 1), bool)
        seen[:, -1] = True  # what -1 points to
        opened = np.ones((count, width), bool)
        live, fresh = np.arange(count), entry
        while True:
            fresh = np.sort(fresh, 1)
            fresh[:, 1:][fresh[:, 1:] == fresh[:, :-1]] = -1
            fresh[seen[live[:, None], fresh]] = -1
            seen[live[:, None], fresh] = True
            cosine = np.einsum("qkd,qd->qk", self.vectors[fresh], queries[live])
            cosine[fresh < 0] = -2
            all_near = np.hstack([near[live], cosine])
            order = np.argsort(-all_near, 1)[:, :width]
            near[live] = np.take_along_axis(all_near, order, 1)
            beam[live] = np.take_along_axis(np.hstack([beam[live], fresh]), order, 1)
            opened[live] = np.take_along_axis(np.hstack([opened[live], fresh < 0]), order, 1)
            live = live[~opened[live].all(1)]
            if not len(live):
                break
            # The nearest few that have not been opened yet.
            slot = np.argsort(opened[live], 1, kind="stable")[:, :4]
            chosen = np.where(np.take_along_axis(opened[live], slot, 1), -1, np.take_along_axis(beam[live], slot, 1))
            opened[live[:, None], slot] = True
            fresh = np.where(chosen[:, :, None] < 0, -1, level[chosen]).reshape(len(live), -1).astype(np.int64)
        return beam, near

    def near(self, queries: np.ndarray, similarity: float, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a query's and a vector's number with at least this cosine.

        Where a beam is full of such vectors, a wider one follows; one nearly as
        wide as the graph gives way to comparing all vectors.
        """
        left, found = np.arange(len(queries)), []
        while len(left) and 8 * beam < len(self.vectors):
            entry = np.zeros((len(left), 1), np.int64)
            for level in self.levels[:-1]:
                entry = self._beam(queries[left], level, entry, 4)[0]
            met, cosine = self._beam(queries[left], self.levels[-1], entry, beam)
            full = cosine[:, -1] >= similarity
            row, slot = np.nonzero((cosine >= similarity) & ~full[:, None])
            found.append((left[row], met[row, slot]))
            left, beam = left[full], 2 * beam
        for at in range(0, len(self.vectors) if len(left) else 0, 1 << 14):
            row, hit = np.nonzero(queries[left] @ self.vectors[at:at + (1 << 14)].T >= similarity)
            found.append((left[row], hit + at))
        return tuple(np.concatenate([f[k] for f in found] or [np.zeros(0, np.int64)]) for k in (0, 1))

    def audited_beam(self, similarity: float) -> int:
        """The narrowest beam with which searches from just within the limit find what is there."""
        draw = np.random.default_rng(1)
        size, width = self.vectors.shape
        beam = LEAST_BEAM
        if not size:
            return beam
        sample = self.vectors[draw.permutation(size)[:AUDITED]]
        aside = draw.normal(size=sample.shape)
        aside -= (aside * sample).sum(1, keepdims=True) * sample
        aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
        cosine = similarity + 0.1 * (1 - similarity)
        queries = (cosine * sample + np.sqrt(1 - cosine ** 2) * aside).astype(np.float32)
        true = np.bincount(self.near(queries, similarity, size)[0], minlength=len(queries))
        while 8 * beam < size:
            found = np.bincount(self.near(queries, similarity, beam)[0], minlength=len(queries))
            if (found / np.maximum(true, 1)).mean() >= AUDITED_RECALL:
                break
            beam *= 2
        return beam

"""Benchmark passages in training texts, found with spaced seeds.

A seed is a hash of a few words under a fixed mask; words at the mask's gaps
do not matter, so a seed still matches where such a word was replaced.  Seeds
of the benchmark go to every task.  Where a seed of a text meets one of them,
the words around it are compared, and enough equal words make a finding.
Items too short for that are cut into pieces, of which one at least is whole in
every passage with enough equal words; the pieces' hashes serve as seeds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: 1: the word counts, 0: it does not.  All masks span the same number of words.  Wherever
#: two of 13 words were replaced, one of these masks fits somewhere between them.
MASKS = ("11110011", "11101101", "01011111")
#: Of this many aligned words around a seed (all, in a shorter passage), this share must be equal.
COMPARED, LEAST_EQUAL = 13, 0.8
#: Benchmark seeds held by a task at once; a larger benchmark is searched in several blocks.
SEEDS_AT_ONCE = 500_000
_GAP = r"[^\p{L}\p{N}]+"


def contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text", id_column: str = "doc_id",
                 item_text: str = "text", item_id: str = "item_id") -> DataFrame:
    """Documents that hold a passage of the benchmark: one row per document id and item.

    ``equal_words`` is the number of equal words among those compared.  Words
    are runs of letters and digits in small letters.  Items of fewer than eight
    words must stand in the text unchanged.  Null and empty texts and items
    match nothing.  Repeated rows give one finding; other columns are not read.
    """
    items = benchmark.select(F.col(item_id).alias("item"), _words(F.col(item_text)).alias("item_words")) \
        .distinct()
    pieces = _pieces(items.where(F.size("item_words").between(1, COMPARED - 1)))
    lengths = sorted(r.length for r in pieces.select("length").distinct().collect())
    # A seed carries only the words that may be compared around it, so its size does not grow with its item's.
    seeds = _seeds(items.where(F.size("item_words") >= COMPARED), "item_words", [], "item", "item_words") \
        .unionByName(pieces.drop("length")).select(
            "seed", "item", F.size("item_words").alias("item_size"), F.col("place").alias("item_place"),
            _around("item_words").alias("item_near")).distinct()
    count = seeds.count()
    blocks = max(1, -(-count // SEEDS_AT_ONCE))
    words = docs.select(F.col(id_column).alias("id"), _words(F.col(text)).alias("words"))
    places = _seeds(words, "words", lengths, "id", "words")
    found = None
    for block in range(blocks):
        some = seeds.where(F.pmod(F.col("seed"), F.lit(blocks)) == block) if blocks > 1 else seeds
        # Only the words near a hit leave the join: long texts are never copied per place.
        hits = places.join(F.broadcast(some), "seed").select(
            "id", "item", "item_size", "item_place", "item_near", F.least("place", F.lit(COMPARED)).alias("before"),
            _around("words").alias("near"))
        hits = hits.select("id", "item", F.explode(_enough_equal_words()).alias("equal"))
        found = hits if found is None else found.unionByName(hits)
    return found.groupBy("id", "item").agg(F.max("equal").alias("equal_words")) \
        .select(F.col("id").alias(id_column), F.col("item").alias(item_id), "equal_words")


def _words(text: Column) -> Column:
    """A hash for each word, so that long words take no more room than short ones."""
    return F.transform(F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), _GAP), lambda w: w != ""), lambda w: F.xxhash64(w))


def _around(words: str) -> Column:
    """The words from ``COMPARED`` before a place on that a comparison there can reach."""
    return F.slice(words, F.greatest(F.col("place") - COMPARED, F.lit(0)) + 1, F.lit(2 * COMPARED + len(MASKS[0])))


def _seeds(rows: DataFrame, words: str, lengths: list[int], *kept: str) -> DataFrame:
    """A row per place and mask, the hash of the words that the mask keeps, and per place and piece length."""
    last = F.size(words) - min([len(MASKS[0]), *lengths])
    placed = rows.select(*kept, F.explode(
        F.when(last >= 0, F.sequence(F.lit(0), F.greatest(last, F.lit(0))))).alias("place"))
    hashes = [F.xxhash64(F.lit(number), *[F.get(F.col(words), F.col("place") + i)
                                          for i, used in enumerate(mask) if used == "1"])
              for number, mask in enumerate(MASKS)]
    hashes += [F.xxhash64(F.slice(words, F.col("place") + 1, F.lit(length))) for length in lengths]
    return placed.select(*kept, "place", F.explode(F.array(*hashes)).alias("seed"))


def _least_equal(size: Column, length: Column) -> Column:
    """How many of ``length`` words must be equal for an item of ``size`` words."""
    return F.when(size < len(MASKS[0]), length).otherwise(F.ceil(length * LEAST_EQUAL).cast("int"))


def _pieces(items: DataFrame) -> DataFrame:
    """Each item cut into one piece more than it may have replaced words."""
    size = F.size("item_words")
    cut = items.withColumn("count", size - _least_equal(size, size) + 1) \
        .select("*", F.explode(F.sequence(F.lit(0), F.col("count") - 1)).alias("piece"))
    start, end = (F.floor((F.col("piece") + i) * size / F.col("count")).cast("int") for i in (0, 1))
    return cut.select("item", "item_words", start.alias("place"), (end - start).alias("length"),
                      F.xxhash64(F.slice("item_words", start + 1, end - start)).alias("seed"))


def _enough_equal_words() -> Column:
    """The most equal words in any stretch of ``COMPARED`` words that holds the seed, if enough."""
    length = F.least(F.col("item_size"), F.lit(COMPARED))
    last = F.least(F.col("item_place"), F.col("item_size") - length)
    first = F.least(last, F.greatest(F.lit(0), F.col("item_place") + len(MASKS[0]) - length))
    shift = F.col("before") - F.col("item_place")
    item_start = F.greatest(F.col("item_place") - COMPARED, F.lit(0))

    def equal(start: Column) -> Column:
        return F.size(F.filter(F.sequence(start, start + length - 1), lambda i: F.coalesce(
            (i + shift >= 0) & (F.get(F.col("item_near"), i - item_start) == F.get(F.col("near"), i + shift)), F.lit(False))))

    counts = F.array(F.array_max(F.transform(F.sequence(first, last), equal)))
    return F.filter(counts, lambda n: n >= _least_equal(F.col("item_size"), length))

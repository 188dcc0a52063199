"""Label the language of every word, and of texts by their words.

A linear-chain conditional random field scores each word by its letters (the
word itself, its n-grams, beginning and end) and each step from one word's
language to the next.  Forward-backward then gives every word's chances in
its context, so texts that switch language are labelled word by word.

The chances are among the model's languages only.  Whether a text is in one of
them at all shows in its n-grams: other languages have many that training never
saw.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rotolake.llm import arrow_text
from rotolake.llm.workers import map_batches

#: Most labelled documents of one language that the model is fitted to.
DOCUMENTS_PER_LANGUAGE = 200
FEATURES = 1 << 18
#: Words of a link.  The links of a text are worked on side by side and hand their ends on, as one chain.
LINK_WORDS = 64
EPOCHS, RATE = 25, 0.5
UNKNOWN = "und"
#: This many familiar words are added to each text, so that a few new words in a short one say little.
FAMILIAR_WORDS = 40
#: A text is foreign if it has this many times the unseen n-grams of any labelled text held out from training.
FOREIGN_TIMES = 1.5
_SALT = np.random.default_rng(11).integers(1, 1 << 62, 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class Model(NamedTuple):
    """Languages, feature weights (feature, language), step weights (from, to) and which features training saw."""

    languages: list[str]
    weights: np.ndarray
    steps: np.ndarray
    seen: np.ndarray


def label_languages(docs: DataFrame, model: Model, text: str = "text", id_column: str = "doc_id") -> DataFrame:
    """The id, ``language``, ``score``, ``shares`` and ``unseen`` of every row.

    ``shares`` has the expected share of words of each language, ``score`` is
    the largest of them and ``language`` its name.  ``unseen`` is the share of
    n-grams that training never saw (see ``foreign_from``).  A text that is null or has
    no letters is ``und`` with score 0, and so is every text if the model knows
    no language.  Repeated rows each give a row; other columns are not read.
    """
    rows = docs.select(F.col(id_column).alias("id"),
                       F.when(F.col(text).rlike(r"\p{L}"), F.col(text)).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return map_batches(rows, lambda batches: _label(batches, model),
                       f"id {kind}, language string, score double, shares array<double>, unseen double") \
        .withColumnRenamed("id", id_column)


def fit(docs: DataFrame, usable: Column, text: str = "text", language: str = "lang", id_column: str = "doc_id",
        per_language: int = DOCUMENTS_PER_LANGUAGE) -> Model:
    """A model of the ``usable`` documents that have a language.

    It learns from the whole texts of up to ``per_language`` documents of each
    language, chosen by a hash of their ids.
    """
    return train(_sample(docs, usable, text, language, id_column, per_language))


def foreign_from(docs: DataFrame, usable: Column, model: Model, text: str = "text", language: str = "lang") -> float:
    """The ``unseen`` share above which a text is in none of the model's languages.

    It comes from all ``usable`` documents in those languages, which must not be
    those the model was fitted to; without any, no text is above it.
    """
    def largest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in arrow_text.row_slices(batch, 0):
                words = arrow_text.words(part.column(0), arrow_text.LETTERS, lower=True)
                if len(words.hash):
                    _, word, feature, inverse = _features(part.column(0), words)
                    most = _unseen(model, part.column(0), words, word, feature, inverse).max()
                    yield pa.RecordBatch.from_arrays([pa.array([float(most)])], ["unseen"])

    known = docs.where(usable & F.col(language).isin(model.languages)).select(text)
    most = map_batches(known, largest, "unseen double").agg(F.max("unseen")).first()[0]
    return 1.0 if most is None else FOREIGN_TIMES * most


def _sample(docs: DataFrame, usable: Column, text: str, language: str, id_column: str,
            per_language: int) -> pd.DataFrame:
    first = Window.partitionBy("language").orderBy("order", "id")
    chosen = docs.where(usable & F.col(language).isNotNull() & F.col(id_column).isNotNull()) \
        .select(F.col(id_column).alias("id"), F.col(language).alias("language"), F.xxhash64(id_column).alias("order")) \
        .withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= per_language).select("id", "language").distinct()
    return docs.select(F.col(id_column).alias("id"), F.col(language).alias("language"), F.col(text).alias("text")) \
        .join(F.broadcast(chosen), ["id", "language"]).dropDuplicates(["id", "language"]) \
        .orderBy("id", "language").toPandas()


def train(sample: pd.DataFrame) -> Model:
    """Fit the field to texts with one language each (columns ``text``, ``language``).

    Pieces of the texts are dealt into common chains, so that the model also
    sees changes of language.
    """
    languages = sorted(sample["language"].unique())
    words = arrow_text.words(pa.array(sample["text"], pa.string()), arrow_text.LETTERS, lower=True)
    if not languages or not len(words.hash):
        return Model([], np.zeros((0, 0), np.float32), np.zeros((0, 0), np.float32), np.zeros(FEATURES, bool))
    size = len(languages)
    truth = np.repeat(np.searchsorted(languages, sample["language"]), np.diff(words.first))
    distinct, word, feature, inverse = _features(pa.array(sample["text"], pa.string()), words)
    dealt = np.random.default_rng(7)
    cuts = np.unique(np.append(dealt.integers(0, len(truth), len(truth) // 20), [0, len(truth)]))
    order = dealt.permutation(len(cuts) - 1)
    length = np.diff(cuts)[order]
    place = np.repeat(cuts[:-1][order] - np.cumsum(length) + length, length) + np.arange(len(truth))
    truth, inverse = truth[place], inverse[place]
    chains = _chains(np.append(np.arange(0, len(truth), LINK_WORDS), len(truth)))
    model = Model(languages, np.zeros((FEATURES, size), np.float32), np.zeros((size, size), np.float32),
                  np.bincount(feature, minlength=FEATURES) > 0)
    squares = [np.full(model.weights.shape, 1e-3, np.float32), np.full(model.steps.shape, 1e-3, np.float32)]
    inner = chains[1][1:] > 0
    pairs = np.bincount(truth[:-1][inner] * size + truth[1:][inner], minlength=size * size).reshape(size, size)
    for _ in range(EPOCHS):
        chances, steps = _chances(_emissions(model, distinct, word, feature)[inverse], chains, model.steps)
        chances[np.arange(len(truth)), truth] -= 1
        by_word = np.stack([np.bincount(inverse, chances[:, k], distinct) for k in range(size)], 1)
        slopes = [np.stack([np.bincount(feature, by_word[word, k], FEATURES) for k in range(size)], 1) / len(truth)
                  + 1e-7 * model.weights, (steps - pairs) / len(truth)]
        for weights, slope, square in zip((model.weights, model.steps), slopes, squares):
            square += slope.astype(np.float32) ** 2
            weights -= (RATE * slope / np.sqrt(square)).astype(np.float32)
    return model


def _label(batches: Iterator[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    size = len(model.languages)
    for batch in batches:
        for part in arrow_text.row_slices(batch, 1):
            words = arrow_text.words(part.column(1), arrow_text.LETTERS, lower=True)
            shares, unseen = np.zeros((part.num_rows, max(size, 1))), np.zeros(part.num_rows)
            if size and len(words.hash):
                distinct, word, feature, inverse = _features(part.column(1), words)
                chances, _ = _chances(_emissions(model, distinct, word, feature)[inverse], _chains(words.first), model.steps)
                row = np.repeat(np.arange(part.num_rows), np.diff(words.first))
                shares = np.stack([np.bincount(row, chances[:, k], part.num_rows) for k in range(size)], 1)
                shares /= np.maximum(np.diff(words.first), 1)[:, None]
                unseen = _unseen(model, part.column(1), words, word, feature, inverse)
            best = shares.argmax(1)
            names = [model.languages[k] if share[k] > 0 else UNKNOWN for k, share in zip(best, shares)]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(names), pa.array(np.clip(shares.max(1), 0, 1)), pa.array(shares.tolist(), pa.list_(pa.float64())),
                 pa.array(unseen)], ["id", "language", "score", "shares", "unseen"])


def _unseen(model: Model, texts: pa.Array, words: arrow_text.Words, word: np.ndarray, feature: np.ndarray,
            inverse: np.ndarray) -> np.ndarray:
    """Each row's mean share of unseen features over its distinct words, numbers left out."""
    rows, distinct = len(words.first) - 1, int(inverse.max()) + 1
    share = np.bincount(word, ~model.seen[feature], distinct) / np.bincount(word, minlength=distinct)
    begin = arrow_text.text_bytes(texts)[0][words.start]
    told = (begin < ord("0")) | (begin > ord("9"))
    row, kind = np.divmod(np.unique((np.repeat(np.arange(rows), np.diff(words.first)) * distinct + inverse)[told]), distinct)
    return np.bincount(row, share[kind], rows) / (np.bincount(row, minlength=rows) + FAMILIAR_WORDS)


def _features(texts: pa.Array, words: arrow_text.Words) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """Features of the distinct words: their count, (word, feature) pairs, and each word's number."""
    _, first, inverse = np.unique(words.hash, return_index=True, return_inverse=True)
    data = arrow_text.lowered(arrow_text.text_bytes(texts)[0])
    length = words.end[first] - words.start[first]
    begin = np.cumsum(length) - length
    letters = data[np.repeat(words.start[first] - begin, length) + np.arange(length.sum())].astype(np.uint64) + np.uint64(1)
    owner = np.repeat(np.arange(len(first)), length)
    end = begin + length
    word, code = [np.arange(len(first))], [words.hash[first] * _SALT[0]]
    for n in (1, 2, 3):
        grams = np.zeros(max(len(letters) - n + 1, 0), np.uint64)
        for k in range(n):
            grams = grams * np.uint64(257) + letters[k:len(letters) - n + 1 + k]
        inside = np.flatnonzero(np.arange(len(grams)) + n <= end[owner[:len(grams)]])
        word.append(owner[inside])
        code.append(grams[inside] * _SALT[n])
        if n > 1:
            long = np.flatnonzero(length >= n)
            word += [long, long]
            code += [grams[begin[long]] * _SALT[n + 4], grams[end[long] - n] * _SALT[n + 8]]
    feature = arrow_text.mixed(np.concatenate(code)) & np.uint64(FEATURES - 1)
    return len(first), np.concatenate(word), feature.astype(np.int64), inverse


def _emissions(model: Model, distinct: int, word: np.ndarray, feature: np.ndarray) -> np.ndarray:
    scores = np.stack([np.bincount(word, model.weights[feature, k], distinct) for k in range(len(model.languages))], 1)
    return scores.astype(np.float32)


def _chains(first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each word's link and its place there, and each link's number in its row; a link never holds words of two rows."""
    place = np.arange(first[-1]) - np.repeat(first[:-1], np.diff(first))
    begins = place % LINK_WORDS == 0
    return np.cumsum(begins) - 1, place % LINK_WORDS, place[begins] // LINK_WORDS


def _chances(scores: np.ndarray, chains: tuple[np.ndarray, np.ndarray, np.ndarray],
             steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward: every word's chances, and the expected number of steps between languages."""
    link, place, number = chains
    count, size = len(number), scores.shape[1]
    table = np.zeros((LINK_WORDS, count, size), np.float32)
    table[place, link] = np.exp(scores - scores.max(1, keepdims=True))
    filled = np.bincount(link, minlength=count)
    move = np.exp(steps - steps.max()).astype(np.float32)
    order = np.argsort(-filled, kind="stable")
    alive = [order[:np.searchsorted(-filled[order], -k, side="left")] for k in range(LINK_WORDS)]
    before, after = _ends(table, alive, number, move)
    forward, backward = np.zeros_like(table), np.ones_like(table)
    forward[0] = _shares(before * table[0])
    for k in range(1, LINK_WORDS):
        now = alive[k]
        forward[k, now] = _shares((forward[k - 1, now] @ move) * table[k, now])
    backward[filled - 1, np.arange(count)] = after
    expected = np.zeros((size, size))

    def count_steps(earlier: np.ndarray, later: np.ndarray) -> None:
        total = np.einsum("ij,jk,ik->i", earlier, move, later) + 1e-30
        expected[:] += move * ((earlier / total[:, None]).T @ later)

    for k in range(LINK_WORDS - 1, 0, -1):
        now = alive[k]
        later = table[k, now] * backward[k, now]
        backward[k - 1, now] = _shares(later @ move.T)
        count_steps(forward[k - 1, now], later)
    next_ones = np.flatnonzero(number > 0)
    count_steps(forward[filled[next_ones - 1] - 1, next_ones - 1], table[0, next_ones] * backward[0, next_ones])
    chances = (forward * backward)[place, link].astype(np.float64)
    return chances / np.maximum(chances.sum(1, keepdims=True), 1e-30), expected


def _shares(values: np.ndarray) -> np.ndarray:
    values = values + np.float32(1e-30)
    return values / values.sum(-1, keepdims=True)


def _ends(table: np.ndarray, alive: list[np.ndarray], number: np.ndarray, move: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What the words before and after each link say about its first and last word.

    Each link of a longer text is first summed up in one matrix, from the
    language before it to that of its last word; the matrices then carry the
    text's beginning forward and its end backward.
    """
    count, size = table.shape[1:]
    before, after = np.ones((count, size), np.float32), np.ones((count, size), np.float32)
    if not number.any():
        return before, after
    through = move[None] * table[0][:, None, :]
    for k in range(1, LINK_WORDS):
        now = alive[k]
        some = (through[now] @ move) * table[k, now][:, None, :]
        through[now] = some / some.max((1, 2), keepdims=True)
    rank = np.argsort(number, kind="stable")
    depths = np.split(rank, np.flatnonzero(np.diff(number[rank])) + 1)
    # The first link of a text has no language before it.
    first = depths[0]
    start = _shares(table[0, first])
    for k in range(1, LINK_WORDS):
        long = np.isin(first, alive[k])
        if not long.any():
            break
        start[long] = _shares((start[long] @ move) * table[k, first[long]])
    last = np.zeros((count, size), np.float32)
    last[first] = start
    for links in depths[1:]:
        before[links] = _shares(last[links - 1] @ move)
        last[links] = _shares(np.einsum("ij,ijk->ik", last[links - 1], through[links]))
    for links in depths[:0:-1]:
        after[links - 1] = _shares(np.einsum("ijk,ik->ij", through[links], after[links]))
    return before, after

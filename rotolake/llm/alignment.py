"""Align the tokens of two tokenizers over the same texts.

Tokens are byte ranges.  The ranges of both tokenizers are sorted together by
where they start; a running maximum of their ends shows where a start no longer
overlaps anything before it, and there a new group begins.  A group is thus the
smallest piece of text that both tokenizers cut out whole.

The last tokens of a group end at the same byte, so one of them ends with all
the bytes of the other.  The pairs of ids for which that holds follow from the
two vocabularies alone.  Corpus-wide counts of linked ids therefore fit one
array whose size does not depend on the corpus.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rotolake.llm import arrow_text
from rotolake.llm.workers import kept, map_batches
from rotolake.session import work_dir

#: Distinct words, and characters in them, that a worker process remembers before it starts afresh.
WORDS_KEPT, CHARACTERS_KEPT = 150_000, 4 << 20
#: The groups of many texts are large; small row groups keep little of them in memory.
ROW_GROUP_BYTES = 16 << 20
#: Text that is aligned at once, in bytes; longer texts come alone.
SLICE_BYTES = 1 << 19
#: New words that are encoded as one text.
WORDS_AT_ONCE = 200
#: Neither tokenizer joins a character and a space after it in one token.
_BEFORE_SPACES = re.compile(r"(?<=\S)(?= +\S)")
_BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")


def aligned(docs: DataFrame, byte_tokenizer: str, piece_model: bytes, text: str = "text",
            id_column: str = "doc_id") -> DataFrame:
    """How two tokenizers cut each text: one row per row of ``docs``.

    ``byte_tokenizer`` is the content of a byte-level BPE file for the
    ``tokenizers`` library (A), ``piece_model`` that of a ``sentencepiece`` BPE
    model that puts a space before each text (B); A sees the same space.
    Special strings in texts are plain text.

    Returns the id, the token counts ``n_a`` and ``n_b``, ``n_groups``, and the
    groups as text: ids joined by commas, A's before and B's after ``|``, groups
    joined by ``;``.  The last tokens of each group are linked: ``n_links``.
    ``count_sum`` adds up, over these links, how many links of all texts have the
    same two ids; ``n_best`` counts those that no other A id exceeds for that B
    id.  Null and empty texts, and texts that a tokenizer does not give back byte
    for byte, have no tokens: zeros and empty text.  Repeated rows count each
    time; other columns are not read.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    folder = work_dir(docs.sparkSession, "alignment")
    map_batches(rows, lambda batches: _align(batches, byte_tokenizer, piece_model),
                f"id {kind}, n_a bigint, n_b bigint, groups string, links array<int>") \
        .write.option("compression", "zstd").option("parquet.block.size", ROW_GROUP_BYTES).parquet(folder)
    cut = docs.sparkSession.read.parquet(folder)
    vocabularies = Vocabularies.of(byte_tokenizer, piece_model)
    counts = _link_counts(cut, len(vocabularies.pairs))
    best = _most_linked(vocabularies, counts)

    @F.arrow_udf("n_links bigint, n_best bigint, count_sum bigint")
    def score(column: pa.Array) -> pa.Array:
        links, first = _lists(column)
        sums = [np.append(0, np.cumsum(v[links]))[first] for v in (np.ones_like(counts), best.astype(np.int64), counts)]
        return pa.StructArray.from_arrays([pa.array(np.diff(s)) for s in sums], ["n_links", "n_best", "count_sum"])

    return cut.withColumn("score", score("links")).select(
        F.col("id").alias(id_column), "n_a", "n_b", F.col("score.n_links").alias("n_groups"), "score.*", "groups")


class Vocabularies(NamedTuple):
    """The bytes of both tokenizers' entries, and the id pairs (A's * ``len(b)`` + B's) that can end together."""

    a: list[bytes]
    b: list[bytes]
    pairs: np.ndarray

    @classmethod
    def of(cls, byte_tokenizer: str, piece_model: bytes) -> "Vocabularies":
        library, pieces = _libraries(byte_tokenizer, piece_model)
        letters = _byte_letters()
        a = [b""] * library.get_vocab_size()
        for entry, number in library.get_vocab().items():
            a[number] = bytes(letters[c] for c in entry) if all(c in letters for c in entry) else entry.encode()
        b = [_piece_bytes(pieces.id_to_piece(i), pieces.is_byte(i)) for i in range(pieces.vocab_size())]
        return cls(a, b, np.unique(np.array(
            [i * len(b) + j for i, j in _endings(a, b)] + [i * len(b) + j for j, i in _endings(b, a)], np.int64)))


def _libraries(byte_tokenizer: str, piece_model: bytes):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    library = Tokenizer.from_str(byte_tokenizer)
    library.no_truncation()
    library.no_padding()
    library.encode_special_tokens = True
    return library, SentencePieceProcessor(model_proto=piece_model)


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies: printable ones for themselves, others from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = sorted(set(range(256)) - set(printable))
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def _piece_bytes(piece: str, is_byte: bool) -> bytes:
    if is_byte:
        return bytes([int(_BYTE_PIECE.fullmatch(piece)[1], 16)])
    return piece.replace("▁", " ").encode()


def _endings(whole: list[bytes], parts: list[bytes]) -> Iterator[tuple[int, int]]:
    """Pairs of entries of which the first ends with the second."""
    numbers: dict[bytes, list[int]] = {}
    for number, entry in enumerate(parts):
        numbers.setdefault(entry, []).append(number)
    for i, entry in enumerate(whole):
        for at in range(len(entry)):
            for j in numbers.get(entry[at:], ()):
                yield i, j


def token_groups(a_sizes: np.ndarray, b_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group number of every A and every B token, from their sizes in bytes over the same text."""
    end = np.concatenate([np.cumsum(a_sizes), np.cumsum(b_sizes)])
    start = end - np.concatenate([a_sizes, b_sizes])
    order = np.lexsort((end, start))
    reached = np.maximum.accumulate(end[order])
    begins = np.append(0, start[order][1:] >= reached[:-1])
    group = np.empty(len(order), np.int64)
    group[order] = np.cumsum(begins)
    return group[:len(a_sizes)], group[len(a_sizes):]


class Aligner:
    """Aligns texts word by word and remembers what it found for each distinct word."""

    def __init__(self, byte_tokenizer: str, piece_model: bytes):
        self.library, self.pieces = _libraries(byte_tokenizer, piece_model)
        self.words = Vocabularies.of(byte_tokenizer, piece_model)
        self.sizes = [np.array([len(e) for e in entries], np.int64) for entries in self.words[:2]]
        self.cuts = not any("▁" in self.pieces.id_to_piece(i).lstrip("▁")
                            for i in range(self.pieces.vocab_size()))
        self.names = pa.array(np.arange(max(map(len, self.words[:2])))).cast(pa.string())
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.characters = 0
        self.counts = np.zeros((0, 3), np.int64)  # A's tokens, B's tokens, whole or not
        self.groups = pa.array([], pa.string())
        self.links, self.first = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def align(self, texts: list[str | None]) -> tuple[np.ndarray, pa.Array, pa.Array]:
        """Token counts, groups as text, and the numbers of the linked pairs of each text."""
        if len(self.known) > WORDS_KEPT or self.characters > CHARACTERS_KEPT:
            self._forget()
        parts = [self._parts(t) for t in texts]
        self._learn(set().union(*parts).difference(self.known))
        known = self.known
        numbers = [np.fromiter(map(known.__getitem__, p), np.int64, len(p)) for p in parts]
        broken = [i for i, n in enumerate(numbers) if len(n) > 1 and not self.counts[n, 2].all()]
        if broken:  # what one word lacks, another might have too much: only the whole text tells
            self._learn({" " + texts[i] for i in broken}.difference(known))
            for i in broken:
                numbers[i] = np.array([known[" " + texts[i]]])
        first = np.append(0, np.cumsum([len(n) for n in numbers]))
        word = np.concatenate([*numbers, np.zeros(0, np.int64)])
        told = self.counts[word, 2] > 0
        word, first = word[told], np.append(0, np.cumsum(told))[first]
        counts = np.diff(np.vstack([np.zeros((1, 3), np.int64), np.cumsum(self.counts[word], 0)])[first], axis=0)
        groups = pc.binary_join(pa.LargeListArray.from_arrays(first, self.groups.take(pa.array(word))), ";")
        size = np.diff(self.first)[word]
        link = np.repeat(self.first[word] - np.cumsum(size) + size, size) + np.arange(size.sum())
        links = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(size))[first].astype(np.int32)),
                                         pa.array(self.links[link]))
        return counts, groups.cast(pa.string()), links

    def _parts(self, text: str | None) -> list[str]:
        """The text with a space before it, cut before spaces where both tokenizers always cut."""
        if not text:
            return []
        text = " " + text
        if not self.cuts:
            return [text]
        if "  " in text or text[-1] == " ":
            return _BEFORE_SPACES.split(text)
        return [" " + w for w in text[1:].split(" ")]

    def _learn(self, new: set[str]) -> None:
        plain = [w for w in new if " " not in w[1:]]
        units = [plain[i:i + WORDS_AT_ONCE] for i in range(0, len(plain), WORDS_AT_ONCE)] \
            + [[w] for w in new if " " in w[1:]]
        for at in range(0, len(units), 200):
            self._add(units[at:at + 200])

    def _add(self, units: list[list[str]]) -> None:
        """Learn words that are encoded unit by unit, each unit as one text."""
        words, broken, ids = [], [], ([], [])
        while units:
            texts = ["".join(u) for u in units]
            a = [e.ids for e in self.library.encode_batch_fast(texts, add_special_tokens=False)]
            b = self.pieces.encode([t[1:] for t in texts], num_threads=1)
            alone = []
            for unit, text, *both in zip(units, texts, a, b):
                if all(b"".join(map(entries.__getitem__, x)) == text.encode()
                       for entries, x in zip(self.words[:2], both)):
                    words += unit
                    ids[0].extend(both[0])
                    ids[1].extend(both[1])
                elif len(unit) > 1:
                    alone += [[w] for w in unit]
                else:
                    broken += unit
            units = alone
        whole = len(words)
        words += broken
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words))))
        self.characters += sum(map(len, words))
        counts, groups = np.zeros((len(words), 3), np.int64), np.zeros(len(words) + 1, np.int64)
        texts, links = pa.array([], pa.string()), np.zeros(0, np.int32)
        if whole:
            a, b = (np.array(i, np.int64) for i in ids)
            end = np.cumsum(pc.binary_length(pa.array(words[:whole])).to_numpy())
            counts[:whole] = np.stack([*[np.diff(np.searchsorted(np.cumsum(size[i]), end, side="right"), prepend=0)
                                         for size, i in zip(self.sizes, (a, b))], np.ones(whole, np.int64)], 1)
            a_group, b_group = token_groups(self.sizes[0][a], self.sizes[1][b])
            last = [np.append(np.flatnonzero(np.diff(g)), len(g) - 1) for g in (a_group, b_group)]
            links = np.searchsorted(self.words.pairs, a[last[0]] * len(self.words.b) + b[last[1]]).astype(np.int32)
            sides = [pc.binary_join(pa.ListArray.from_arrays(
                pa.array(np.append(0, ends + 1).astype(np.int32)), self.names.take(pa.array(i))), ",")
                for ends, i in zip(last, (a, b))]
            texts = pc.binary_join_element_wise(*sides, "|")
            groups[1:] = np.append(0, a_group + 1)[np.cumsum(counts[:, 0])]
        by_word = pc.binary_join(pa.ListArray.from_arrays(pa.array(groups.astype(np.int32)), texts), ";")
        self.counts = np.vstack([self.counts, counts])
        self.groups = pa.concat_arrays([self.groups, by_word])
        self.first = np.append(self.first, self.first[-1] + groups[1:])
        self.links = np.append(self.links, links)


def _align(batches: Iterator[pa.RecordBatch], byte_tokenizer: str, piece_model: bytes) -> Iterator[pa.RecordBatch]:
    aligner = kept(("aligner", hash((byte_tokenizer, piece_model))), lambda: Aligner(byte_tokenizer, piece_model))
    for batch in batches:
        for part in arrow_text.row_slices(batch, 1, SLICE_BYTES):
            counts, groups, links = aligner.align(part.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(counts[:, 0]), pa.array(counts[:, 1]), groups, links],
                                             ["id", "n_a", "n_b", "groups", "links"])


def _lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All values of a list column, and where each row begins in them (plus the end)."""
    first = column.offsets.to_numpy().astype(np.int64)
    return column.values.to_numpy()[first[0]:first[-1]], first - first[0]


def _link_counts(cut: DataFrame, pairs: int) -> np.ndarray:
    """How often each pair of ids is linked in all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(pairs, np.int64)
        for batch in batches:
            seen += np.bincount(_lists(batch.column(0))[0], minlength=pairs)
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(seen[used])], ["pair", "links"])

    # One row for each pair that the vocabularies allow at most, however large the table is.
    found = map_batches(cut.select("links"), count, "pair bigint, links bigint") \
        .groupBy("pair").agg(F.sum("links").alias("links")).toPandas()
    counts = np.zeros(pairs, np.int64)
    counts[found["pair"].to_numpy(np.int64)] = found["links"].to_numpy(np.int64)
    return counts


def _most_linked(vocabularies: Vocabularies, counts: np.ndarray) -> np.ndarray:
    """Whether no other A id is linked with the pair's B id more often."""
    b = vocabularies.pairs % len(vocabularies.b)
    most = np.zeros(len(vocabularies.b), np.int64)
    np.maximum.at(most, b, counts)
    return counts == most[b]

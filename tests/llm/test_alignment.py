"""Token alignment against a walk through both token lists.  The texts are made up for these tests."""

from __future__ import annotations

import collections
import os

import pytest

from rotolake.llm import alignment, jobs

TEXTS = [None, "", "  ", " ", "a", "a ", "  a   b ", "a\n b", "a\n  b", "x\t\n  y  ", "<|endoftext|> x <s>", "a▁b c", "é́ ß\x00 ",
         "日本語 テキスト 🙂🙂 x", "don't  we'll", "a　 b \xa0 c", "x" * 50 + " " + "ab" * 40, "123 456,789.0 plain words follow here",
         "plain words follow here", "plain words follow here"]


@pytest.fixture(scope="module")
def files():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], jobs.PIECE_TOKENIZER), "rb") as file:
        return jobs.tokenizer_file(jobs.BYTE_TOKENIZER), file.read()


def walked(text, words, library, pieces):
    """A's and B's ids, and the groups, by adding up sizes token by token."""
    if not text:
        return [], [], []
    ids = library.encode(" " + text, add_special_tokens=False).ids, pieces.encode(text)
    if any(b"".join(words[k][i] for i in ids[k]) != (" " + text).encode() for k in (0, 1)):
        return [], [], []
    groups, now, ends, at = [], ([], []), [0, 0], [0, 0]
    while at[0] < len(ids[0]) or at[1] < len(ids[1]):
        k = 0 if ends[0] <= ends[1] and at[0] < len(ids[0]) else 1
        now[k].append(ids[k][at[k]])
        ends[k] += len(words[k][ids[k][at[k]]])
        at[k] += 1
        if ends[0] == ends[1] and all(now):
            groups.append(now)
            now = ([], [])
    return *ids, groups


def test_alignment_matches_a_walk(spark, files):
    library, pieces = alignment._libraries(*files)
    words = alignment.Vocabularies.of(*files)
    want = [walked(t, words, library, pieces) for t in TEXTS]
    counts = collections.Counter((a[-1], b[-1]) for *_, groups in want for a, b in groups)
    most = {}
    for (_, b), n in counts.items():
        most[b] = max(n, most.get(b, 0))
    rows = [(i if i != 3 else None, t, 1, "x", 2) for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, id long, groups string, links int").repartition(3)
    found = {r.doc_id: r for r in alignment.aligned(docs, *files).collect()}
    assert len(found) == len(TEXTS)
    for i, (a, b, groups) in enumerate(want):
        row = found[i if i != 3 else None]
        links = [counts[x[-1], y[-1]] for x, y in groups]
        assert row.groups == ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups), TEXTS[i]
        assert (row.n_a, row.n_b, row.n_groups, row.n_links) == (len(a), len(b), len(groups), len(groups))
        assert row.count_sum == sum(links)
        assert row.n_best == sum(counts[x[-1], y[-1]] == most[y[-1]] for x, y in groups)


def test_long_texts_and_small_memory(spark, files, monkeypatch):
    """A text above the slice size, and a worker that forgets its words between slices, change nothing."""
    aligner = alignment.Aligner(*files)
    text = " ".join(f"word{i % 5000}" for i in range(300_000))
    whole = aligner.align([text])[1][0].as_py()
    monkeypatch.setattr(alignment, "WORDS_KEPT", 10)
    assert aligner.align(["some other words that fill the table up to more than ten"])[0][0, 0] > 10
    assert aligner.align(["b", text])[1][1].as_py() == whole
    ids = aligner.library.encode(" " + text, add_special_tokens=False).ids
    assert [i for g in whole.split(";") for i in map(int, g.split("|")[0].split(","))] == ids


def test_empty_table(spark, files):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.aligned(docs, *files).collect() == []

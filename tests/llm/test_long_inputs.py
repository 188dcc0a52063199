"""Long texts and long benchmark items give what short ones give."""

from __future__ import annotations

import numpy as np
import pytest

from rotolake.llm import contamination, languages


def _one_chain(scores: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word by word forward-backward over one unbroken chain."""
    words, move, size = np.exp(scores - scores.max(1, keepdims=True)), np.exp(steps), scores.shape[1]
    forward, backward = [words[0] / words[0].sum()], [np.ones(size)]
    for word in words[1:]:
        ahead = (forward[-1] @ move) * word
        forward.append(ahead / ahead.sum())
    for word in words[:0:-1]:
        behind = move @ (word * backward[-1])
        backward.append(behind / behind.sum())
    backward = backward[::-1]
    expected = np.zeros((size, size))
    for k in range(len(words) - 1):
        pair = forward[k][:, None] * move * (words[k + 1] * backward[k + 1])[None]
        expected += pair / pair.sum()
    chances = np.array(forward) * np.array(backward)
    return chances / chances.sum(1, keepdims=True), expected


@pytest.mark.parametrize("lengths", [[1], [3, 64, 65, 1], [1000, 2, 0, 128, 129, 300]])
def test_chances_are_those_of_one_unbroken_chain(lengths):
    draw = np.random.default_rng(4)
    scores = draw.normal(0, 1, (sum(lengths), 3)).astype(np.float32)
    steps = np.array([[4, 0, 0], [0, 4, 1], [0, 0, 5]], np.float32)
    first = np.append(0, np.cumsum(lengths))
    chances, expected = languages._chances(scores, languages._chains(first), steps)
    plain = [_one_chain(scores[a:b].astype(float), steps.astype(float)) for a, b in zip(first, first[1:]) if b > a]
    assert np.allclose(chances, np.concatenate([c for c, _ in plain]), atol=1e-4)
    assert np.allclose(expected, sum(e for _, e in plain), rtol=1e-3, atol=1e-2)


def test_passage_of_a_very_long_item(spark):
    """Numbered words, made up for this test; every tenth word of the copied passage is replaced."""
    words = [f"w{i}" for i in range(20_000)]
    passage = ["other" if i % 10 == 9 else w for i, w in enumerate(words[15_000:15_060])]
    docs = spark.createDataFrame([(1, "before " + " ".join(passage)), (2, " ".join(f"v{i}" for i in range(500)))],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(7, " ".join(words)), (8, "short item of five words")], "item_id long, text string")
    found = contamination.contaminated(docs, items).collect()
    assert [(r.doc_id, r.item_id) for r in found] == [(1, 7)] and found[0].equal_words >= 11

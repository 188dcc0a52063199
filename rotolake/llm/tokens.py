"""Token ids of whole texts at corpus speed, with a public tokenizer file.

A tokenizer first cuts a text into words and then encodes each word by
itself.  Where a file's settings make cuts at spaces safe, a text is split
there, each distinct word is encoded once by the ``tokenizers`` library, and
a bounded table in the worker process remembers the result.  Texts that hold
one of the file's special strings, and files with other settings, are encoded
whole.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterable

from rotolake.llm.workers import kept

#: Distinct words that a worker process remembers before it starts afresh.
WORDS_KEPT = 250_000
_WORD_WITH_SPACE = re.compile(r" (?=\S)")
_OTHER_SPACE = re.compile(r" (?!\S)")
#: Letters and the marks after them never share a token.
_WORD_THEN_MARKS = re.compile(r"( ?[A-Za-zÀ-ÖØ-öø-ÿ]+)([-.,;:!?|&$%*#]+)").fullmatch


def encoder(definition: str) -> "Encoder":
    """The worker process's encoder for a tokenizer file's content."""
    return kept(("encoder", hash(definition)), lambda: Encoder(definition))


class Encoder:
    """Encodes texts to little-endian 32-bit ids, without added begin or end tokens."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        settings = json.loads(definition)
        self.library = Tokenizer.from_str(definition)
        self.library.no_truncation()
        self.library.no_padding()
        self.special = [t["content"] for t in settings["added_tokens"]]
        self.cut = _safe_cut(settings)
        self.known: dict[str, bytes] = {}

    def encode(self, texts: Iterable[str]) -> list[bytes]:
        """The ids of each text, four bytes an id."""
        pieces = [self._pieces(t) for t in texts]
        if len(self.known) > WORDS_KEPT:
            self.known.clear()
        known = self.known
        new = set().union(*pieces).difference(known)
        ended = [m.groups() for m in map(_WORD_THEN_MARKS, new) if m] if self.cut else []
        self._learn({part for parts in ended for part in parts}.difference(known))
        known.update((word + marks, known[word] + known[marks]) for word, marks in ended)
        self._learn(new.difference(known))
        return [b"".join(map(known.__getitem__, p)) for p in pieces]

    def _learn(self, new: set[str]) -> None:
        words = list(new)
        for at in range(0, len(words), 20_000):
            some = words[at:at + 20_000]
            codes = self.library.encode_batch_fast(some, add_special_tokens=False)
            self.known.update((w, array("I", c.ids).tobytes()) for w, c in zip(some, codes))

    def _pieces(self, text: str) -> list[str]:
        if self.cut is None or "<" in text and any(s in text for s in self.special):
            return [text]
        return self.cut(text)


def _safe_cut(settings: dict):
    """How to split a text so that its parts give the same ids as the whole; None if unknown."""
    first = settings.get("pre_tokenizer") or {}
    if settings["model"]["type"] != "BPE" or settings.get("post_processor") not in (None, {}) \
            and settings["post_processor"]["type"] != "ByteLevel":
        return None
    if first.get("type") == "ByteLevel" and first.get("use_regex") and not first.get("add_prefix_space") \
            and not settings.get("normalizer"):
        return _before_spaces
    steps = first.get("pretokenizers") or [{}]
    if steps[0].get("type") == "Split" and steps[0].get("behavior") == "Removed" and steps[0].get("invert"):
        return _at_spaces
    return None


def _before_spaces(text: str) -> list[str]:
    """Words with the one space before them: the space belongs to the word's first token."""
    head, *rest = text.split(" ") if not _OTHER_SPACE.search(text) else _WORD_WITH_SPACE.split(text)
    return [head, *[" " + w for w in rest]]


def _at_spaces(text: str) -> list[str]:
    """Words without the white space between them, which such a tokenizer drops."""
    return text.replace("\n", " ").split(" ")

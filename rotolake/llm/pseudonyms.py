"""Replace personal numbers and dates by pseudonyms of the same format.

A value is read as a number within the range its format allows, a keyed
Feistel network permutes that range, and the result is written in the same
format.  Equal values get equal pseudonyms in every document, different ones
stay different, and the key's holder can undo the step.  Values that fail
their format's own checks (check digits, calendar, ranges) are left alone.
"""

from __future__ import annotations

import datetime
import hashlib
import hmac
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rotolake.llm import arrow_text
from rotolake.llm.workers import map_batches

ROUNDS = 8
_FIRST_DAY, _LAST_DAY = datetime.date(1900, 1, 1).toordinal(), datetime.date(2099, 12, 31).toordinal()
_HOLDS_SOME = re.compile(r"[0-9]")
_LETTERS = "abcdefghijklmnopqrstuvwxyz"


class Format(NamedTuple):
    """How values look; ``read`` gives a value's number and the size of its range, or None if invalid."""

    kind: str
    pattern: str
    read: Callable[[str], tuple[int, int] | None]
    write: Callable[[int, str], str]


def pseudonymised(docs: DataFrame, key: bytes, text: str = "text", id_column: str = "doc_id") -> DataFrame:
    """Every row's text with pseudonyms: the id, ``text``, ``n_replaced`` and ``found``.

    ``found`` counts the values by kind.  A null text stays null and has none;
    repeated rows each give a row; other columns are not read.
    """
    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in arrow_text.row_slices(batch, 1):
                done = [replaced(t, key) if t and _HOLDS_SOME.search(t) else (t, {}) for t in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([d[0] for d in done], pa.string()),
                     pa.array([sum(d[1].values()) for d in done], pa.int64()),
                     pa.array([list(d[1].items()) for d in done], pa.map_(pa.string(), pa.int64()))],
                    ["id", "text", "n_replaced", "found"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return map_batches(rows, replace, f"id {kind}, text string, n_replaced bigint, found map<string,bigint>") \
        .withColumnRenamed("id", id_column)


def replaced(text: str, key: bytes) -> tuple[str, dict[str, int]]:
    """The text with pseudonyms, and how many values of each kind it had."""
    counts: dict[str, int] = {}
    parts, done, at = [], 0, 0
    while match := _ANY.search(text, at):
        kind = match.lastgroup
        at = match.end()
        for start, end in _card_runs(match) if kind == "card" else [match.span()]:
            new = _pseudonym(kind, text[start:end], key)
            if new is not None:
                parts += [text[done:start], new]
                done = at = end
                counts[kind] = counts.get(kind, 0) + 1
                break
        else:
            if kind == "card":  # a value may begin at the next group of digits and go on beyond this match
                at = match.start() + re.match("[0-9]+", match[0]).end()
    return "".join(parts) + text[done:], counts


def _card_runs(match: re.Match) -> Iterator[tuple[int, int]]:
    """Where a card number may stand in a match: all of it, then its shorter runs of whole digit groups.

    Runs grouped like card numbers (one group, or four digits first) come first, then longer ones.
    """
    yield match.span()
    groups = [(m.start(), m.end()) for m in re.finditer("[0-9]+", match[0])]
    runs = []
    for i, (start, first_end) in enumerate(groups):
        for j, (_, end) in enumerate(groups[i:], i):
            count = sum(b - a for a, b in groups[i:j + 1])
            if count >= 13 and j - i + 1 < len(groups):
                runs.append((i != j and first_end - start != 4, -count, start, end))
    for *_, start, end in sorted(runs):
        yield match.start() + start, match.start() + end


@lru_cache(maxsize=100_000)
def _pseudonym(kind: str, value: str, key: bytes) -> str | None:
    form = _BY_KIND[kind]
    number = form.read(value)
    return None if number is None else form.write(permuted(*number, key, kind), value)


def permuted(number: int, size: int, key: bytes, purpose: str, undo: bool = False) -> int:
    """A keyed permutation of the numbers below ``size``.

    The network works on the next even number of bits; results outside the
    range are permuted again until one lies inside.
    """
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask = (1 << half) - 1
    while True:
        left, right = number >> half, number & mask
        for turn in reversed(range(ROUNDS)) if undo else range(ROUNDS):
            if undo:
                left, right = right ^ _round(left, turn, size, key, purpose) & mask, left
            else:
                left, right = right, left ^ _round(right, turn, size, key, purpose) & mask
        number = left << half | right
        if number < size:
            return number


def _round(value: int, turn: int, size: int, key: bytes, purpose: str) -> int:
    return int.from_bytes(hmac.digest(key, f"{purpose}:{size}:{turn}:{value}".encode(), hashlib.sha256)[:16])


def _digits(value: str) -> str:
    return re.sub(r"[^0-9]", "", value)


def _refill(digits: str, value: str) -> str:
    """The value with its digits replaced one by one."""
    new = iter(digits)
    return re.sub(r"[0-9]", lambda _: next(new), value)


def _check_digit(digits: str) -> str:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[::-2])
    return str(-(doubled + sum(int(d) for d in digits[-2::-2])) % 10)


def _read_card(value: str) -> tuple[int, int] | None:
    digits = _digits(value)
    if digits[0] == "0" or _check_digit(digits[:-1]) != digits[-1]:
        return None
    return int(digits[1:-1]), 10 ** (len(digits) - 2)


def _write_card(number: int, value: str) -> str:
    digits = _digits(value)
    body = digits[0] + str(number).zfill(len(digits) - 2)
    return _refill(body + _check_digit(body), value)


def _read_phone(value: str) -> tuple[int, int]:
    """A ten-digit number.  Those whose area and exchange codes both begin with 2 to 9 are a range of their own."""
    digits = _digits(value)[-10:]
    area, exchange, line = int(digits[:3]), int(digits[3:6]), int(digits[6:])
    if area >= 200 and exchange >= 200:
        return ((area - 200) * 800 + exchange - 200) * 10_000 + line, 800 * 800 * 10_000
    codes = area * 1000 + exchange if area < 200 else 200_000 + (area - 200) * 200 + exchange
    return codes * 10_000 + line, (200 * 1000 + 800 * 200) * 10_000


def _write_phone(number: int, value: str) -> str:
    digits = _digits(value)
    codes, line = divmod(number, 10_000)
    if digits[-10] >= "2" and digits[-7] >= "2":
        area, exchange = (code + 200 for code in divmod(codes, 800))
    elif codes < 200_000:
        area, exchange = divmod(codes, 1000)
    else:
        area, exchange = divmod(codes - 200_000, 200)
        area += 200
    return _refill(digits[:-10] + f"{area:03}{exchange:03}{line:04}", value)


def _read_address(value: str) -> tuple[int, int] | None:
    parts = [int(p) for p in value.split(".")]
    return (int.from_bytes(bytes(parts)), 1 << 32) if max(parts) < 256 else None


def _read_social(value: str) -> tuple[int, int] | None:
    area, group, serial = (int(p) for p in value.split("-"))
    if area in (0, 666) or area > 899 or not group or not serial:
        return None
    return ((area - 1 - (area > 666)) * 99 + group - 1) * 9999 + serial - 1, 898 * 99 * 9999


def _write_social(number: int, value: str) -> str:
    rest, serial = divmod(number, 9999)
    area, group = divmod(rest, 99)
    return f"{area + 1 + (area >= 665):03}-{group + 1:02}-{serial + 1:04}"


def _read_date(value: str) -> tuple[int, int] | None:
    try:
        day = datetime.date.fromisoformat(value).toordinal()
    except ValueError:
        return None
    return (day - _FIRST_DAY, _LAST_DAY - _FIRST_DAY + 1) if _FIRST_DAY <= day <= _LAST_DAY else None


def _read_mail(value: str) -> tuple[int, int]:
    """The letters and digits before the @ sign, each within its own alphabet."""
    number, size = 0, 1
    for char in value.split("@")[0].lower():
        alphabet = _alphabet(char)
        if alphabet:
            number, size = number * len(alphabet) + alphabet.index(char), size * len(alphabet)
    return number, size


def _write_mail(number: int, value: str) -> str:
    name, rest = value.split("@", 1)
    new = []
    for char in reversed(name):
        alphabet = _alphabet(char.lower())
        if alphabet:
            number, place = divmod(number, len(alphabet))
            char = alphabet[place]
        new.append(char)
    return "".join(reversed(new)) + "@" + rest


def _alphabet(char: str) -> str:
    return _LETTERS if char in _LETTERS else "0123456789" if char in "0123456789" else ""


FORMATS = (
    Format("mail", r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]*[A-Za-z0-9][A-Za-z0-9._%+-]*@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}",
           _read_mail, _write_mail),
    Format("date", r"(?<![0-9.-])[0-9]{4}-[0-9]{2}-[0-9]{2}(?![0-9-])", _read_date,
           lambda n, _: datetime.date.fromordinal(n + _FIRST_DAY).isoformat()),
    Format("social", r"(?<![0-9.-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", _read_social, _write_social),
    Format("address", r"(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?!\.?[0-9])", _read_address,
           lambda n, _: ".".join(map(str, n.to_bytes(4)))),
    Format("phone", r"(?<![A-Za-z0-9.])(?:\+1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9-])",
           _read_phone, _write_phone),
    # Rather a run that no hyphen follows: that may begin another number, such as a date.
    Format("card", r"(?<![A-Za-z0-9.])(?:[0-9](?:[ -]?[0-9]){12,18}(?![0-9-])|[0-9](?:[ -]?[0-9]){12,18}(?![0-9]))",
           _read_card, _write_card),
)
_BY_KIND = {f.kind: f for f in FORMATS}
_ANY = re.compile("|".join(f"(?P<{f.kind}>{f.pattern})" for f in FORMATS))

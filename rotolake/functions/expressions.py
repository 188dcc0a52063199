"""Scalar column expressions with the null rules the league reports rely on.

All of these build JVM-side ``Column`` expressions, so they stay inside
whole-stage code generation; none of them calls back into Python per row.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

OUTFIELD_POSITIONS = ("LF", "CF", "RF")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def if_else(cond: Column, yes, no) -> Column:
    """Two-way choice where an unknown (null) condition gives null, not ``no``."""
    return F.when(cond, yes).when(~cond, no)


def in_list(c: Column | str, values: Iterable) -> Column:
    """Membership that is never null: a null value is simply not in the list."""
    return F.coalesce(_col(c).isin(list(values)), F.lit(False))


def collapse_outfield(c: Column | str) -> Column:
    """LF, CF and RF become OF; every other value, and null, is kept."""
    c = _col(c)
    return F.when(c.isin(*OUTFIELD_POSITIONS), F.lit("OF")).otherwise(c)


def round_half_even(c: Column | str, digits: int = 0) -> Column:
    """Banker's rounding, as the league's scoring sheets round category totals."""
    return F.bround(_col(c), digits)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Ratio that is null when either side is null or the divisor is zero."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def cast_id_text(c: Column | str) -> Column:
    """Provider IDs as text: numbers lose any ``.0`` and never print in E-notation."""
    c = _col(c)
    number = c.try_cast("decimal(38,6)")
    whole = number.isNotNull() & (number == F.floor(number))
    return F.when(whole, number.cast("decimal(38,0)").cast("string")) \
        .otherwise(F.trim(c.cast("string")))


def _latin_fold_table() -> tuple[str, str]:
    """Accented Latin letters and their unaccented base letters.

    Built by rule rather than listed: every letter in the Latin-1 Supplement,
    Latin Extended-A/B and Latin Extended Additional blocks whose canonical decomposition starts with an
    ASCII letter maps to that letter.  Letters without a decomposition (such
    as ``ø`` or ``ł``) are left unchanged.
    """
    src, dst = [], []
    for code in (*range(0x00C0, 0x0250), *range(0x1E00, 0x1F00)):
        ch = chr(code)
        base = unicodedata.normalize("NFD", ch)[0]
        if base != ch and base.isascii() and base.isalpha():
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


FOLD_FROM, FOLD_TO = _latin_fold_table()


def trimmed(c: Column | str) -> Column:
    """Text without white space of any kind at its ends."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def ascii_fold(c: Column | str) -> Column:
    """Replace accented Latin letters by their base letter; case and spaces are kept."""
    return F.translate(_col(c), FOLD_FROM, FOLD_TO)


#: Letters that no accent explains, with what they become in a plain name.
PLAIN_LETTERS = {"ß": "ss", "æ": "ae", "œ": "oe", "ø": "o", "ł": "l", "đ": "d", "ð": "d", "þ": "th"}


def plain_name(c: Column | str) -> Column:
    """A name for comparison: small letters without accents, ``ß`` as ``ss`` and the like, single blanks."""
    plain = F.regexp_replace(ascii_fold(F.lower(_col(c))), r"\p{M}+", "")
    for letter, letters in PLAIN_LETTERS.items():
        plain = F.replace(plain, F.lit(letter), F.lit(letters))
    return F.trim(F.regexp_replace(plain, r"[\s\p{Z}]+", " "))


_PLACEHOLDER = re.compile(r"\{([A-Za-z_][A-Za-z0-9_]*)\}")


def template_column(template: str, **columns: Column | str) -> Column:
    """Fill ``{name}`` placeholders from columns; any null placeholder gives null.

    A link built from a missing ID is broken, so it is null rather than
    containing the text ``NA``.
    """
    parts: list[Column] = []
    pos = 0
    for m in _PLACEHOLDER.finditer(template):
        if m.start() > pos:
            parts.append(F.lit(template[pos:m.start()]))
        name = m.group(1)
        parts.append(_col(columns.get(name, name)).cast("string"))
        pos = m.end()
    if pos < len(template):
        parts.append(F.lit(template[pos:]))
    return F.concat(*parts) if parts else F.lit(template)


def age_years(birthdate: Column | str, as_of) -> Column:
    """Completed years from ``birthdate`` to ``as_of`` (a date or date string).

    One less than the year difference when the birthday has not yet come round
    in the ``as_of`` year: born 2000-03-27 is 23 on 2024-03-26, and born
    2000-02-29 is 22 on 2023-02-28.
    """
    b = _col(birthdate).cast("date")
    d = as_of if isinstance(as_of, Column) else F.lit(str(as_of)).cast("date")
    before_birthday = (F.month(d) < F.month(b)) | (
        (F.month(d) == F.month(b)) & (F.dayofmonth(d) < F.dayofmonth(b)))
    return (F.year(d) - F.year(b) - F.when(before_birthday, 1).otherwise(0)).cast("int")


# Labels of the valuation service's projection codes (exact, case-sensitive).
SOURCE_LABELS = {
    "atc": "ATC",
    "fangraphsdc": "Depth Charts",
    "fan": "Fans",
    "steamer": "Steamer",
    "steamer600": "Steamer600",
    "thebat": "THE BAT",
    "thebatx": "THE BAT X",
    "zips": "ZiPS",
    "zipsdc": "ZiPS DC",
    "rfangraphsdc": "Depth Charts (RoS)",
    "rsteamer": "Steamer (RoS)",
    "steamerr": "Steamer (RoS)",
    "rthebat": "THE BAT (RoS)",
    "rthebatx": "THE BAT X (RoS)",
    "rzips": "ZiPS (RoS)",
}
# Past seasons whose year-to-date values the service returns under the year as code.
HISTORY_SEASONS = range(2019, 2024)


def rest_of_season_code(code: str) -> str:
    """The service's rest-of-season code: ``steamer`` becomes ``steamerr``, others get an ``r`` prefix."""
    return code + "r" if code == "steamer" else "r" + code


def source_label(code: Column | str) -> Column:
    """Readable projection-source label of a valuation code; unknown codes give null."""
    code = _col(code)
    expr = None
    for key, label in SOURCE_LABELS.items():
        expr = (F.when(code == key, label) if expr is None
                else expr.when(code == key, label))
    for year in HISTORY_SEASONS:
        expr = expr.when(code == str(year), f"{year} YTD")
    return expr


def format_percent(share: Column | str) -> Column:
    """A share as a whole percentage string: 0.587 becomes ``59%``; null stays null."""
    pct = F.bround(_col(share) * 100, 0).cast("long").cast("string")
    return F.concat(pct, F.lit("%"))

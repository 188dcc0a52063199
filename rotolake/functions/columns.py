"""Column-set helpers: pick, move, transform and rename many columns at once.

Each returns a DataFrame built with one ``select`` or ``withColumns``, so the
logical plan gains a single projection however many columns are touched.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def select_by_pattern(df: DataFrame, prefix: str | None = None, suffix: str | None = None,
                      contains: str | None = None, regex: str | None = None,
                      keep: Sequence[str] = ()) -> DataFrame:
    """Columns whose names match every given rule (case-insensitive), after ``keep``."""
    def ok(name: str) -> bool:
        low = name.lower()
        return ((prefix is None or low.startswith(prefix.lower()))
                and (suffix is None or low.endswith(suffix.lower()))
                and (contains is None or contains.lower() in low)
                and (regex is None or re.search(regex, name, re.IGNORECASE) is not None))
    picked = [c for c in df.columns if c not in keep and ok(c)]
    return df.select(*[F.col(f"`{c}`") for c in [*keep, *picked]])


def relocate(df: DataFrame, columns: Sequence[str], before: str | None = None,
             after: str | None = None) -> DataFrame:
    """Move ``columns`` before or after another column, or to the front."""
    rest = [c for c in df.columns if c not in columns]
    if before is not None:
        i = rest.index(before)
    elif after is not None:
        i = rest.index(after) + 1
    else:
        i = 0
    order = rest[:i] + list(columns) + rest[i:]
    return df.select(*[F.col(f"`{c}`") for c in order])


def map_columns(df: DataFrame, columns: Sequence[str], fn: Callable[[Column], Column],
                names: str = "{col}") -> DataFrame:
    """Apply ``fn`` to each column; ``names`` ("{col}_PA", say) names the results."""
    return df.withColumns({names.format(col=c): fn(F.col(f"`{c}`")) for c in columns})


def snake_case(name: str) -> str:
    """``2023 YTD`` becomes ``x2023_ytd``; ``wRC+`` becomes ``w_rc``; ``K%`` becomes ``k_percent``."""
    s = name.replace("%", "_percent").replace("#", "_number")
    s = re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", s)
    s = re.sub(r"[^0-9A-Za-z]+", "_", s).strip("_").lower()
    s = re.sub(r"_+", "_", s)
    if not s:
        s = "x"
    if s[0].isdigit():
        s = "x" + s
    return s


def clean_names(df: DataFrame) -> DataFrame:
    """Snake-case every column name, numbering repeats (``a``, ``a_2``)."""
    seen: dict[str, int] = {}
    names = []
    for c in df.columns:
        base = snake_case(c)
        seen[base] = seen.get(base, 0) + 1
        names.append(base if seen[base] == 1 else f"{base}_{seen[base]}")
    return df.toDF(*names)

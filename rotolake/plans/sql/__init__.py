"""Reference SQL (DuckDB dialect) that restates what a job returns.

Each ``<job>.sql`` file computes the job's result over the input tables
registered as views under their table names.  The test suite runs them with
DuckDB and compares with the Spark jobs.
"""

from __future__ import annotations

import re
from importlib import resources

# ``{other_job}`` inside a file stands for that job's whole query (as a subquery).
_EMBED = re.compile(r"\{([a-z_]+)\}")


def reference_sql(name: str) -> str:
    """The reference SQL of job ``name``, with embedded jobs' SQL filled in."""
    text = resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return _EMBED.sub(lambda m: reference_sql(m.group(1)), text)


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir()
                  if p.name.endswith(".sql"))

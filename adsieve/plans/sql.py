"""Reference SQL of the jobs, kept beside them as ``<job>.sql`` files.

The SQL states what a job returns in plain DuckDB-compatible SQL over the
input tables registered as views under their own names; tests run it and
compare.  ``{{name}}`` inside a file stands for the text of ``name.sql``, so a
shared definition (the feature table) is written once.
"""

from __future__ import annotations

import re
from functools import lru_cache
from pathlib import Path

_HERE = Path(__file__).parent


@lru_cache(maxsize=None)
def reference_sql(name: str) -> str:
    """The reference SQL of job ``name``, with includes expanded."""
    text = (_HERE / f"{name}.sql").read_text()
    return re.sub(r"\{\{(\w+)\}\}", lambda m: reference_sql(m.group(1)), text)


def available() -> list[str]:
    """Names of all jobs with reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))

"""Reference SQL kept beside the models: plain SQL statements of what some jobs
compute, over the raw sources registered as views under their own names.

They are written for DuckDB and serve as an independent statement of each
job's result for tests.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
_FOLDERS = [_HERE / "plans" / "sql", _HERE / "operators" / "sql"]


def reference_sql() -> dict[str, str]:
    """Job name -> SQL text, from every ``sql/<job>.sql`` file of the package."""
    out: dict[str, str] = {}
    for folder in _FOLDERS:
        for path in sorted(folder.glob("*.sql")):
            out[path.stem] = path.read_text()
    return out

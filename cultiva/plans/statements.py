"""SQL statements of what some queries return, used to check them in tests.

Each statement sits in a ``.sql`` file beside the plan modules and is named
for what it computes.  It runs in DuckDB over views named after the stored
tables (``readings``, ``batch_info``, ``batch_phase``, ``landed_lines``,
``sensor_map``).  Shared definitions (current readings, production batches,
batch-phase matches) are spelled out in ``common_views.sql`` and prepended.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent / "sql"


def sql_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem != "common_views")


def sql_text(name: str) -> str:
    """The full statement for ``name``, with the shared views as a ``WITH`` prefix."""
    body = (_HERE / f"{name}.sql").read_text().strip().rstrip(";")
    common = (_HERE / "common_views.sql").read_text().strip().rstrip(",")
    if body.upper().startswith("WITH "):
        return f"WITH {common},\n{body[5:]}"
    return f"WITH {common}\n{body}"

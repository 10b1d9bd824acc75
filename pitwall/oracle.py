"""DuckDB statements that state what some queries return, used as tests.

Each statement lives in ``pitwall/sql/<query>.sql`` and reads the landed
tables as views named after them (``api_responses``, ``session_results`` ...).
The shared table definitions in ``_models.sql`` are prefixed to every
statement as common table expressions.
"""

from __future__ import annotations

from importlib import resources

SHARED = "_models.sql"


def _folder():
    return resources.files("pitwall") / "sql"


def _shared_ctes() -> str:
    text = (_folder() / SHARED).read_text(encoding="utf-8")
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))


def oracle_queries() -> dict[str, str]:
    """Query name -> complete DuckDB statement, for every shipped statement."""
    folder = _folder()
    if not folder.is_dir():
        return {}
    shared = _shared_ctes()
    out = {}
    for entry in sorted(folder.iterdir(), key=lambda e: e.name):
        if not entry.name.endswith(".sql") or entry.name.startswith("_"):
            continue
        body = entry.read_text(encoding="utf-8").strip()
        if body[:5].upper() == "WITH ":
            # The statement's own common table expressions follow the shared ones.
            out[entry.name[: -len(".sql")]] = f"WITH {shared},\n{body[5:]}"
        else:
            out[entry.name[: -len(".sql")]] = f"WITH {shared}\n{body}"
    return out

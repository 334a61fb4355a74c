"""DuckDB SQL stating what a job returns, one file per job, over views named like the tables.

The parameters are the production defaults for the run date 2026-02-01
(activity cut-off 2026-01-26 00:00 UTC, level 4, threshold 2, 30 candidates,
rating window 2026-01-02 to 2026-01-31). The tests compare each job with its
file.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """``{job name: SQL}`` for every ``.sql`` file in this folder."""
    out = {}
    for entry in sorted(resources.files(__name__).iterdir(), key=lambda p: p.name):
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return out

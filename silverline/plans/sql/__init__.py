"""DuckDB SQL that states what some jobs return, over the input tables as views.

Each ``<job>.sql`` file beside this module computes the named job's result from the
raw tables (``shop_orders``, ``shop_users``, ``event_messages``). Tests compare the
Spark jobs against them.
"""

from __future__ import annotations

from importlib import resources


def _load(folder) -> dict[str, str]:
    out = {}
    for item in sorted(folder.iterdir(), key=lambda p: p.name):
        if item.name.endswith(".sql"):
            out[item.name[:-4]] = item.read_text(encoding="utf-8")
    return out


def oracle_queries() -> dict[str, str]:
    """Job name -> SQL text of the job's whole result, one ``.sql`` file per job."""
    return _load(resources.files(__name__))


def unstamped_queries() -> dict[str, str]:
    """Job name -> SQL of every column except ``_processed_at``, for jobs that stamp rows
    with their run time (``without_stamp/*.sql``)."""
    return _load(resources.files(__name__) / "without_stamp")

"""Intermediate tables in the shared work folder, and column names that are still free.

Later steps read such tables' files, so a lost executor costs a reread and never
a recomputation of the whole lineage.
"""

from __future__ import annotations

from perfroll.session import written

__all__ = ["free_name", "written"]


def free_name(wanted: str, taken) -> str:
    """``wanted``, with underscores in front until no column (in any case) has that name."""
    names = {c.lower() for c in taken}
    while wanted.lower() in names:
        wanted = f"_{wanted}"
    return wanted

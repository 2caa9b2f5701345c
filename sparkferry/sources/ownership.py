"""Guard for destructive operations.

The purge and retention jobs delete files and indexes. As a safety rule they
only ever delete below a folder that this library created in the same
process (for example a share root it exported, or an index store it
seeded), never below an arbitrary path handed in by a caller or found in
data. Folders are claimed when the library creates them.
"""

from __future__ import annotations

import os

_CLAIMED: set[str] = set()


def _norm(path: str) -> str:
    from sparkferry.session import local_path

    return os.path.realpath(local_path(path))


def claim(path: str) -> str:
    """Record ``path`` as created by this library in the current process."""
    _CLAIMED.add(_norm(path))
    return path


def is_claimed(path: str) -> bool:
    p = _norm(path)
    return any(p == root or p.startswith(root + os.sep) for root in _CLAIMED)


def require_claimed(path: str) -> None:
    """Raise unless ``path`` lies inside a folder this library created."""
    if not is_claimed(path):
        raise PermissionError(
            f"refusing to delete below {path!r}: it was not created by this library in this run"
        )

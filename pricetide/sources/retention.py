"""Retention cleanup for table folders this run wrote and later superseded. Other runs' folders are never deleted."""

from __future__ import annotations

import time
from collections.abc import Iterable
from datetime import timedelta

from pricetide.sources.folders import OwnedFolder

_in_use: dict[str, OwnedFolder] = {}
_superseded_at: dict[OwnedFolder, float] = {}


def mark_written(folder: OwnedFolder) -> None:
    _in_use[folder.path] = folder


def mark_superseded(paths: Iterable[str]) -> None:
    """Start the retention period for the given paths, ignoring any not written by this run."""
    for path in paths:
        if folder := _in_use.pop(path, None):
            _superseded_at[folder] = time.monotonic()


def delete_expired_folders(location: str, retention: timedelta) -> None:
    """Delete the folders under `location` that were superseded at least `retention` ago."""
    for folder, superseded_time in _superseded_at.copy().items():
        if (
            folder.path.startswith(f"{location}/")
            and time.monotonic() - superseded_time >= retention.total_seconds()
        ):
            folder.remove()
            del _superseded_at[folder]

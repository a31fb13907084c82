"""Helpers for injecting failures into a job and tracking which files it changed."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest


class SimulatedCrash(Exception):
    """Raised to simulate a crash of the whole application."""


@contextmanager
def stopped_at(
    target, function_name: str, when: Callable[..., bool] = lambda *_: True
) -> Iterator[None]:
    """Abort the block at the first ``target.function_name`` call whose positional args satisfy ``when``."""
    original = getattr(target, function_name)

    def maybe_crash(*args, **kwargs):
        if when(*args):
            raise SimulatedCrash
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(target, function_name, maybe_crash)
        yield


def targets_table(name: str) -> Callable[..., bool]:
    """Return a ``when`` predicate that matches calls on the named table."""
    return lambda table, *_: table.path.endswith(f"/{name}")


def list_parquet_files(folder: str) -> set[Path]:
    """Recursively list Parquet files relative to ``folder``. Every write uses new file names."""
    return {path.relative_to(folder) for path in Path(folder).rglob("*.parquet")}


@contextmanager
def rewritten_folders(folder: str, depth: int = 1) -> Iterator[set[str]]:
    """Yield a set that is populated on exit with the subfolders whose Parquet files changed."""
    files_before = list_parquet_files(folder)
    changed_folders = set()
    yield changed_folders
    changed_folders.update(
        "/".join(path.parts[:depth])
        for path in files_before ^ list_parquet_files(folder)
    )

"""Fault injection helpers that fail a job at a chosen point or on an unexpected file read."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path
from unittest.mock import patch


class Stop(Exception):
    """Raised to simulate the job being killed."""


def stop_in(
    owner: type, method: str, last_act: Callable[..., object] | None = None
) -> AbstractContextManager:
    """Patch the method to raise ``Stop``, first calling ``last_act(original, *args)`` if provided."""
    original = getattr(owner, method)

    def raise_stop(*args: object) -> None:
        if last_act:
            last_act(original, *args)
        raise Stop

    return patch.object(owner, method, raise_stop)


def stop_after(owner: type, method: str) -> AbstractContextManager:
    """Patch the method to run to completion and then raise ``Stop``."""
    return stop_in(owner, method, lambda original, *args: original(*args))


@contextmanager
def unreadable(files: Iterable[Path]) -> Iterator[None]:
    """Temporarily corrupt a test's own Parquet files so that any attempt to read them fails."""
    original_contents = {file: file.read_bytes() for file in files}
    for file, content in original_contents.items():
        file.write_bytes(bytes(len(content)))
    try:
        yield
    finally:
        for file, content in original_contents.items():
            file.write_bytes(content)

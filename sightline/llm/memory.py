"""Giving memory back between tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import wraps

import pyarrow as pa

Batches = Callable[[Iterable], Iterator]


def returns_memory(work: Batches) -> Batches:
    """``work`` over a task's batches, which ends by giving Arrow's free memory back to the system.

    Arrow keeps the memory of batches that are no longer used. A Python worker lives on
    after its task, and would hold this memory beside what its next task needs.
    """
    @wraps(work)
    def run(batches: Iterable) -> Iterator:
        yield from work(batches)
        pa.default_memory_pool().release_unused()

    return run

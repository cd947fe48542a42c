"""Memory that workers give back between tasks."""

from __future__ import annotations

from types import SimpleNamespace

import pyarrow as pa

from sightline.llm.memory import returns_memory


def test_memory_is_returned_after_the_last_batch(monkeypatch):
    events = []
    monkeypatch.setattr(pa, "default_memory_pool", lambda: SimpleNamespace(release_unused=lambda: events.append("returned")))

    @returns_memory
    def doubled(batches):
        for batch in batches:
            events.append(batch)
            yield batch * 2

    assert list(doubled([1, 2])) == [2, 4]
    assert events == [1, 2, "returned"]
